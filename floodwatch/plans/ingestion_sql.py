"""Reference SQL (DuckDB dialect) for the log-line jobs in ``ingestion``.

Over the views ``alert_lines`` and ``log_files``; times are UTC wall-clock
timestamps. Lines split at every comma with empty fields kept; field 0 without
trailing white space must be a real month/day-hour:minute:second[.fraction]
instant in 2022.
"""

from __future__ import annotations

from floodwatch.plans.analyses_sql import classified_cte, report_select

TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})-(\d{1,2}):(\d{1,2}):(\d{1,2})(\.(\d{1,9}))?$"


def _parsed(year: int = 2022, source: str = "alert_lines") -> str:
    """CTEs ending in ``parsed``: every row of ``source`` with ts, fields and reason."""
    return f"""split AS (
  SELECT *, string_split(value, ',') AS parts FROM {source}
), timed AS (
  SELECT *, regexp_replace(parts[1], '\\s+$', '') AS raw_t FROM split
), matched AS (
  SELECT *, regexp_full_match(raw_t, '{TIME_PATTERN}') AS ok,
    regexp_extract(raw_t, '{TIME_PATTERN}', 1) AS mo, regexp_extract(raw_t, '{TIME_PATTERN}', 2) AS d,
    regexp_extract(raw_t, '{TIME_PATTERN}', 3) AS h, regexp_extract(raw_t, '{TIME_PATTERN}', 4) AS mi,
    regexp_extract(raw_t, '{TIME_PATTERN}', 5) AS se, regexp_extract(raw_t, '{TIME_PATTERN}', 7) AS fr
  FROM timed
), stamped AS (
  SELECT *, CASE WHEN ok AND CAST(se AS INTEGER) < 60 THEN
      TRY_CAST(printf('{year:04d}-%02d-%02d %02d:%02d:%02d', CAST(mo AS INTEGER), CAST(d AS INTEGER),
                      CAST(h AS INTEGER), CAST(mi AS INTEGER), CAST(se AS INTEGER)) AS TIMESTAMP)
      + to_microseconds(CASE WHEN fr = '' THEN 0 ELSE CAST(left(rpad(fr, 6, '0'), 6) AS BIGINT) END)
    END AS ts
  FROM matched
), parsed AS (
  SELECT *, parts[2] AS msg, parts[3] AS proto, parts[4] AS src, parts[5] AS src_port, parts[6] AS dst,
    parts[7] AS dst_port,
    CASE WHEN len(parts) < 7 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM stamped
)"""


DISTINCT_LINES = "SELECT * FROM alert_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY file_id) = 1"

PARSE_ALERT_TIME = f"""WITH {_parsed()}
SELECT line_id, split_part(value, ',', 1) AS raw, ts FROM parsed"""

PARSE_ALERTS = f"""WITH {_parsed()}
SELECT line_id, ts, msg, proto, src, src_port, dst, dst_port FROM parsed WHERE reason IS NULL"""

QUARANTINE_BAD_LINES = f"""WITH dl AS ({DISTINCT_LINES}), {_parsed(source='dl')}
SELECT line_id, file_id, line_no, value, reason FROM parsed WHERE reason IS NOT NULL"""

ALERT_LOG_SCAN = f"""WITH dl AS ({DISTINCT_LINES})
SELECT line_id, file_id, f.path, f.sensor, line_no, value FROM dl LEFT JOIN log_files f USING (file_id)"""

INGEST_ALERT_LOGS = f"""WITH dl AS ({DISTINCT_LINES}), {_parsed(source='dl')}
SELECT line_id, file_id, line_no, f.sensor, f.path, ts, msg, proto, src, src_port, dst, dst_port
FROM parsed LEFT JOIN log_files f USING (file_id) WHERE reason IS NULL"""

LOG_INGEST_QUALITY = f"""WITH {_parsed()},
per_line AS (SELECT file_id, line_id, count(*) AS copies, min(reason) AS reason FROM parsed GROUP BY ALL),
per_file AS (
  SELECT file_id, sum(copies) AS rows, count(*) AS lines,
    count(*) FILTER (WHERE reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (WHERE reason = 'bad_time') AS bad_time
  FROM per_line GROUP BY ALL
)
SELECT f.file_id, f.sensor, f.path, coalesce(p.rows, 0) AS rows, coalesce(p.lines, 0) AS lines,
  coalesce(p.rows, 0) - coalesce(p.lines, 0) AS repeated, coalesce(p.accepted, 0) AS accepted,
  coalesce(p.too_few_fields, 0) AS too_few_fields, coalesce(p.bad_time, 0) AS bad_time
FROM log_files f LEFT JOIN per_file p USING (file_id)"""

LATE_ALERT_AUDIT = f"""WITH dl AS ({DISTINCT_LINES}), {_parsed(source='dl')},
ordered AS (
  SELECT p.line_id, p.file_id, p.line_no, p.ts,
    max(p.ts) OVER (ORDER BY f.modified_at, p.file_id, p.line_no, p.line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM parsed p LEFT JOIN log_files f USING (file_id) WHERE p.reason IS NULL
)
SELECT line_id, file_id, line_no, ts, before, epoch_us(before) - epoch_us(ts) AS lateness_us
FROM ordered WHERE (epoch_us(ts) // 10000000 + 1) * 10000000 <= epoch_us(before)"""

BATCH_MONITOR = f"""WITH dl AS ({DISTINCT_LINES}), {_parsed(source='dl')},
alerts AS (SELECT * FROM parsed WHERE reason IS NULL), {classified_cte()}
{report_select()}"""
