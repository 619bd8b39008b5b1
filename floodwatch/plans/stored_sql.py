"""Reference SQL (DuckDB dialect) for the stored-result jobs in ``stored``.

Over the views ``window_store``, ``saved_reports`` and ``alerts``.
"""

from __future__ import annotations

from floodwatch.plans.analyses_sql import W_US, classified_cte, report_select

# The stored tables with their times as UTC wall-clock timestamps.
STORE_UTC = """SELECT dimension, key, make_timestamp(epoch_us(window_start)) AS window_start,
  make_timestamp(epoch_us(window_end)) AS window_end, count, prev_count, alarm_type,
  make_timestamp(epoch_us(written_at)) AS written_at
FROM window_store"""
SAVED_UTC = """SELECT alarmtype, count, protocol, ip, port, make_timestamp(epoch_us("timestamp")) AS "timestamp"
FROM saved_reports"""

# The final row of each stored window: latest written_at, then larger count.
COMPACTED = f"""SELECT * FROM ({STORE_UTC})
QUALIFY row_number() OVER (PARTITION BY dimension, key, window_start
                           ORDER BY written_at DESC, count DESC, window_end DESC, prev_count DESC,
                                    alarm_type DESC) = 1"""

COMPACT_WINDOW_STORE = f"""SELECT dimension, key, window_start, window_end, count, prev_count, alarm_type, written_at
FROM ({COMPACTED})"""

REPORT_ROWS = report_select(f"({COMPACTED})")

UPSERT_WINDOW_STORE = f"""WITH {classified_cte()},
fresh AS (SELECT dimension, key, window_start, window_end, count, prev_count, alarm_type FROM classified),
kept AS (
  SELECT dimension, key, window_start, window_end, count, prev_count, alarm_type FROM ({COMPACTED}) c
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.dimension = c.dimension AND f.key = c.key
                                          AND f.window_start = c.window_start)
)
SELECT * FROM fresh UNION ALL SELECT * FROM kept"""

STORE_RECONCILE = f"""WITH {classified_cte()},
stored AS ({COMPACTED}),
bounds AS (SELECT (SELECT min(window_start) FROM classified) AS lo, (SELECT max(window_start) FROM stored) AS hi),
s AS (SELECT dimension, key, window_start, count FROM stored, bounds WHERE window_start BETWEEN lo AND hi),
c AS (SELECT dimension, key, window_start, count FROM classified, bounds WHERE window_start BETWEEN lo AND hi)
SELECT dimension, key, window_start, s.count AS stored_count, c.count AS computed_count,
  CASE WHEN s.count IS NULL THEN 'missing' WHEN c.count IS NULL THEN 'extra' ELSE 'different' END AS status
FROM s FULL OUTER JOIN c USING (dimension, key, window_start)
WHERE s.count IS DISTINCT FROM c.count"""

RESUME_MONITOR = f"""WITH stored AS ({COMPACTED}),
r AS (SELECT max(window_end) AS resume_at FROM ({STORE_UTC})),
seed AS (SELECT dimension, key, arg_max(count, window_start) AS last_count FROM stored GROUP BY ALL),
stacked AS (
  SELECT 'src' AS dimension, src AS key, ts FROM alerts WHERE src IS NOT NULL
  UNION ALL SELECT 'proto', proto, ts FROM alerts WHERE proto IS NOT NULL
  UNION ALL SELECT 'dst_port', dst_port, ts FROM alerts WHERE proto IS DISTINCT FROM 'ICMP' AND dst_port IS NOT NULL
), counted AS (
  SELECT dimension, key, (epoch_us(ts) // {W_US}) * {W_US} AS s, count(*) AS count FROM stacked, r
  WHERE (epoch_us(ts) // {W_US}) * {W_US} >= epoch_us(resume_at) GROUP BY ALL
), prev AS (
  SELECT c.*, coalesce(lag(count) OVER (PARTITION BY dimension, key ORDER BY s), seed.last_count, 0) AS prev_count
  FROM counted c LEFT JOIN seed USING (dimension, key)
)
SELECT dimension, key, make_timestamp(s) AS window_start, make_timestamp(s + {W_US}) AS window_end, count, prev_count,
  CASE WHEN count > 500 THEN 'AlarmCount' WHEN count > 5 * prev_count THEN 'AlarmGrowth' ELSE 'NormalState' END
    AS alarm_type
FROM prev"""

SAVED_REPORT_DASHBOARD = f"""SELECT make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute, alarmtype,
  count(*) AS reports, sum(CAST(count AS BIGINT)) AS alerts
FROM ({SAVED_UTC}) GROUP BY ALL"""

SAVED_REPORT_KEY_TOTALS = f"""SELECT CASE WHEN ip IS NOT NULL THEN 'ip' WHEN port IS NOT NULL THEN 'port'
            WHEN protocol IS NOT NULL THEN 'protocol' ELSE 'none' END AS "column",
  coalesce(ip, port, protocol) AS value, count(*) AS reports,
  count(*) FILTER (WHERE alarmtype = 'AlarmCount') AS count_alarms,
  count(*) FILTER (WHERE alarmtype = 'AlarmGrowth') AS growth_alarms,
  sum(CAST(count AS BIGINT)) AS alerts, max("timestamp") AS last_ts
FROM ({SAVED_UTC}) GROUP BY ALL"""

SINK_DUPLICATE_AUDIT = f"""SELECT alarmtype, count, protocol, ip, port, "timestamp", count(*) AS copies
FROM ({SAVED_UTC}) GROUP BY ALL HAVING count(*) > 1"""
