"""Reference SQL (DuckDB dialect) for the alert-archive jobs in ``analyses``.

Each constant states what the job of the same name returns, over the table
``alerts`` registered as a view; tests compare the Spark jobs with it. Windows
are numbered from epoch microseconds, and times are UTC wall-clock timestamps.
"""

from __future__ import annotations

W_US = 10_000_000


def _stacked(dims=("src", "proto", "dst_port")) -> str:
    parts = {
        "src": "SELECT 'src' AS dimension, src AS key, ts FROM alerts WHERE src IS NOT NULL AND ts IS NOT NULL",
        "proto": "SELECT 'proto' AS dimension, proto AS key, ts FROM alerts WHERE proto IS NOT NULL AND ts IS NOT NULL",
        "dst_port": (
            "SELECT 'dst_port' AS dimension, dst_port AS key, ts FROM alerts "
            "WHERE proto IS DISTINCT FROM 'ICMP' AND dst_port IS NOT NULL AND ts IS NOT NULL"
        ),
    }
    return "\n  UNION ALL ".join(parts[d] for d in dims)


def classified_cte(w_us: int = W_US, limit: int = 500, growth: int = 5, dims=("src", "proto", "dst_port")) -> str:
    """CTEs ending in ``classified``: the labelled long form."""
    return f"""stacked AS (
  {_stacked(dims)}
), counted AS (
  SELECT dimension, key, (epoch_us(ts) // {w_us}) * {w_us} AS s, count(*) AS count
  FROM stacked GROUP BY ALL
), prev AS (
  SELECT *, coalesce(lag(count) OVER (PARTITION BY dimension, key ORDER BY s), 0) AS prev_count FROM counted
), classified AS (
  SELECT dimension, key, s, make_timestamp(s) AS window_start, make_timestamp(s + {w_us}) AS window_end,
    count, prev_count,
    CASE WHEN count > {limit} THEN 'AlarmCount' WHEN count > {growth} * prev_count THEN 'AlarmGrowth'
         ELSE 'NormalState' END AS alarm_type
  FROM prev
)"""


# Key routing by shape, first whole-string match wins: ip, then port, then protocol.
ROUTE = """CASE WHEN regexp_full_match(key, '(?s)[0-9]{3}.[0-9]{3}.[0-9]{3}.[0-9]+') THEN 'ip'
     WHEN regexp_full_match(key, '[0-9]+') THEN 'port'
     WHEN regexp_full_match(key, '[A-Za-z0-9_]+') THEN 'protocol' END"""


def report_select(source: str = "classified", routing: str = "pattern") -> str:
    target = ROUTE if routing == "pattern" else (
        "CASE dimension WHEN 'src' THEN 'ip' WHEN 'dst_port' THEN 'port' WHEN 'proto' THEN 'protocol' END"
    )
    return f"""SELECT alarm_type, count,
  CASE WHEN t = 'protocol' THEN key END AS protocol,
  CASE WHEN t = 'ip' THEN key END AS ip,
  CASE WHEN t = 'port' THEN key END AS port,
  make_timestamp(epoch_us(window_end) - 1000) AS report_ts
FROM (SELECT *, {target} AS t FROM {source})"""


def _counts_by(column: str, where: str = "TRUE") -> str:
    return f"""SELECT {column}, make_timestamp(s) AS window_start, make_timestamp(s + {W_US}) AS window_end, count(*) AS count
FROM (SELECT {column}, (epoch_us(ts) // {W_US}) * {W_US} AS s FROM alerts WHERE {where})
GROUP BY {column}, s"""


CLASSIFY_ALARM = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, window_end, count, prev_count, alarm_type FROM classified"""

PREVIOUS_WINDOW_COUNT = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, count, prev_count FROM classified"""

THRESHOLD_ALARM = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, count FROM classified WHERE count > 500"""

GROWTH_ALARM = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, count, prev_count FROM classified WHERE count > 5 * prev_count"""

COUNT_BY_SOURCE = _counts_by("src", "src IS NOT NULL")
COUNT_BY_PROTOCOL = _counts_by("proto", "proto IS NOT NULL")
COUNT_BY_PORT = _counts_by("dst_port", "proto IS DISTINCT FROM 'ICMP' AND dst_port IS NOT NULL")

EXCLUDE_ICMP = "SELECT alert_id, proto, dst_port FROM alerts WHERE proto IS DISTINCT FROM 'ICMP'"

PACKET_RATE = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, count, count / 10.0 AS rate FROM classified"""

SOURCE_REPORT = f"WITH {classified_cte(dims=('src',))}\n{report_select()}"
PROTOCOL_REPORT = f"WITH {classified_cte(dims=('proto',))}\n{report_select()}"
PORT_REPORT = f"WITH {classified_cte(dims=('dst_port',))}\n{report_select()}"
COMBINED_REPORT = f"WITH {classified_cte()}\n{report_select()}"
DIMENSION_ROUTED_REPORT = f"WITH {classified_cte()}\n{report_select(routing='dimension')}"

REPORT_CONSOLE_SINK = f"""WITH {classified_cte()}, reports AS ({report_select()})
SELECT 'Report(' || alarm_type || ',' || CAST(count AS VARCHAR) || ',' || coalesce(protocol, 'null') || ','
  || coalesce(ip, 'null') || ',' || coalesce(port, 'null') || ',' || strftime(report_ts, '%Y-%m-%d %H:%M:%S.%g')
  || ')' AS line
FROM reports"""

MULTI_WINDOW_REPORT = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH {classified_cte(w * 1_000_000)}
SELECT CAST({w} AS INTEGER) AS w_seconds, dimension, key, window_start, window_end, count, prev_count, alarm_type
FROM classified)"""
    for w in (10, 60, 300)
)

ROUTE_KEY = f"""WITH {classified_cte()}
SELECT dimension, key,
  CASE WHEN t = 'protocol' THEN key END AS protocol,
  CASE WHEN t = 'ip' THEN key END AS ip,
  CASE WHEN t = 'port' THEN key END AS port
FROM (SELECT DISTINCT dimension, key FROM classified), LATERAL (SELECT {ROUTE} AS t)"""

WINDOW_CLOSE_TIME = f"""SELECT DISTINCT make_timestamp(s) AS window_start, make_timestamp(s + {W_US}) AS window_end,
  make_timestamp(s + {W_US} - 1000) AS report_ts
FROM (SELECT (epoch_us(ts) // {W_US}) * {W_US} AS s FROM alerts)"""

ALARM_MESSAGES = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, alarm_type,
  CASE alarm_type WHEN 'AlarmCount' THEN 'Number of possible requests exceed limit! Requests: '
                  ELSE 'Sudden increase of requests! Requests: ' END || CAST(count AS VARCHAR) AS message
FROM classified WHERE alarm_type <> 'NormalState'"""

ALERT_SUMMARY = """SELECT alert_id,
  coalesce(msg, 'null') || ' source: ' || coalesce(src, 'null') || ' timestamp: '
  || strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S') || '.'
  || coalesce(nullif(rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0') AS summary
FROM alerts"""

ALARM_TOTALS = f"""WITH {classified_cte()},
grid AS (
  SELECT d AS dimension, a AS alarm_type
  FROM (VALUES ('src'), ('proto'), ('dst_port')) ds(d), (VALUES ('AlarmCount'), ('AlarmGrowth'), ('NormalState')) al(a)
), totals AS (
  SELECT dimension, alarm_type, count(*) AS windows, sum(count) AS alerts FROM classified GROUP BY ALL
)
SELECT g.dimension, g.alarm_type, coalesce(t.windows, 0) AS windows, coalesce(t.alerts, 0) AS alerts
FROM grid g LEFT JOIN totals t USING (dimension, alarm_type)"""

ALARM_TIMELINE = f"""WITH {classified_cte()}
SELECT dimension, window_start, alarm_type, count(*) AS keys, sum(count) AS alerts FROM classified GROUP BY ALL"""

KEY_ALARM_SUMMARY = f"""WITH {classified_cte()}
SELECT dimension, key, count(*) AS windows, sum(count) AS alerts,
  count(*) FILTER (WHERE alarm_type = 'AlarmCount') AS count_alarms,
  count(*) FILTER (WHERE alarm_type = 'AlarmGrowth') AS growth_alarms,
  max(count) AS peak_count, min(window_start) AS first_window_start, max(window_start) AS last_window_start
FROM classified GROUP BY ALL"""

ALARM_EPISODES = f"""WITH {classified_cte()},
islands AS (
  SELECT *, s // {W_US} - row_number() OVER (PARTITION BY dimension, key ORDER BY s) AS island
  FROM classified WHERE alarm_type <> 'NormalState'
)
SELECT dimension, key, min(window_start) AS episode_start, max(window_end) AS episode_end,
  count(*) AS windows, sum(count) AS alerts, max(count) AS peak_count
FROM islands GROUP BY dimension, key, island"""

COUNT_CONSERVATION_CHECK = f"""WITH {classified_cte()},
expected AS (
  SELECT 'src' AS dimension, count(*) FILTER (WHERE src IS NOT NULL) AS expected FROM alerts
  UNION ALL SELECT 'proto', count(*) FILTER (WHERE proto IS NOT NULL) FROM alerts
  UNION ALL SELECT 'dst_port', count(*) FILTER (WHERE proto IS DISTINCT FROM 'ICMP' AND dst_port IS NOT NULL)
  FROM alerts
), summed AS (SELECT dimension, sum(count) AS counted FROM classified GROUP BY ALL)
SELECT e.dimension, e.expected, coalesce(c.counted, 0) AS counted, e.expected = coalesce(c.counted, 0) AS ok
FROM expected e LEFT JOIN summed c USING (dimension)"""

TOP_SOURCES_PER_WINDOW = f"""SELECT window_start, CAST(rank AS INTEGER) AS rank, src, count FROM (
  SELECT window_start, src, count, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, src) AS rank
  FROM ({COUNT_BY_SOURCE})
) WHERE rank <= 10"""

SOURCE_FLOOD_SHARE = f"""WITH c AS ({COUNT_BY_SOURCE}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, src) AS r FROM c),
totals AS (SELECT window_start, sum(count) AS alerts FROM c GROUP BY window_start)
SELECT t.window_start, t.alerts, r.src AS top_src, r.count AS top_count, r.count / t.alerts AS share
FROM totals t JOIN ranked r ON r.window_start = t.window_start AND r.r = 1"""
