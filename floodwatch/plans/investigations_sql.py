"""Reference SQL (DuckDB dialect) for the jobs in ``investigations``, over the view ``alerts``."""

from __future__ import annotations

from floodwatch.plans.analyses_sql import W_US, _stacked, classified_cte

TRUE_TRAFFIC_PEAKS = f"""WITH {classified_cte()},
spans AS (
  SELECT dimension, key, epoch_us(ts) AS us, count(*) OVER (
    PARTITION BY dimension, key ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND {W_US - 1} FOLLOWING) AS n
  FROM stacked
), best AS (
  SELECT dimension, key, n AS peak_count, make_timestamp(us) AS peak_start FROM spans
  QUALIFY row_number() OVER (PARTITION BY dimension, key ORDER BY n DESC, us) = 1
), fixed AS (SELECT dimension, key, max(count) AS window_peak FROM classified GROUP BY ALL)
SELECT *, peak_count > 500 AND window_peak <= 500 AS missed FROM best JOIN fixed USING (dimension, key)"""

DESTINATION_INCIDENTS = f"""WITH {classified_cte(dims=('src',))},
dst_counts AS (
  SELECT dst, epoch_us(ts) // {W_US} AS w, count(*) AS n FROM alerts WHERE dst IS NOT NULL GROUP BY ALL
), dst_prev AS (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY dst ORDER BY w), 0) AS p FROM dst_counts
), islands AS (
  SELECT *, w - row_number() OVER (PARTITION BY dst ORDER BY w) AS island FROM dst_prev WHERE n > 500 OR n > 5 * p
), incidents AS (
  SELECT dst, min(w) AS first_w, max(w) AS last_w, max(n) AS peak_count FROM islands GROUP BY dst, island
), hits AS (
  SELECT i.dst, first_w, last_w, peak_count, a.src, count(*) AS n
  FROM incidents i JOIN alerts a ON a.dst = i.dst AND epoch_us(a.ts) // {W_US} BETWEEN first_w AND last_w GROUP BY ALL
), marked AS (
  SELECT *, EXISTS (SELECT 1 FROM classified c WHERE c.key = hits.src AND c.alarm_type = 'AlarmCount'
                    AND c.s // {W_US} BETWEEN first_w AND last_w) AS floods
  FROM hits
)
SELECT dst, make_timestamp(first_w * {W_US}) AS incident_start, make_timestamp((last_w + 1) * {W_US}) AS incident_end,
  sum(n) AS alerts, any_value(peak_count) AS peak_count, count(src) AS sources,
  first(src ORDER BY n DESC, src) AS top_src, max(n) / sum(n) AS top_share,
  count(*) FILTER (WHERE floods) AS flooding_sources
FROM marked GROUP BY dst, first_w, last_w"""

# Every message is left out in turn, and all remaining alerts are labelled anew.
RULE_SUPPRESSION_IMPACT = f"""WITH {classified_cte()},
msgs AS (SELECT DISTINCT msg FROM alerts),
dims AS (SELECT unnest(['src', 'proto', 'dst_port']) AS dimension),
held AS (
  SELECT msg, dimension, key, (epoch_us(ts) // {W_US}) * {W_US} AS s, count(*) AS n
  FROM ({_stacked().replace(", ts FROM", ", ts, msg FROM")}) GROUP BY ALL
), rest AS (
  SELECT m.msg, c.dimension, c.key, c.s, c.count - coalesce(h.n, 0) AS count
  FROM msgs m CROSS JOIN classified c
  LEFT JOIN held h ON h.msg IS NOT DISTINCT FROM m.msg AND h.dimension = c.dimension AND h.key = c.key AND h.s = c.s
), after AS (
  SELECT *, count > 500 AS flood,
    count > 500 OR count > 5 * coalesce(lag(count) OVER (PARTITION BY msg, dimension, key ORDER BY s), 0) AS alarmed
  FROM rest WHERE count > 0
), compared AS (
  SELECT m.msg, c.dimension, c.alarm_type <> 'NormalState' AS was, c.alarm_type = 'AlarmCount' AS was_flood,
    coalesce(a.alarmed, false) AS is_now, coalesce(a.flood, false) AS is_flood
  FROM msgs m CROSS JOIN classified c
  LEFT JOIN after a ON a.msg IS NOT DISTINCT FROM m.msg AND a.dimension = c.dimension AND a.key = c.key AND a.s = c.s
), changes AS (
  SELECT msg, dimension, count(*) FILTER (WHERE was AND NOT is_now) AS alarms_gone,
    count(*) FILTER (WHERE is_now AND NOT was) AS alarms_new, count(*) FILTER (WHERE was_flood AND NOT is_flood) AS floods_gone
  FROM compared GROUP BY ALL
), totals AS (SELECT msg, dimension, sum(n) AS alerts FROM held GROUP BY ALL)
SELECT m.msg, d.dimension, coalesce(t.alerts, 0) AS alerts, coalesce(c.alarms_gone, 0) AS alarms_gone,
  coalesce(c.alarms_new, 0) AS alarms_new, coalesce(c.floods_gone, 0) AS floods_gone
FROM msgs m CROSS JOIN dims d
LEFT JOIN changes c ON c.msg IS NOT DISTINCT FROM m.msg AND c.dimension = d.dimension
LEFT JOIN totals t ON t.msg IS NOT DISTINCT FROM m.msg AND t.dimension = d.dimension"""
