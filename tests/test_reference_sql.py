"""Each batch job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from floodwatch.plans import analyses, analyses_sql, ingestion, ingestion_sql, investigations, investigations_sql, stored, stored_sql
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck_rows, spark_rows

ALERTS = ("alerts",)
LINES = ("alert_lines", "log_files")
STORE = ("window_store", "alerts")
SAVED = ("saved_reports",)

CASES = {
    "classify_alarm": (analyses.classify_alarm, analyses_sql.CLASSIFY_ALARM, ALERTS),
    "previous_window_count": (analyses.previous_window_count, analyses_sql.PREVIOUS_WINDOW_COUNT, ALERTS),
    "threshold_alarm": (analyses.threshold_alarm, analyses_sql.THRESHOLD_ALARM, ALERTS),
    "growth_alarm": (analyses.growth_alarm, analyses_sql.GROWTH_ALARM, ALERTS),
    "count_by_source": (analyses.count_by_source, analyses_sql.COUNT_BY_SOURCE, ALERTS),
    "count_by_protocol": (analyses.count_by_protocol, analyses_sql.COUNT_BY_PROTOCOL, ALERTS),
    "count_by_port": (analyses.count_by_port, analyses_sql.COUNT_BY_PORT, ALERTS),
    "exclude_icmp": (analyses.exclude_icmp_alerts, analyses_sql.EXCLUDE_ICMP, ALERTS),
    "packet_rate": (analyses.packet_rates, analyses_sql.PACKET_RATE, ALERTS),
    "source_report": (analyses.source_report, analyses_sql.SOURCE_REPORT, ALERTS),
    "protocol_report": (analyses.protocol_report, analyses_sql.PROTOCOL_REPORT, ALERTS),
    "port_report": (analyses.port_report, analyses_sql.PORT_REPORT, ALERTS),
    "combined_report": (analyses.combined_report, analyses_sql.COMBINED_REPORT, ALERTS),
    "dimension_routed_report": (analyses.dimension_routed_report, analyses_sql.DIMENSION_ROUTED_REPORT, ALERTS),
    "report_console_sink": (analyses.report_console_sink, analyses_sql.REPORT_CONSOLE_SINK, ALERTS),
    "multi_window_report": (analyses.multi_window_report, analyses_sql.MULTI_WINDOW_REPORT, ALERTS),
    "route_key": (analyses.route_key, analyses_sql.ROUTE_KEY, ALERTS),
    "window_close_time": (analyses.window_close_time, analyses_sql.WINDOW_CLOSE_TIME, ALERTS),
    "alarm_messages": (analyses.alarm_messages, analyses_sql.ALARM_MESSAGES, ALERTS),
    "alert_summary": (analyses.alert_summary, analyses_sql.ALERT_SUMMARY, ALERTS),
    "alarm_totals": (analyses.alarm_totals_report, analyses_sql.ALARM_TOTALS, ALERTS),
    "alarm_timeline": (analyses.alarm_timeline_report, analyses_sql.ALARM_TIMELINE, ALERTS),
    "key_alarm_summary": (analyses.key_alarm_summary_report, analyses_sql.KEY_ALARM_SUMMARY, ALERTS),
    "alarm_episodes": (analyses.alarm_episode_report, analyses_sql.ALARM_EPISODES, ALERTS),
    "count_conservation_check": (analyses.count_conservation_check, analyses_sql.COUNT_CONSERVATION_CHECK, ALERTS),
    "top_sources_per_window": (analyses.top_sources_per_window, analyses_sql.TOP_SOURCES_PER_WINDOW, ALERTS),
    "source_flood_share": (analyses.source_flood_share, analyses_sql.SOURCE_FLOOD_SHARE, ALERTS),
    "true_traffic_peaks": (investigations.true_traffic_peaks, investigations_sql.TRUE_TRAFFIC_PEAKS, ALERTS),
    "destination_incidents": (investigations.destination_incidents, investigations_sql.DESTINATION_INCIDENTS, ALERTS),
    "rule_suppression_impact": (investigations.rule_suppression_impact, investigations_sql.RULE_SUPPRESSION_IMPACT, ALERTS),
    "parse_alert_time": (ingestion.parse_alert_time, ingestion_sql.PARSE_ALERT_TIME, LINES),
    "parse_alerts": (ingestion.parse_alerts, ingestion_sql.PARSE_ALERTS, LINES),
    "quarantine_bad_lines": (ingestion.quarantine_bad_lines, ingestion_sql.QUARANTINE_BAD_LINES, LINES),
    "alert_log_scan": (ingestion.alert_log_scan, ingestion_sql.ALERT_LOG_SCAN, LINES),
    "ingest_alert_logs": (ingestion.ingest_alert_logs, ingestion_sql.INGEST_ALERT_LOGS, LINES),
    "log_ingest_quality": (ingestion.log_ingest_quality, ingestion_sql.LOG_INGEST_QUALITY, LINES),
    "late_alert_audit": (ingestion.late_alert_audit, ingestion_sql.LATE_ALERT_AUDIT, LINES),
    "batch_monitor": (ingestion.batch_monitor, ingestion_sql.BATCH_MONITOR, LINES),
    "compact_window_store": (stored.compact_window_store, stored_sql.COMPACT_WINDOW_STORE, STORE),
    "report_rows": (stored.report_rows_from_store, stored_sql.REPORT_ROWS, STORE),
    "upsert_window_store": (stored.upsert_window_store, stored_sql.UPSERT_WINDOW_STORE, STORE),
    "store_reconcile": (stored.store_reconcile, stored_sql.STORE_RECONCILE, STORE),
    "resume_monitor": (stored.resume_monitor, stored_sql.RESUME_MONITOR, STORE),
    "saved_report_dashboard": (stored.saved_report_dashboard, stored_sql.SAVED_REPORT_DASHBOARD, SAVED),
    "saved_report_key_totals": (stored.saved_report_key_totals, stored_sql.SAVED_REPORT_KEY_TOTALS, SAVED),
    "sink_duplicate_audit": (stored.sink_duplicate_audit, stored_sql.SINK_DUPLICATE_AUDIT, SAVED),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql, tables = CASES[name]
    folder = data_dir(scale)
    columns, actual = spark_rows(job(spark, folder))
    expected = duck_rows(sql, folder, tables, columns)
    assert_same_rows(actual, expected)
