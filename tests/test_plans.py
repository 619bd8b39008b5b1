"""Physical-plan properties: single scans, no Python in batch jobs, pushed filters."""

from __future__ import annotations

import re

import pytest

from floodwatch.operators.ingest import accepted, distinct_lines, parse_lines
from floodwatch.plans import analyses, ingestion, stored
from floodwatch.settings import DEFAULT_SETTINGS
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_combined_report_scans_alerts_once(spark):
    plan = plan_text(analyses.combined_report(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    # One aggregate exchange for the counts and one for the previous-count window.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    # Partial aggregation happens before the shuffle.
    assert "partial_count" in plan


def test_window_lengths_share_one_shuffle_by_key(spark):
    plan = plan_text(analyses.multi_window_report(spark, data_dir("sf0.001")))
    # One exchange for the fine counts and one by key, in which all lengths are counted and compared.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def windows_of_log_lines(spark, folder):
    """What the batch monitor computes before it writes."""
    parsed = parse_lines(distinct_lines(ingestion.read_lines(spark, folder)), 2022)
    return analyses.classify(accepted(parsed), DEFAULT_SETTINGS)


@pytest.mark.parametrize(
    "job",
    [
        analyses.classify_alarm,
        analyses.multi_window_report,
        analyses.alarm_episode_report,
        analyses.top_sources_per_window,
        windows_of_log_lines,
        ingestion.late_alert_audit,
        stored.resume_monitor,
    ],
)
def test_batch_jobs_run_no_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = plan_text(analyses.top_sources_per_window(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_time_bounds_reach_the_scan(spark):
    plan = plan_text(stored.resume_monitor(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts,", plan)
    plan = plan_text(stored.store_reconcile(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(ts,", plan)


def test_threshold_alarm_needs_no_window_function(spark):
    plan = plan_text(analyses.threshold_alarm(spark, data_dir("sf0.001")))
    assert "Window " not in plan and "Window [" not in plan
