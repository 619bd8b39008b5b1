"""Approximate jobs against exact brute-force answers, within their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from floodwatch.plans import analyses
from floodwatch.sources.tables import read_alerts
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_sources_within_bound(spark, scale):
    folder = data_dir(scale)
    approx = {r["window_start"]: (r["alerts"], r["sources"]) for r in analyses.approx_distinct_sources(spark, folder).collect()}
    alerts = read_alerts(spark, folder)
    start = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(10_000_000)))
    exact = alerts.groupBy(start.alias("w")).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("src").alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        alerts_n, sources = approx[r["w"]]
        assert alerts_n == r["n"]
        assert abs(sources - r["d"]) <= max(0.05 * r["d"], 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_count_quantiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    got = analyses.approx_window_count_quantiles(spark, folder).collect()
    counts = analyses.classify_alarm(spark, folder).select("dimension", "count").toPandas()
    assert len(got) == 12
    for r in got:
        values = sorted(counts.loc[counts["dimension"] == r["dimension"], "count"].tolist())
        n = len(values)
        lo_rank = math.floor(r["q"] * n - 0.01 * n)
        hi_rank = math.ceil(r["q"] * n + 0.01 * n)
        # Ranks (1..n) holding the returned value must meet the band q*n +/- 0.01*n.
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and any(lo_rank <= k <= hi_rank for k in ranks), (r, n)
