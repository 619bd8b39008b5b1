"""Comparing query results as multisets of rows, independent of order and zone."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    try:
        if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        ts = pd.Timestamp(v)
        return _norm(ts)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> Counter:
    pdf = pdf[list(columns)]
    out = Counter()
    for row in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in row)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    # Arrow keeps timestamps as UTC instants; naive values are then UTC wall clock.
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]) and getattr(pdf[c].dt, "tz", None) is None:
            tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
            pdf[c] = pdf[c].dt.tz_localize(tz).dt.tz_convert("UTC").dt.tz_localize(None)
    return list(df.columns), rows_of(pdf, df.columns)


def duck_rows(sql: str, folder: str, tables, columns) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pdf = con.execute(sql).df()
    assert set(columns) <= set(pdf.columns), (columns, list(pdf.columns))
    return rows_of(pdf, columns)


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:limit]}; extra e.g. {list(extra)[:limit]}"
    )
