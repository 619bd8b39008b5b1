"""Previous-window counts and alarm labels.

A key's previous count is the count of its latest earlier *non-empty* window,
however old, and 0 for its first window: empty windows emit nothing and reset
nothing. The labels are ``AlarmCount`` when the count is strictly above the
limit, else ``AlarmGrowth`` when strictly above ``growth_factor`` times the
previous count, else ``NormalState``. Analyses never share state.

The previous count is a ``lag`` over each key's windows, after the alerts have
been reduced to one count per key and window. A key's window partition therefore
grows with the time span covered (span / window length), never with the alert
volume: a flooding source with a third of all alerts has no more rows here than
a quiet one. For very long histories (years of 10-second windows) the windows
can be cut into fixed time segments instead: ``lag`` then runs per key and
segment in parallel, and the first window of each segment takes the last count
of the key's latest earlier non-empty segment from a small per-segment summary.
Both ways are exact for any gap length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.settings import ALARM_COUNT, ALARM_GROWTH, NORMAL_STATE, AlarmSettings

# Windows per lag segment when segmenting: a segment's windows are ordered in one
# task. ``None`` orders each key's whole history in one window partition, which
# needs one shuffle less and suits spans up to millions of windows per key.
DEFAULT_SEGMENT_WINDOWS: int | None = None


def with_previous_count(
    counts: DataFrame,
    by: Sequence[str] = (),
    segment_windows: int | None = DEFAULT_SEGMENT_WINDOWS,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Adds ``prev_count`` to window counts keyed by ``(*by, dimension, key)``.

    ``initial`` optionally holds ``(*by, dimension, key, last_count)``: the count of
    each key's window before the first one in ``counts`` (state restored from an
    earlier run). ``segment_windows`` cuts each key's history into segments of
    that many windows; ``None`` orders the whole history in one window partition.
    """
    keys = [*by, "dimension", "key"]
    if segment_windows is None:
        ordered = Window.partitionBy(*keys).orderBy("window_start")
        out = counts.withColumn("_lag", F.lag("count").over(ordered))
        if initial is not None:
            out = out.join(initial.select(*keys, F.col("last_count").alias("_carry")), keys, "left")
            return out.withColumn("prev_count", F.coalesce("_lag", "_carry", F.lit(0)).cast("long")).drop("_lag", "_carry")
        return out.withColumn("prev_count", F.coalesce("_lag", F.lit(0)).cast("long")).drop("_lag")

    start_us = F.unix_micros("window_start")
    segment_us = (F.unix_micros("window_end") - start_us) * F.lit(int(segment_windows))
    segmented = counts.withColumn("_seg", F.floor(start_us / segment_us))

    in_segment = Window.partitionBy(*keys, "_seg").orderBy("window_start")
    whole_segment = in_segment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = segmented.select(
        "*",
        F.lag("count").over(in_segment).alias("_lag"),
        F.last("count").over(whole_segment).alias("_seg_last"),
    )

    # One row per key and non-empty segment (its first window, the one without a
    # lag), carrying the segment's last count to the key's next segment.
    firsts = local.where(F.col("_lag").isNull()).select(*keys, "_seg", "_seg_last")
    across = Window.partitionBy(*keys).orderBy("_seg")
    carry = firsts.select(*keys, "_seg", F.lag("_seg_last").over(across).alias("_carry"))
    if initial is not None:
        seed = initial.select(*keys, F.col("last_count").alias("_seed"))
        carry = carry.join(seed, keys, "left").select(
            *keys, "_seg", F.coalesce("_carry", "_seed").alias("_carry")
        )

    # The windowed side is already partitioned and sorted by (key, segment), so
    # only the small carry side moves; a left join also keeps Catalyst from
    # adding inferred filters that would split the shared count exchange.
    joined = local.join(carry, [*keys, "_seg"], "left")
    return joined.withColumn("prev_count", F.coalesce("_lag", "_carry", F.lit(0)).cast("long")).drop(
        "_seg", "_lag", "_seg_last", "_carry"
    )


def alarm_type(settings: AlarmSettings, count: str = "count", prev_count: str = "prev_count"):
    """The window label; the count alarm wins and both tests are strict."""
    return (
        F.when(F.col(count) > F.lit(int(settings.limit)), F.lit(ALARM_COUNT))
        .when(F.col(count) > F.lit(int(settings.growth_factor)) * F.col(prev_count), F.lit(ALARM_GROWTH))
        .otherwise(F.lit(NORMAL_STATE))
    )


def label_windows(counts_with_prev: DataFrame, settings: AlarmSettings) -> DataFrame:
    """Adds ``alarm_type`` from ``count`` and ``prev_count``."""
    return counts_with_prev.withColumn("alarm_type", alarm_type(settings))


def count_alarms(counts: DataFrame, limit: int) -> DataFrame:
    """Windows whose count is strictly above ``limit``; needs no previous count."""
    return counts.where(F.col("count") > F.lit(int(limit)))


def growth_alarms(counts_with_prev: DataFrame, growth_factor: int) -> DataFrame:
    """Windows whose count is strictly above ``growth_factor`` times the previous count."""
    return counts_with_prev.where(F.col("count") > F.lit(int(growth_factor)) * F.col("prev_count"))
