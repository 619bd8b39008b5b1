"""Alarm settings and the analysed dimensions.

The monitor counts alerts per key in tumbling event-time windows and labels each
window. The settings below are the job's whole tuning surface; the defaults are
the values the monitor ships with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label names, in precedence order: the count alarm wins over the growth alarm.
ALARM_COUNT = "AlarmCount"
ALARM_GROWTH = "AlarmGrowth"
NORMAL_STATE = "NormalState"
ALARM_TYPES = (ALARM_COUNT, ALARM_GROWTH, NORMAL_STATE)


@dataclass(frozen=True)
class AlarmSettings:
    """Window length in seconds, the per-window alert limit and the growth factor.

    A window is a count alarm when its count is strictly above ``limit``, else a
    growth alarm when its count is strictly above ``growth_factor`` times the
    key's previous non-empty window. The limit does not scale with the window.
    """

    window_seconds: int = 10
    limit: int = 500
    growth_factor: int = 5


DEFAULT_SETTINGS = AlarmSettings()

# Year added to the year-less times of the sensor's alert log.
DEFAULT_YEAR = 2022


@dataclass(frozen=True)
class Dimension:
    """One analysis: a name, the alert column that keys it and an optional row filter.

    Rows failing ``condition`` or with a null key are not counted in this dimension.
    """

    name: str
    key: str
    condition: str | None = None

    def key_or_null(self) -> Column:
        key = F.col(self.key)
        return key if self.condition is None else F.when(F.expr(self.condition), key)


# True unless the protocol is exactly ``ICMP`` (case-sensitive, null-safe).
NOT_ICMP = "NOT (proto <=> 'ICMP')"

SOURCE = Dimension("src", "src")
PROTOCOL = Dimension("proto", "proto")
# Ports are analysed for non-ICMP alerts only; TCP and UDP share a port's count.
PORT = Dimension("dst_port", "dst_port", condition=NOT_ICMP)
# Not one of the monitor's own analyses: used to look into floods from many sources.
DESTINATION = Dimension("dst", "dst")

DEFAULT_DIMENSIONS: tuple[Dimension, ...] = (SOURCE, PROTOCOL, PORT)
DIMENSION_NAMES = tuple(d.name for d in DEFAULT_DIMENSIONS)
