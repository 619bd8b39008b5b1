"""Event-time column functions: log time parsing, window bounds and UTC text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
LEAP_YEAR = 2000

# Sensor log time: month/day-hour:minute:second with an optional fraction of 1 to
# 9 digits; each date and time part has 1 or 2 digits and there is no year.
LOG_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})-(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,9}))?$"
# The same time with the year put in front and an explicit UTC zone behind.
LOG_TIME_FORMAT = "yyyy/M/d-H:m:s[.SSSSSSSSS]X"
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(raw: Column | str, year: int | Column) -> Column:
    """Parse a year-less sensor time in ``year``, in UTC, truncated to microseconds.

    Trailing white space is ignored. Any other shape (leading blank, a year part,
    letters) gives null, and so does an instant that does not exist, such as
    29 February in a common year, month 13, hour 25 or second 60. One pattern
    match checks the shape; the date-time formatter, told the zone explicitly,
    rejects impossible instants and keeps the session zone out of it.
    """
    text = F.rtrim(_col(raw), F.lit(WHITE_SPACE))
    digits = F.lpad(year.cast("string"), 4, "0") if isinstance(year, Column) else F.lit(f"{int(year):04d}")
    stamped = F.concat(digits, F.lit("/"), text, F.lit("Z"))
    parsed = F.try_to_timestamp(stamped, F.lit(LOG_TIME_FORMAT))
    return F.when(text.rlike(LOG_TIME_PATTERN), parsed)


def nearest_log_time(raw: Column | str, near: Column | str, max_days: int = 183) -> Column:
    """Parse a year-less sensor time in the year that brings it nearest to ``near``.

    Of two instants equally near, the earlier one counts. Null if the text is a real
    time in none of the years around ``near``, if the nearest instant is more than
    ``max_days`` away, or if ``near`` is null.
    """
    near_us = F.unix_micros(_col(near))
    # The year in UTC, whatever the session zone.
    year = F.year(F.date_from_unix_date(F.floor(near_us / F.lit(MICROS_PER_DAY)).cast("int")))

    def moved(parsed: Column, shift: int) -> Column:
        """Distance and instant of the parsed time in another year, null if that year lacks the day or it is too far."""
        us = F.unix_micros(parsed)
        day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
        there = F.add_months(day, (year + (shift - LEAP_YEAR)) * 12)
        there_us = F.unix_date(there).cast("long") * MICROS_PER_DAY + F.pmod(us, F.lit(MICROS_PER_DAY))
        away = F.abs(there_us - near_us)
        real = (F.dayofmonth(there) == F.dayofmonth(day)) & (away <= max_days * MICROS_PER_DAY)
        return F.when(real, F.struct(away.alias("us"), F.timestamp_micros(there_us).alias("ts")))

    # The text is parsed once, in a year that has every day; as an array's element it is not parsed again where it is used.
    once = F.array(parse_log_time(raw, LEAP_YEAR))
    return F.get(F.transform(once, lambda parsed: F.array_min(F.array(*[moved(parsed, shift) for shift in (-1, 0, 1)]))["ts"]), F.lit(0))


def window_start_micros(ts: Column | str, window_seconds: int | Column) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``, in epoch microseconds."""
    us = F.unix_micros(_col(ts))
    length = window_micros(window_seconds)
    return us - F.pmod(us, length)


def window_micros(window_seconds: int | Column) -> Column:
    if isinstance(window_seconds, Column):
        return window_seconds.cast("long") * MICROS_PER_SECOND
    return F.lit(int(window_seconds) * MICROS_PER_SECOND)


def close_time(window_end: Column | str) -> Column:
    """The window's last millisecond: its end minus exactly one millisecond."""
    return F.timestamp_micros(F.unix_micros(_col(window_end)) - 1000)


def utc_text(ts: Column | str, fraction: str = "trimmed") -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC plus a fraction.

    ``fraction="trimmed"`` appends ``.`` and the second's fraction without trailing
    zeros, at least one digit (``.0`` for a whole second); ``"millis"`` appends
    exactly three digits. Built from epoch arithmetic, so the session zone does
    not matter.
    """
    us = F.unix_micros(_col(ts))
    day_us = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - day_us) / F.lit(MICROS_PER_DAY)).cast("int"))
    second_of_day = (day_us / MICROS_PER_SECOND).cast("long")
    sub = day_us % MICROS_PER_SECOND
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        ((second_of_day / 60).cast("long") % 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )
    if fraction == "millis":
        frac = F.lpad((sub / 1000).cast("long").cast("string"), 3, "0")
    elif fraction == "trimmed":
        trimmed = F.regexp_replace(F.lpad(sub.cast("string"), 6, "0"), "0+$", "")
        frac = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    else:
        raise ValueError(f"unknown fraction style {fraction!r}")
    return F.concat(day.cast("string"), F.lit(" "), clock, F.lit("."), frac)


def wall_clock_as_utc(ntz: Column | str) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant.

    Built from the value's calendar fields, so the session zone plays no part.
    """
    c = _col(ntz)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC")
    )
