"""Durations, epoch times, local days and window boundaries."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    unix_millis,
)

EVENT_TIME = "event_time"
SHOP_UTC_OFFSET_HOURS = 8

_UNIT_MILLIS = {
    "millisecond": 1,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}
HOUR_MS = _UNIT_MILLIS["hour"]
DAY_MS = _UNIT_MILLIS["day"]


def duration_to_ms(duration: str) -> int:
    """Convert a duration such as ``"15 minutes"`` to milliseconds."""
    match = re.fullmatch(r"([0-9]+) +([a-z]+?)s?", duration.strip())
    if not match or match[2] not in _UNIT_MILLIS:
        units = ", ".join(_UNIT_MILLIS)
        raise ValueError(
            f"expected a whole number and a unit ({units}), got {duration!r}"
        )
    return int(match[1]) * _UNIT_MILLIS[match[2]]


def duration_to_us(duration: str) -> int:
    """Convert a duration such as ``"15 minutes"`` to microseconds."""
    return duration_to_ms(duration) * 1_000


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def epoch_ms(timestamp: Column | str = EVENT_TIME) -> Column:
    """Convert a timestamp to whole epoch milliseconds."""
    return unix_millis(timestamp)


def epoch_us(timestamp: Column | str = EVENT_TIME) -> Column:
    """Convert a timestamp to epoch microseconds, preserving its full precision."""
    return unix_micros(timestamp)


def elapsed_us(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return epoch_us(end) - epoch_us(start)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds elapsed from ``start`` to ``end``."""
    return floor_div(elapsed_us(start, end), 1_000)


def local_day(
    timestamp: Column | str = EVENT_TIME, utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS
) -> Column:
    """Return the calendar date of a timestamp at a fixed UTC offset."""
    epoch_days = floor_div(epoch_ms(timestamp) + utc_offset_hours * HOUR_MS, DAY_MS)
    return date_from_unix_date(epoch_days.cast("int"))


def tumbling_window_end(size: str, timestamp: Column | str = EVENT_TIME) -> Column:
    """Return the exclusive end, in epoch milliseconds, of a timestamp's tumbling window."""
    return (
        floor_to_multiple(epoch_ms(timestamp), duration_to_ms(size))
        + duration_to_ms(size)
    ).alias("window_end")


def first_window_end(time_ms: Column, size: str, slide: str) -> Column:
    """Return the end of the earliest sliding window that contains ``time_ms``."""
    return (
        floor_to_multiple(time_ms - duration_to_ms(size), duration_to_ms(slide))
        + duration_to_ms(slide)
        + duration_to_ms(size)
    )


def last_window_end(time_ms: Column, size: str, slide: str) -> Column:
    """Return the end of the latest sliding window that contains ``time_ms``."""
    return floor_to_multiple(time_ms, duration_to_ms(slide)) + duration_to_ms(size)
