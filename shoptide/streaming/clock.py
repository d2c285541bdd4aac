"""A shifted event-time column used for watermarking.

Spark's initial watermark is the epoch, so events at or before it would be dropped as late. Streams are
therefore watermarked on a *clock* column: event time plus a fixed offset large enough for any date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_micros, window

from shoptide.functions.time import DAY_MS, EVENT_TIME, epoch_us, duration_to_ms

CLOCK = "clock"
LEAD_MS = 1_000_000 * DAY_MS


def event_time_to_clock(event_time: Column | str = EVENT_TIME) -> Column:
    """Convert an event time to a clock timestamp."""
    return timestamp_micros(epoch_us(event_time) + LEAD_MS * 1_000)


def clock_to_event_time(clock: Column | str) -> Column:
    """Convert a clock timestamp back to event time."""
    return timestamp_micros(epoch_us(clock) - LEAD_MS * 1_000)


def clock_window(size: str, offset_ms: int = 0) -> Column:
    """Return a tumbling window on the clock column, aligned to the epoch plus ``offset_ms`` in event time."""
    return window(
        CLOCK,
        size,
        size,
        f"{(LEAD_MS + offset_ms) % duration_to_ms(size)} milliseconds",
    )
