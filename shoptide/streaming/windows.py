"""Streaming tumbling-window aggregations using Spark's built-in watermarks and state.

The window aggregations take a ``condition`` instead of filtered input, so that excluded rows still
advance the watermark. A window's result is emitted once, when the watermark passes its end, and rows
that arrive later are dropped. See `panes` for sliding windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when

from shoptide.functions.events import all_not_null
from shoptide.functions.time import HOUR_MS, SHOP_UTC_OFFSET_HOURS, local_day
from shoptide.operators.bitmaps import count_distinct_positions
from shoptide.operators.windows import with_window_end
from shoptide.streaming.clock import (
    CLOCK,
    LEAD_MS,
    clock_window,
    clock_to_event_time,
    event_time_to_clock,
)
from shoptide.streaming.job import IN_ORDER_DELAY


def watermark_ascending(events: DataFrame) -> DataFrame:
    """Watermark a stream whose rows arrive in event-time order."""
    return watermark_bounded(events, IN_ORDER_DELAY)


def watermark_bounded(events: DataFrame, delay: str) -> DataFrame:
    """Add the ``clock`` column and watermark on it, allowing rows to be out of order by up to ``delay``."""
    return events.withColumn(CLOCK, event_time_to_clock()).withWatermark(CLOCK, delay)


def local_day_window(utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> Column:
    """Return a one-day tumbling window aligned to local midnight."""
    return clock_window("1 day", -utc_offset_hours * HOUR_MS)


def window_day() -> Column:
    """Return the local date of a `local_day_window`."""
    return local_day(clock_to_event_time("window.start"))


def window_counts(
    events: DataFrame, condition: Column, keys: Sequence[str], size: str
) -> DataFrame:
    """Count a watermarked stream's matching rows as ``cnt`` per tumbling window and key, excluding null keys."""
    masked_df = events.withColumn(
        "_counted", condition & all_not_null(*keys)
    ).withColumns({key: when(col("_counted"), col(key)) for key in keys})
    counts = masked_df.groupBy(clock_window(size), *keys).agg(
        count_if("_counted").alias("cnt")
    )
    return _with_window_end(counts.filter(col("cnt") > 0))


def salted_window_counts(
    events: DataFrame, condition: Column, salt: Column, size: str
) -> DataFrame:
    """Compute ``cnt`` per tumbling window by summing the partial counts for each ``salt`` value."""
    counts = (
        events.groupBy(clock_window(size), salt)
        .agg(count_if(condition).alias("partial"))
        .groupBy("window")
        .agg(F.sum("partial").alias("cnt"))
    )
    return _with_window_end(counts.filter(col("cnt") > 0))


def window_distinct_counts(
    events: DataFrame, condition: Column, value_column: str, size: str
) -> DataFrame:
    """Compute the exact distinct count per tumbling window, with state partitioned by value."""
    counts = (
        events.groupBy(
            clock_window(size), when(condition, col(value_column)).alias(value_column)
        )
        .count()
        .groupBy("window")
        .agg(count(value_column).alias("cnt"))
    )
    return _with_window_end(counts.filter(col("cnt") > 0))


def window_bitmap_counts(
    events: DataFrame, condition: Column, position: Column, size: str
) -> DataFrame:
    """Count distinct bitmap positions per tumbling window, storing the bitmap's words as state."""
    windowed_df = events.withColumn("window", clock_window(size))
    return _with_window_end(
        count_distinct_positions(windowed_df, ["window"], when(condition, position))
    )


def running_counts(
    events: DataFrame, group_columns: Sequence[Column | str]
) -> DataFrame:
    """Compute each group's running ``cnt`` and whether it ``is_new`` in this batch, for update mode.

    Unlike ``dropDuplicates``, this pre-aggregates duplicates before the shuffle. On a stream,
    ``current_timestamp`` is the recorded batch timestamp and is stable across retries.
    """
    return (
        events.withColumn("_batch_time", current_timestamp())
        .groupBy(*group_columns)
        .agg(
            count(lit(1)).alias("cnt"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
    )


def _with_window_end(windowed_df: DataFrame) -> DataFrame:
    """Replace a `clock_window` column with ``window_end`` in event time."""
    return with_window_end(windowed_df).withColumn(
        "window_end", col("window_end") - LEAD_MS
    )
