"""Data quality checks to run on the input feeds before relying on any analysis of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from shoptide.functions.events import all_not_null
from shoptide.functions.time import elapsed_us, epoch_ms, floor_div
from shoptide.operators.timeline import KeyedTimeline, before, greatest

CANDIDATE_DELAYS_MS = (0, 100, 10_000, 60_000, 600_000, 3_600_000)


def feed_quality_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report total, incomplete and duplicate rows and the time range of each feed, even if empty."""
    return reduce(
        DataFrame.unionByName,
        (_compute_quality_metrics(name, df) for name, df in feeds.items()),
    )


def feed_lateness_profile(
    feeds: Mapping[str, DataFrame], delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Count the rows that would be late for each feed and candidate watermark delay.

    A row's lateness is how far its event time lags the maximum event time logged before it.
    """
    events = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("feed"), "seq", "event_time")
            for name, df in feeds.items()
        ),
    ).filter(all_not_null("event_time"))
    lateness_us = F.greatest(elapsed_us("event_time", "clock"), lit(0))

    def count_late_rows(delay_ms: int) -> Column:
        return F.sum(when(lateness_us > delay_ms * 1_000, col("copies")))

    lateness_stats = (
        KeyedTimeline.of(
            events, ["feed"] if len(feeds) > 1 else [], ["seq"], copies="copies"
        )
        .add(clock=before(greatest(col("event_time"))))
        .rows.groupBy("feed")
        .agg(
            F.sum("copies").alias("timed_rows"),
            array(*map(count_late_rows, delays_ms)).alias("late_rows"),
            floor_div(F.max(lateness_us), 1_000).alias("max_late_ms"),
        )
    )
    feed_names = events.sparkSession.range(1).select(
        explode(lit(list(feeds))).alias("feed")
    )
    return (
        feed_names.join(lateness_stats, "feed", "left")
        .select("*", posexplode(lit(list(delays_ms))).alias("place", "delay_ms"))
        .select(
            "feed",
            col("delay_ms").cast("bigint"),
            "timed_rows",
            get("late_rows", col("place")).alias("late_rows"),
            "max_late_ms",
        )
        .fillna(0)
    )


def _compute_quality_metrics(feed_name: str, df: DataFrame) -> DataFrame:
    data_columns = df.drop("seq").columns
    occurrences = col("count")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, occurrences)))

    return (
        df.groupBy(*data_columns)
        .count()
        .agg(
            lit(feed_name).alias("feed"),
            zeroifnull(F.sum(occurrences)).alias("row_count"),
            count_rows_where(~all_not_null("event_time")).alias("untimed_rows"),
            count_rows_where(~all_not_null(*data_columns)).alias("incomplete_rows"),
            zeroifnull(F.sum(occurrences - 1)).alias("repeated_rows"),
            epoch_ms(F.min("event_time")).alias("first_ms"),
            epoch_ms(F.max("event_time")).alias("last_ms"),
        )
    )
