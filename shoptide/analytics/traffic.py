"""Site traffic metrics: page views and unique visitors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit

from shoptide.functions.hashing import (
    bitmap_position,
    validate_bitmap_size,
    polynomial_hash,
    salt,
)
from shoptide.functions.time import tumbling_window_end
from shoptide.operators.bitmaps import count_distinct_positions
from shoptide.operators.filters import filter_page_views
from shoptide.operators.windows import sliding_distinct_counts

WINDOW_SIZE = "1 hour"
BITMAP_BITS = 2**29
BITMAP_SEED = 61


def page_views(user_behavior: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Count page views per tumbling window, returning ``window_end, cnt``."""
    views = filter_page_views(user_behavior, "event_time")
    return views.groupBy(tumbling_window_end(size)).agg(count(lit(1)).alias("cnt"))


def page_views_salted(
    user_behavior: DataFrame, size: str = WINDOW_SIZE, num_buckets: int = 32
) -> DataFrame:
    """Compute `page_views` in two salted stages, so no task merges all of a window's partial counts."""
    return (
        filter_page_views(user_behavior, "event_time")
        .groupBy(tumbling_window_end(size), salt(num_buckets, "user_id", "event_time"))
        .count()
        .groupBy("window_end")
        .agg(F.sum("count").alias("cnt"))
    )


def unique_visitors(user_behavior: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Return exact unique visitor counts per tumbling window as ``window_end, cnt``."""
    views = _get_windowed_views(user_behavior, size)
    return views.groupBy("window_end").agg(count_distinct("user_id").alias("cnt"))


def traffic_summary(user_behavior: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Count page views (including null user ids) and exact unique visitors per tumbling window."""
    return (
        filter_page_views(user_behavior, "event_time")
        .groupBy(tumbling_window_end(size))
        .agg(
            count(lit(1)).alias("page_views"),
            count_distinct("user_id").alias("unique_visitors"),
        )
    )


def sliding_unique_visitors(
    user_behavior: DataFrame, size: str = WINDOW_SIZE, slide: str = "5 minutes"
) -> DataFrame:
    """Return exact unique visitor counts per sliding window as ``window_end, cnt``."""
    return sliding_distinct_counts(
        filter_page_views(user_behavior), "user_id", size, slide
    )


def unique_visitors_bitmap(
    user_behavior: DataFrame,
    num_bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
    size: str = WINDOW_SIZE,
) -> DataFrame:
    """Estimate unique visitors per window from the set bits of a hashed bitmap. Never overcounts."""
    position = bitmap_position("user_id", num_bits, seed)
    return count_distinct_positions(
        _get_windowed_views(user_behavior, size), ["window_end"], position
    )


def bitmap_error_report(
    user_behavior: DataFrame,
    sizes: Sequence[int] = (2**8, 2**16, 2**24, BITMAP_BITS),
    seed: int = BITMAP_SEED,
    size: str = WINDOW_SIZE,
) -> DataFrame:
    """Compare estimated and exact visitor counts across bitmap sizes, to help choose a size."""
    user_hash, num_bits = col("hash"), col("bits")
    visitors = _get_windowed_views(user_behavior, size).distinct()
    hashes_by_size = visitors.withColumn(
        "hash", polynomial_hash("user_id", seed)
    ).withColumn(
        "bits",
        explode(array(*(lit(validate_bitmap_size(s)).cast("bigint") for s in sizes))),
    )
    bitmap_counts = count_distinct_positions(
        hashes_by_size, ["window_end", "bits"], user_hash.bitwiseAND(num_bits - 1)
    )
    exact_counts = visitors.groupBy("window_end").agg(count(lit(1)).alias("exact_cnt"))
    return bitmap_counts.withColumnRenamed("cnt", "bitmap_cnt").join(
        exact_counts, "window_end"
    )


def _get_windowed_views(user_behavior: DataFrame, size: str) -> DataFrame:
    views = filter_page_views(user_behavior, "user_id", "event_time")
    return views.select(tumbling_window_end(size), "user_id")
