"""Approximate visitor counts using sketches whose size is bounded regardless of cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
)

from shoptide.functions.hashing import salt
from shoptide.functions.time import HOUR_MS, local_day, tumbling_window_end
from shoptide.operators import bloom
from shoptide.operators.bloom import BloomFilter
from shoptide.operators.filters import filter_page_views

# 2**14 entries give both HLL and theta sketches a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

_NUM_TILES = 4


def visitor_sketch() -> Column:
    """Aggregate non-null user ids into a HyperLogLog sketch."""
    return hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")


def category_visitors(user_behavior: DataFrame) -> DataFrame:
    """Count views and estimate visitors per local day and category. Null marks a dimension's total."""
    return (
        filter_page_views(user_behavior, "user_id", "category_id", "event_time")
        .groupBy(local_day().alias("day"), "category_id")
        .agg(count(lit(1)).alias("views"), visitor_sketch())
        .cube("day", "category_id")
        .agg(F.sum("views").alias("page_views"), _estimate_merged_visitors())
    )


def hourly_sketches(user_behavior: DataFrame) -> DataFrame:
    """Build one visitor sketch per hour, each at most about 8 kB: ``window_end, sketch``."""
    views = filter_page_views(user_behavior, "user_id", "event_time")
    return views.groupBy(tumbling_window_end("1 hour")).agg(visitor_sketch())


def rolling_visitors(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate ``visitors`` over the trailing ``hours`` at each hour, from `hourly_sketches` output."""
    window_end = col("window_end")
    rolling_window_ends = sequence(
        window_end, window_end + (hours - 1) * HOUR_MS, lit(HOUR_MS)
    )
    exploded_sketches = sketches.withColumn("window_end", explode(rolling_window_ends))
    return exploded_sketches.groupBy("window_end").agg(_estimate_merged_visitors())


def audience_overlap(user_behavior: DataFrame) -> DataFrame:
    """Estimate ``shared_visitors`` for each pair of categories by intersecting theta sketches.

    Events are first aggregated to one sketch per category, so the cost of the self-join is
    proportional to the output size. The join is tiled to distribute the intersections across tasks.
    """
    sketches = (
        filter_page_views(user_behavior, "user_id", "category_id")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("category_id").alias(f"category_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            salt(_NUM_TILES, "category_id").alias(f"tile_{suffix}"),
            explode(sequence(lit(0), lit(_NUM_TILES - 1))).alias(
                f"tile_{other_suffix}"
            ),
        )

    shared_visitors = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_merge"), ["tile_a", "tile_b"])
        .filter(col("category_a") < col("category_b"))
        .select("category_a", "category_b", shared_visitors.alias("shared_visitors"))
    )


def new_visitors(
    user_behavior: DataFrame, size: int, history_filters: Sequence[BloomFilter] = ()
) -> DataFrame:
    """Count exact ``visitors`` and approximate first-time ``new_visitors`` per local day.

    Earlier visits are tracked only in Bloom filters: ``history_filters`` for days before this input,
    and a cumulative filter of ``size`` words for days within it. A false positive can classify a
    new visitor as returning, but a returning visitor is never counted as new.
    """
    views = filter_page_views(user_behavior, "user_id", "event_time")
    visitors = views.select("user_id", local_day().alias("day")).distinct()
    word_window = Window.partitionBy("word").orderBy(unix_date("day"))
    prior_days_bits = bit_or("bits").over(
        word_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    visitors = bloom.with_bloom_bits(visitors, "user_id", size).select(
        "user_id", "day", bloom.has_bloom_bits(prior_days_bits).alias("seen")
    )
    for bloom_filter in history_filters:
        lookup_results = bloom_filter.look_up(visitors, "user_id", "remembered")
        visitors = lookup_results.select(
            "user_id", "day", (col("seen") | col("remembered")).alias("seen")
        )
    return visitors.groupBy("day").agg(
        count(lit(1)).alias("visitors"), count_if(~col("seen")).alias("new_visitors")
    )


def _estimate_merged_visitors() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
