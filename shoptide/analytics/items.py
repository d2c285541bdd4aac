"""Item view counts and top-N rankings per time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from shoptide.analytics import ads
from shoptide.functions.time import local_day, duration_to_ms, tumbling_window_end
from shoptide.operators.filters import filter_page_views
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import broadcast_join_if_small
from shoptide.operators.windows import pane_counts, sliding_counts, sliding_top_n
from shoptide.sources.scratch import materialize

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"


def item_view_counts(
    user_behavior: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Count views per item and sliding window: ``item_id, window_end, cnt``."""
    return sliding_counts(_filter_item_views(user_behavior), ["item_id"], size, slide)


def hot_items(
    user_behavior: DataFrame,
    n: int = 10,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Return the ``n`` most viewed items per sliding window: ``window_end, item_id, cnt, row_num``."""
    panes = pane_counts(_filter_item_views(user_behavior), ["item_id"], size, slide)
    return sliding_top_n(panes, "item_id", n, size, slide)


def hot_items_per_category(
    user_behavior: DataFrame, n: int = 10, size: str = WINDOW_SIZE
) -> DataFrame:
    """Return the ``n`` most viewed items per category and tumbling window, with their share of its views."""
    group_cols = ["window_end", "category_id"]
    counts = (
        _filter_item_views(user_behavior)
        .filter(col("category_id").isNotNull())
        .groupBy(tumbling_window_end(size), "category_id", "item_id")
        .agg(count(lit(1)).alias("cnt"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("total"))
    return (
        top_n(counts, "item_id", n, groups=group_cols)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "item_id",
            "cnt",
            "row_num",
            (col("cnt") / col("total")).alias("share"),
        )
    )


def hot_items_without_blacklisted(
    user_behavior: DataFrame,
    ad_clicks: DataFrame,
    n: int = 10,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    max_count: int = ads.MAX_CLICKS,
) -> DataFrame:
    """Compute `hot_items` excluding views by users blacklisted that day; ``removed`` counts those views."""
    blacklist = ads.blacklisted_days(ad_clicks, max_count).withColumn(
        "listed", lit(True)
    )
    views = _filter_item_views(user_behavior).withColumn("day", local_day())
    panes = pane_counts(
        broadcast_join_if_small(views, blacklist, ["user_id", "day"], "left"),
        ["item_id"],
        size,
        slide,
        cnt=count_if(col("listed").isNull()),
        removed=count("listed"),
    )
    return sliding_top_n(materialize(panes), "item_id", n, size, slide)


def trending_items(
    user_behavior: DataFrame,
    n: int = 10,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Return the ``n`` items with the largest gain in views over the window one ``size`` earlier."""
    if duration_to_ms(size) % duration_to_ms(slide):
        raise ValueError(
            "windows one size apart exist only if the slide divides the size"
        )

    def build_contribution(
        offset_ms: int, current_count: Column, previous_count: Column
    ) -> Column:
        return struct(
            (col("first_end") + offset_ms).alias("first_end"),
            (col("last_end") + offset_ms).alias("last_end"),
            current_count.alias("cnt"),
            previous_count.alias("previous_cnt"),
            (current_count - previous_count).alias("gain"),
        )

    # Each pane adds to the current count of its own windows and the previous count of those one size later.
    view_count, zero = col("cnt"), lit(0)
    contributions = inline(
        array(
            build_contribution(0, view_count, zero),
            build_contribution(duration_to_ms(size), zero, view_count),
        )
    )
    panes = pane_counts(_filter_item_views(user_behavior), ["item_id"], size, slide)
    return sliding_top_n(
        panes.select("item_id", contributions), "item_id", n, size, slide, by="gain"
    )


def hot_item_streaks(
    user_behavior: DataFrame,
    n: int = 10,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Return the time range, length, best rank and peak views of each item's streaks in the top ``n``."""
    # Gaps and islands: an item has at most one row per window, so window_end - row_number * slide
    # is constant across consecutive windows.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("bigint")
    )
    return (
        hot_items(user_behavior, n, size, slide)
        .withColumn("streak", col("window_end") - row_number * duration_to_ms(slide))
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count(lit(1)).alias("window_count"),
            F.min("row_num").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def _filter_item_views(user_behavior: DataFrame) -> DataFrame:
    return filter_page_views(user_behavior, "item_id", "event_time")
