"""Personalized item recommendations.

The model assumes a user picks a category by affinity, then an item within it by popularity.
Affinity is estimated from the user's history and shrunk towards the global prior, so results are
close to the global top items for sparse histories and become more personalized as history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from shoptide.functions.events import BUY, CART, FAVOURITE, VIEW, all_not_null
from shoptide.functions.time import floor_div, local_day
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import (
    partitioning_for_rows,
    skew_join,
    shuffle_partition_count,
)
from shoptide.operators.timeline import KeyedTimeline, total
from shoptide.sources.scratch import materialize, materialize_with_metrics

# Items are ranked by popularity per category and globally; the `shelf` column identifies the ranking.
# Category IDs are 32-bit, so these two sentinel values cannot collide with them.
_ALL_ITEMS = 2**40
_NO_CATEGORY = 2**40 + 1
_ITEMS_PER_PAGE = 16


def recommend(history: DataFrame, n: int = 10, shrinkage: float = 20.0) -> DataFrame:
    """Return each user's top ``n`` unseen items as ``user_id, row_num, item_id, score``.

    ``shrinkage`` is the weight of the global prior, as a pseudo-count of history items. The result
    is exact for the model without scoring every item: if a user has seen ``k`` items in a ranking,
    its ``n`` best unseen items are among the top ``k + n``.
    """
    spark = history.sparkSession
    events = _filter_valid_interactions(history)
    with partitioning_for_rows(spark, events.count()):
        seen_items = materialize(events.select("user_id", "item_id").distinct())
        items, item_metrics = materialize_with_metrics(
            _item_popularity(events), total=F.sum("popularity")
        )
        ranked_items = materialize(_rank_items_by_category(items))

        user_affinity = when(
            col("shelf") != _ALL_ITEMS, col("known") / col("shelf_popularity")
        )
        affinities, affinity_metrics = materialize_with_metrics(
            skew_join(seen_items, ranked_items, ["item_id"])
            .groupBy("user_id", "shelf", "shelf_popularity")
            .agg(count(lit(1)).alias("known"))
            .select(
                "user_id",
                "shelf",
                (col("known") + n).alias("depth"),
                (
                    zeroifnull(user_affinity) + shrinkage / (item_metrics["total"] or 1)
                ).alias("taste"),
            ),
            offers=F.sum("depth"),
        )
    with partitioning_for_rows(spark, affinity_metrics["offers"] or 0):
        unseen_items = (
            _score_candidates(affinities, ranked_items)
            .groupBy("user_id", "item_id")
            .agg(F.max("score").alias("score"))
            .join(seen_items, ["user_id", "item_id"], "anti")
        )
        top_items = top_n(unseen_items, "item_id", n, "score", ["user_id"])
        return materialize(top_items.select("user_id", "row_num", "item_id", "score"))


def before_last_day(user_behavior: DataFrame) -> DataFrame:
    """Return interactions before the log's last local day, which is held out for evaluation."""
    events = _filter_valid_interactions(user_behavior)
    last_day = events.agg(F.max(local_day())).first()[0]
    return events.filter(local_day() < lit(last_day))


def _filter_valid_interactions(user_behavior: DataFrame) -> DataFrame:
    is_valid_behavior = col("behavior").isin(VIEW, FAVOURITE, CART, BUY)
    return user_behavior.filter(
        is_valid_behavior & all_not_null("user_id", "item_id", "event_time")
    )


def _item_popularity(events: DataFrame) -> DataFrame:
    """Return each item's ``popularity`` and its most frequent category as ``shelf``.

    Summing the square roots of daily unique users favours steady sellers over one-day promotions.
    Popularity is rounded to an integer so that downstream sums do not depend on row order.
    """
    daily_users = events.groupBy("item_id", local_day()).agg(
        count_distinct("user_id").alias("users")
    )
    popularity = (
        F.round(100 * F.pow(F.sum(sqrt("users")), 2)).cast("bigint").alias("popularity")
    )
    category = coalesce("category_id", lit(_NO_CATEGORY)).alias("shelf")
    category_counts = events.groupBy("item_id", category).count()
    top_categories = category_counts.groupBy("item_id").agg(
        F.max(struct("count", "shelf"))["shelf"].alias("shelf")
    )
    return (
        daily_users.groupBy("item_id").agg(popularity).join(top_categories, "item_id")
    )


def _rank_items_by_category(items: DataFrame) -> DataFrame:
    """Rank items per category and globally, adding ``place`` (rank) and total ``shelf_popularity``."""
    exploded = items.withColumn("shelf", explode(array("shelf", lit(_ALL_ITEMS))))
    with_sort_key = exploded.withColumn("rarity", -col("popularity"))
    timeline = KeyedTimeline.of(with_sort_key, ["shelf"], ["rarity", "item_id"])
    return timeline.numbered(
        "place", shelf_popularity=total(col("popularity"))
    ).rows.drop("rarity")


def _score_candidates(affinities: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Score the top ``depth`` items for each user and ranking.

    Each ranking has enough unseen items that score at least as high as its item at rank ``depth``.
    The highest of these scores is therefore a safe lower bound for the user, which prunes most
    candidates before they are shuffled.
    """
    score = col("taste") * col("popularity")
    popularity_at_depth = ranked_items.select(
        "shelf", col("place").alias("depth"), "popularity"
    )
    cutoffs_by_user = skew_join(
        affinities, popularity_at_depth, ["shelf", "depth"]
    ).groupBy("user_id")
    last_page = floor_div(col("depth") - 1, _ITEMS_PER_PAGE)
    required_pages = materialize(
        affinities.join(
            cutoffs_by_user.agg(F.max(score).alias("assured")), "user_id", "left"
        )
        .withColumn("page", explode(sequence(lit(0), last_page)))
        .repartition(shuffle_partition_count(affinities), "user_id", "page")
    )
    item_pages = ranked_items.groupBy(
        "shelf", floor_div(col("place") - 1, _ITEMS_PER_PAGE).alias("page")
    ).agg(collect_list(struct("place", "item_id", "popularity")).alias("entries"))
    return (
        skew_join(required_pages, item_pages, ["shelf", "page"])
        .select("user_id", "depth", "taste", "assured", inline("entries"))
        .filter((col("place") <= col("depth")) & (score >= zeroifnull("assured")))
        .select("user_id", "item_id", score.alias("score"))
    )
