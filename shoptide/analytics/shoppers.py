"""Shopper analytics: sessionization, purchase conversion and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from shoptide.functions.events import (
    BUY,
    CART,
    EVENT_ORDER,
    VIEW,
    has_behavior,
    all_not_null,
)
from shoptide.functions.time import elapsed_us, epoch_ms, local_day, duration_to_us
from shoptide.operators.filters import filter_page_views
from shoptide.operators.sequences import followed_by
from shoptide.operators.skew import skew_join
from shoptide.operators.timeline import KeyedTimeline, before, greatest

SESSION_GAP = "30 minutes"
PURCHASE_TIMEOUT = "15 minutes"


def user_sessions(user_behavior: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return one summary row per session. A session ends when inactivity exceeds ``gap``."""
    event_time = col("event_time")
    occurrences = col("copies")
    events = user_behavior.filter(all_not_null("user_id", "event_time")).select(
        "user_id",
        *EVENT_ORDER,
        "item_id",
        has_behavior(VIEW).alias("is_view"),
        has_behavior(BUY).alias("is_buy"),
    )
    is_same_session = coalesce(
        elapsed_us("previous", event_time) <= duration_to_us(gap), lit(False)
    )
    return (
        KeyedTimeline.of(events, ["user_id"], EVENT_ORDER, copies="copies")
        .add(previous=before(greatest(event_time)))
        .with_columns(opens=when(~is_same_session, event_time))
        .add(opened=before(greatest(col("opens"))))
        .rows.groupBy(
            "user_id", epoch_ms(coalesce("opens", "opened")).alias("start_ms")
        )
        .agg(
            epoch_ms(F.max(event_time)).alias("end_ms"),
            F.sum(occurrences).alias("event_count"),
            F.sum(when(col("is_view"), occurrences).otherwise(0)).alias("views"),
            F.sum(when(col("is_buy"), occurrences).otherwise(0)).alias("buys"),
            count_distinct("item_id").alias("item_count"),
        )
    )


def conversion_funnel(user_behavior: DataFrame) -> DataFrame:
    """Count the users at each stage of the view, cart, buy funnel for each item.

    A user converts if any cart event falls between their first view and their last purchase. The
    first and last cart events almost always determine this, so the others are checked only when
    those two are inconclusive.
    """
    keys = ["user_id", "item_id"]
    events = user_behavior.filter(col("behavior").isin(VIEW, CART, BUY))
    events = events.filter(all_not_null(*keys, "event_time"))

    def event_time_for(behavior: str) -> Column:
        return when(has_behavior(behavior), col("event_time"))

    def is_conversion(cart_time_column: str) -> Column:
        return col(cart_time_column).between(col("first_view"), col("last_buy"))

    stage_times = events.groupBy(*keys).agg(
        F.min(event_time_for(VIEW)).alias("first_view"),
        F.min(event_time_for(CART)).alias("first_cart"),
        F.max(event_time_for(CART)).alias("last_cart"),
        F.max(event_time_for(BUY)).alias("last_buy"),
    )
    stage_flags = stage_times.filter(all_not_null("first_view")).select(
        "item_id",
        lit(True).alias("viewed"),
        (col("last_cart") >= col("first_view")).alias("carted"),
        (is_conversion("first_cart") | is_conversion("last_cart")).alias("bought"),
    )
    inconclusive = stage_times.filter(
        (col("first_cart") < col("first_view")) & (col("last_cart") > col("last_buy"))
    )
    cart_events = events.filter(has_behavior(CART)).select(*keys, *EVENT_ORDER)
    additional_conversions = (
        skew_join(cart_events, inconclusive, keys)
        .filter(is_conversion("event_time"))
        .dropDuplicates(keys)
        .select("item_id", lit(True).alias("bought"))
    )
    return (
        stage_flags.unionByName(additional_conversions, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            count_if("viewed").alias("viewers"),
            count_if("carted").alias("carters"),
            count_if("bought").alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def retention_cohorts(user_behavior: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of visitors first seen on the same local day."""
    # In both windows, a partition has at most one row per calendar day.
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("users").over(Window.partitionBy("cohort_day"))
    return (
        filter_page_views(user_behavior, "user_id", "event_time")
        .select("user_id", local_day().alias("day"))
        .distinct()
        .withColumn("cohort_day", first_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count(lit(1)).alias("users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("users") / col("cohort_size"))
    )


def carts_with_purchase(
    user_behavior: DataFrame, within: str = PURCHASE_TIMEOUT
) -> DataFrame:
    """Return each cart event with its ``deadline`` and its on-time purchase, if any, as ``follower``.

    A purchase with the same timestamp as the cart event counts, regardless of log order.
    """
    keys = ["user_id", "item_id"]
    events = user_behavior.filter(all_not_null(*keys, "event_time")).withColumn(
        "is_buy", has_behavior(BUY)
    )
    order_by = ["event_time", "is_buy", "seq"]
    return followed_by(
        events, keys, has_behavior(CART), has_behavior(BUY), within, order_by
    ).drop("is_buy")
