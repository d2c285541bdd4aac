"""Ad click analytics: per-user click caps and reports on the capped clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    grouping_id,
    lit,
    struct,
    when,
)

from shoptide.functions.events import BUY, EVENT_ORDER, has_behavior, all_not_null
from shoptide.functions.time import (
    SHOP_UTC_OFFSET_HOURS,
    elapsed_ms,
    elapsed_us,
    local_day,
    duration_to_us,
    tumbling_window_end,
)
from shoptide.operators.ranking import top_n_per_group
from shoptide.operators.timeline import KeyedTimeline, before, nearest, total

MAX_CLICKS = 100
USER_KEYS = ("user_id",)
REPORT_WINDOW_SIZE = "10 minutes"

# Click tags. The first click over the cap is tagged as a warning, but is still blocked.
PASSED = "passed"
WARNING = "warning"
DROPPED = "dropped"


def filter_clicks_with_day(
    ad_clicks: DataFrame,
    keys: Sequence[str] = USER_KEYS,
    utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Keep clicks with non-null ``keys`` and event time, and add the local ``day``."""
    clicks = ad_clicks.filter(all_not_null(*keys, "event_time"))
    return clicks.withColumn("day", local_day(utc_offset_hours=utc_offset_hours))


def click_tag(max_count: int = MAX_CLICKS) -> Column:
    """Tag a click as passed, warning or dropped by comparing ``click_no`` with the cap."""
    click_no = col("click_no")
    return (
        when(click_no <= max_count, PASSED)
        .when(click_no == max_count + 1, WARNING)
        .otherwise(DROPPED)
    )


def cap_clicks(
    ad_clicks: DataFrame, max_count: int = MAX_CLICKS, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Keep the first ``max_count`` clicks per key across the whole log."""
    clicks = ad_clicks.filter(all_not_null(*keys, "event_time"))
    return top_n_per_group(clicks, keys, EVENT_ORDER, max_count, "click_no").drop(
        "click_no"
    )


def cap_clicks_daily(
    ad_clicks: DataFrame,
    max_count: int = MAX_CLICKS,
    keys: Sequence[str] = USER_KEYS,
    utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Keep the first ``max_count`` clicks per key and local ``day``, numbered in ``click_no``."""
    clicks = filter_clicks_with_day(ad_clicks, keys, utc_offset_hours)
    return top_n_per_group(clicks, [*keys, "day"], EVENT_ORDER, max_count, "click_no")


def tag_clicks_daily(
    ad_clicks: DataFrame,
    max_count: int = MAX_CLICKS,
    keys: Sequence[str] = USER_KEYS,
    utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Add the local ``day``, the ``click_no`` per key and day, and the cap ``tag`` to each click."""
    clicks = filter_clicks_with_day(ad_clicks, keys, utc_offset_hours)
    numbered_clicks = (
        KeyedTimeline.of(clicks, [*keys, "day"], EVENT_ORDER).numbered("click_no").rows
    )
    return numbered_clicks.withColumn("tag", click_tag(max_count))


def blacklisted_days(ad_clicks: DataFrame, max_count: int = MAX_CLICKS) -> DataFrame:
    """Return ``user_id, day`` for each local day on which a user exceeded the cap."""
    daily_counts = filter_clicks_with_day(ad_clicks).groupBy("user_id", "day").count()
    return daily_counts.filter(col("count") > max_count).drop("count")


def blacklist_warnings(
    ad_clicks: DataFrame,
    max_count: int = MAX_CLICKS,
    keys: Sequence[str] = USER_KEYS,
    daily: bool = True,
) -> DataFrame:
    """Return one warning per key (and day, if ``daily``) for the first click that exceeds the cap."""
    clicks = filter_clicks_with_day(ad_clicks, keys)
    group_cols = [*keys, "day"] if daily else list(keys)
    over_cap = (
        clicks.groupBy(*group_cols)
        .agg(count(lit(1)).alias("click_count"))
        .filter(col("click_count") > max_count)
    )
    return (
        top_n_per_group(clicks, group_cols, EVENT_ORDER, max_count + 1, "click_no")
        .filter(col("click_no") > max_count)
        .join(over_cap, group_cols)
        .select(
            *dict.fromkeys([*group_cols, "ad_id"]),
            col("seq").alias("warned_seq"),
            col("event_time").alias("warned_at"),
            lit(WARNING).alias("msg"),
            "click_count",
        )
    )


def ad_clicks_by_province(
    capped_clicks: DataFrame, size: str = REPORT_WINDOW_SIZE
) -> DataFrame:
    """Count clicks per non-null province and tumbling window: ``window_end, province, cnt``."""
    valid_clicks = capped_clicks.filter(all_not_null("province", "event_time"))
    return valid_clicks.groupBy(tumbling_window_end(size), "province").agg(
        count(lit(1)).alias("cnt")
    )


def ad_fraud_impact(ad_clicks: DataFrame, max_count: int = MAX_CLICKS) -> DataFrame:
    """Count clicks blocked by the cap, and all clicks from blacklisted users, per ad and day."""
    timeline = KeyedTimeline.of(
        filter_clicks_with_day(ad_clicks), ["user_id", "day"], EVENT_ORDER
    )
    clicks = timeline.numbered("click_no", day_total=total(lit(1))).rows
    is_blacklisted = col("day_total") > max_count
    return (
        clicks.filter(all_not_null("ad_id"))
        .groupBy("ad_id", "day")
        .agg(
            count(lit(1)).alias("click_count"),
            count_if(col("click_no") > max_count).alias("blocked"),
            count_if(is_blacklisted).alias("suspect"),
            count_distinct(when(is_blacklisted, col("user_id"))).alias(
                "blacklisted_users"
            ),
        )
        .withColumn("blocked_share", col("blocked") / col("click_count"))
    )


def ad_geo_rollup(ad_clicks: DataFrame, max_count: int = MAX_CLICKS) -> DataFrame:
    """Roll up daily capped clicks and exact distinct users by city, by province and overall."""
    level = element_at(lit(["city", "province", "all"]), bit_count(grouping_id()) + 1)
    return (
        cap_clicks_daily(ad_clicks, max_count)
        .fillna("", ["province", "city"])
        .groupingSets(
            [["day", "province", "city"], ["day", "province"], ["day"]],
            "day",
            "province",
            "city",
        )
        .agg(
            level.alias("level"),
            count(lit(1)).alias("cnt"),
            count_distinct("user_id").alias("users"),
        )
        .select("day", "level", "province", "city", "cnt", "users")
    )


def ad_purchase_attribution(
    user_behavior: DataFrame,
    ad_clicks: DataFrame,
    lookback: str = "24 hours",
    max_count: int = MAX_CLICKS,
) -> DataFrame:
    """Attribute each purchase to the buyer's last unblocked click, if less than ``lookback`` earlier."""
    purchases = user_behavior.filter(
        has_behavior(BUY) & all_not_null("user_id", "event_time")
    ).select("seq", "user_id", "item_id", "event_time", lit(True).alias("is_buy"))
    clicks = cap_clicks_daily(ad_clicks, max_count).select(
        "seq", "user_id", "ad_id", "event_time", lit(False).alias("is_buy")
    )
    events = purchases.distinct().unionByName(clicks, allowMissingColumns=True)
    click = when(~col("is_buy"), struct("seq", "ad_id", "event_time"))
    # Clicks per user are capped, so only purchases need to be sampled for hot keys.
    timeline = KeyedTimeline.of(
        events, ["user_id"], ["event_time", "is_buy", "seq"], sample_from=purchases
    )
    within_lookback = elapsed_us("click.event_time", "event_time") < duration_to_us(
        lookback
    )
    return (
        timeline.add(click=before(nearest(click)))
        .rows.filter("is_buy")
        .withColumn("click", when(within_lookback, col("click")))
        .select(
            "seq",
            "user_id",
            "item_id",
            col("click.seq").alias("click_seq"),
            col("click.ad_id").alias("ad_id"),
            elapsed_ms("click.event_time", "event_time").alias("lag_ms"),
        )
    )
