"""Performance metrics for the app's marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from shoptide.functions.events import has_behavior, has_text, all_not_null
from shoptide.functions.time import (
    elapsed_us,
    epoch_ms,
    floor_div,
    local_day,
    duration_to_us,
)
from shoptide.operators.filters import channel_behavior_key
from shoptide.operators.skew import skew_join
from shoptide.operators.timeline import KeyedTimeline, least
from shoptide.operators.windows import sliding_counts

WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "10 seconds"

# Maps each marketing funnel step to the output column for its device count.
_FUNNEL_STEPS = {
    "view": "viewers",
    "download": "downloaders",
    "install": "installers",
    "uninstall": "uninstallers",
}


def channel_behavior_counts(
    market_events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Count events of all types per channel, behaviour and sliding window."""
    keyed_events = channel_behavior_key(
        market_events.filter(all_not_null("channel", "behavior"))
    )
    counts = sliding_counts(keyed_events, ["channel_behavior"], size, slide)
    return counts.select("channel_behavior", "cnt", "window_end")


def channel_funnel(market_events: DataFrame) -> DataFrame:
    """Compute distinct devices at each funnel step and installs per viewer, by local day and channel."""
    return (
        market_events.filter(
            has_text("user_id") & all_not_null("channel", "event_time")
        )
        .groupBy(local_day().alias("day"), "channel", "user_id")
        .agg(
            *(
                bool_or(has_behavior(step)).alias(name)
                for step, name in _FUNNEL_STEPS.items()
            )
        )
        .groupBy("day", "channel")
        .agg(*(count_if(name).alias(name) for name in _FUNNEL_STEPS.values()))
        .withColumn("install_rate", try_divide("installers", "viewers"))
    )


def install_attribution(market_events: DataFrame) -> DataFrame:
    """Return each device's first install with its first- and last-touch channels and next uninstall."""
    event_time = col("event_time")
    install_time = col("installed")
    is_touch = has_behavior("view") & all_not_null("channel")
    attribution_events = (
        market_events.filter(has_text("user_id") & all_not_null("event_time"))
        .filter(is_touch | has_behavior("install") | has_behavior("uninstall"))
        .select(
            "user_id",
            "event_time",
            "behavior",
            coalesce("channel", lit("")).alias("channel"),
        )
    )
    order_cols = ["event_time", "behavior", "channel"]
    events = (
        KeyedTimeline.of(
            attribution_events.distinct(),
            ["user_id"],
            order_cols,
            sample_from=attribution_events,
        )
        .add(installed=least(when(has_behavior("install"), event_time)))
        .rows
    )
    touch = when(
        has_behavior("view") & (event_time <= install_time),
        struct("event_time", "channel"),
    )
    uninstall_time = when(
        has_behavior("uninstall") & (event_time >= install_time), event_time
    )
    return (
        events.filter(install_time.isNotNull())
        .groupBy("user_id")
        .agg(
            epoch_ms(F.min(install_time)).alias("install_ms"),
            count(touch).alias("touches"),
            F.min(touch)["channel"].alias("first_channel"),
            F.max(touch)["channel"].alias("last_channel"),
            epoch_ms(F.min(uninstall_time)).alias("uninstall_ms"),
        )
    )


def install_survival(market_events: DataFrame) -> DataFrame:
    """Compute each channel's Kaplan-Meier survival curve by install age in whole hours.

    A device is attributed to the channel of its first install and survives until its next uninstall.
    Devices that never uninstall are censored at the end of the log. Returns ``channel, age_hours,
    at_risk, uninstalled, censored, survival``.
    """
    events = market_events.filter(has_text("user_id") & all_not_null("event_time"))
    installs = (
        events.filter(has_behavior("install") & all_not_null("channel"))
        .groupBy("user_id")
        .agg(F.min(struct(col("event_time").alias("start"), "channel")).alias("first"))
        .select("user_id", "first.*")
    )
    uninstalls = (
        skew_join(
            events.filter(has_behavior("uninstall")).select("user_id", "event_time"),
            installs,
            ["user_id"],
        )
        .filter(col("event_time") >= col("start"))
        .groupBy("user_id")
        .agg(F.min("event_time").alias("end"))
    )
    observation_end = coalesce("end", events.agg(F.max("event_time")).scalar())
    counts_by_age = (
        installs.join(uninstalls, "user_id", "left")
        .withColumn(
            "age_hours",
            floor_div(elapsed_us("start", observation_end), duration_to_us("1 hour")),
        )
        .groupBy("channel", "age_hours")
        .agg(
            count("end").alias("uninstalled"),
            count_if(col("end").isNull()).alias("censored"),
        )
    )
    # Window partitions stay small: a channel has at most one row per hour of the log.
    channel_window = Window.partitionBy("channel")
    at_risk = F.sum(col("uninstalled") + col("censored")).over(
        channel_window.orderBy(desc("age_hours"))
    )
    survival = product(1 - col("uninstalled") / col("at_risk")).over(
        channel_window.orderBy("age_hours")
    )
    risk_table = counts_by_age.select(
        "channel", "age_hours", at_risk.alias("at_risk"), "uninstalled", "censored"
    )
    return risk_table.withColumn("survival", survival)
