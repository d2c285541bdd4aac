"""Detect abusive ad clickers, including users who have not exceeded the daily click cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    size,
    sort_array,
    struct,
    when,
)

from shoptide.analytics import ads
from shoptide.functions.time import elapsed_ms, epoch_ms, floor_div, duration_to_ms
from shoptide.models.logistic import fit_logistic_regression
from shoptide.sources.scratch import materialize, materialize_with_metrics

_BINS_PER_DOUBLING = 4


def early_blacklist_risk(
    ad_clicks: DataFrame,
    first: int = 10,
    scored_days: int = 3,
    max_count: int = ads.MAX_CLICKS,
) -> DataFrame:
    """Predict the probability of exceeding the daily cap from a user's ``first`` clicks of the day.

    The last ``scored_days`` of the log are scored by a model trained on the preceding days, using
    click timing and distinct ad counts as features. Returns ``user_id, day, span_ms, blacklisted,
    score``, where ``blacklisted`` is the ground-truth label.
    """
    if not 2 <= first <= max_count:
        raise ValueError("need at least two clicks to go by, and no more than the cap")
    last_day = ads.filter_clicks_with_day(ad_clicks).agg(F.max("day")).first()[0]
    click_no = col("click_no")
    early_click = when(click_no <= first, struct("click_no", "event_time", "ad_id"))
    user_days = materialize(
        ads.cap_clicks_daily(ad_clicks, max_count + 1)
        .groupBy("user_id", "day")
        .agg(
            sort_array(collect_list(early_click)).alias("clicks"),
            F.max(click_no).alias("reached"),
        )
        .filter(col("reached") >= first)
        .withColumn("blacklisted", col("reached") > max_count)
    )

    times = col("clicks.event_time")
    ad_ids = col("clicks.ad_id")
    span_ms = elapsed_ms(times[0], times[first - 1])
    gaps_ms = sort_array(
        array(*(elapsed_ms(times[i - 1], times[i]) for i in range(1, first)))
    )
    half = first // 2
    features = [
        log1p(span_ms / 1_000),
        log1p(gaps_ms[(first - 1) // 2] / 1_000),
        log1p(elapsed_ms(times[first - half - 1], times[first - 1]) / 1_000),
        size(array_distinct(ad_ids)),
        size(array_distinct(F.slice(ad_ids, -half, half))),
    ]
    is_holdout = datediff(lit(last_day), "day") < scored_days
    score = fit_logistic_regression(
        user_days.filter(~is_holdout), features, "blacklisted"
    )
    return user_days.filter(is_holdout).select(
        "user_id", "day", span_ms.alias("span_ms"), "blacklisted", score.alias("score")
    )


def click_anomaly_scores(
    ad_clicks: DataFrame, user_behavior: DataFrame, max_count: int = ads.MAX_CLICKS
) -> DataFrame:
    """Compute an unsupervised anomaly score for each clicker from click and shopping activity.

    For each signal, a user's surprisal is the negative log of the fraction of clickers who are at
    least as extreme (based on Li et al., "ECOD", 2022). ``score`` is the sum of the surprisals and
    ``main_signal`` is the largest contributor. ``under_cap`` flags users who never exceeded the cap.
    """
    user_features, metrics = materialize_with_metrics(
        _build_click_features(ad_clicks, user_behavior)
    )
    signals = {
        "daily_volume": col("busiest_day"),
        "bursts": col("busiest_minute"),
        "few_ads": col("clicks") / greatest("ads", lit(1)),
        "little_shopping": col("clicks") / (col("shopping_events") + 1),
    }
    bins = [
        struct(
            lit(name).alias("signal"),
            floor(log2(value) * _BINS_PER_DOUBLING).alias("bin"),
        )
        for name, value in signals.items()
    ]
    binned = user_features.select("*", inline(array(*bins)))
    tail_count = F.sum("count").over(Window.partitionBy("signal").orderBy(desc("bin")))
    surprisals = binned.groupBy("signal", "bin").count()
    surprisals = surprisals.select(
        "signal", "bin", log(metrics["rows"] / tail_count).alias("surprise")
    )
    # Safe to broadcast: ratios of 64-bit counts span at most a few hundred logarithmic bins.
    return (
        binned.join(broadcast(surprisals), ["signal", "bin"])
        .groupBy(*user_features.columns)
        .agg(
            F.round(F.sum("surprise"), 9).alias("score"),
            F.max(struct("surprise", "signal"))["signal"].alias("main_signal"),
        )
        .withColumn("under_cap", col("busiest_day") <= max_count)
    )


def _build_click_features(ad_clicks: DataFrame, user_behavior: DataFrame) -> DataFrame:
    clicks = ads.filter_clicks_with_day(ad_clicks)
    click_counts = (
        clicks.groupBy(
            "user_id", "day", floor_div(epoch_ms(), duration_to_ms("1 minute"))
        )
        .count()
        .groupBy("user_id", "day")
        .agg(F.sum("count").alias("clicks"), F.max("count").alias("busiest_minute"))
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.max("clicks").alias("busiest_day"),
            F.max("busiest_minute").alias("busiest_minute"),
        )
    )
    ad_counts = clicks.groupBy("user_id").agg(count_distinct("ad_id").alias("ads"))
    shopping_counts = user_behavior.groupBy("user_id").agg(
        count(lit(1)).alias("shopping_events")
    )
    return (
        click_counts.join(ad_counts, "user_id")
        .join(shopping_counts, "user_id", "left")
        .fillna(0)
    )
