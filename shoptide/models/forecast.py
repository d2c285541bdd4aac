"""Forecast one day of hourly page views per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, when, zeroifnull

from shoptide.functions.time import HOUR_MS, SHOP_UTC_OFFSET_HOURS, epoch_ms, floor_div
from shoptide.operators.filters import filter_page_views
from shoptide.sources.scratch import materialize_with_metrics

_HOURS = 24


def traffic_forecast(user_behavior: DataFrame, share_decay: float = 0.95) -> DataFrame:
    """Forecast page views for the log's last local day from the preceding days.

    The forecast is the product of the site's daily level, the category share and the hour share.
    The level is exponentially smoothed. The shares are pooled across days with weights that decay
    by a factor of ``share_decay`` per day, which dampens promotions and noise in small categories.
    Returns ``category_id, window_end, actual, day_before, forecast``.
    """
    local_hours = floor_div(epoch_ms(), HOUR_MS) + SHOP_UTC_OFFSET_HOURS
    hourly_counts, metrics = materialize_with_metrics(
        filter_page_views(user_behavior, "category_id", "event_time")
        .groupBy(
            "category_id",
            floor_div(local_hours, _HOURS).alias("day"),
            pmod(local_hours, lit(_HOURS)).cast("int").alias("hour"),
        )
        .count(),
        last_day=zeroifnull(F.max("day")),
    )
    age_days = metrics["last_day"] - col("day")
    views = col("count")
    history = hourly_counts.filter(age_days > 0)
    daily_totals = (
        history.groupBy("day").agg(F.sum(views).alias("views")).orderBy("day").collect()
    )
    level = _next_level([row.views for row in daily_totals]) if daily_totals else 0.0
    weighted_views = views * F.pow(
        lit(share_decay), (daily_totals[-1].day if daily_totals else 0) - col("day")
    )
    hourly_sums = (
        F.sum(when(col("hour") == hour, weighted_views)) for hour in range(_HOURS)
    )
    hour_weights = [value or 0.0 for value in history.agg(*hourly_sums).first()]
    total_weight = sum(hour_weights) or 1.0

    observed = (
        hourly_counts.filter(age_days <= 1)
        .groupBy("category_id", "hour")
        .agg(
            F.sum(when(age_days == 0, views)).alias("actual"),
            F.sum(when(age_days == 1, views)).alias("day_before"),
        )
    )
    hours_since_epoch = (
        metrics["last_day"] * _HOURS - SHOP_UTC_OFFSET_HOURS + col("hour")
    )
    return (
        history.groupBy("category_id")
        .agg((F.sum(weighted_views) / total_weight).alias("category_share"))
        .select(
            "*",
            posexplode(lit([w / total_weight for w in hour_weights])).alias(
                "hour", "hour_share"
            ),
        )
        .join(observed, ["category_id", "hour"], "left")
        .select(
            "category_id",
            ((hours_since_epoch.cast("bigint") + 1) * HOUR_MS).alias("window_end"),
            zeroifnull("actual").alias("actual"),
            zeroifnull("day_before").alias("day_before"),
            (level * col("category_share") * col("hour_share")).alias("forecast"),
        )
    )


def _next_level(daily_views: list[int]) -> float:
    """Forecast by exponential smoothing, choosing alpha to minimize one-step-ahead squared error."""

    def smooth(alpha: float) -> tuple[float, float]:
        squared_error, level = 0.0, float(daily_views[0])
        for views in daily_views[1:]:
            squared_error += (views - level) ** 2
            level += alpha * (views - level)
        return squared_error, level

    return min(
        (smooth(tenths / 10) for tenths in range(10, 0, -1)), key=lambda fit: fit[0]
    )[1]
