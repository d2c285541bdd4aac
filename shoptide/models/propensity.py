"""Next-day purchase propensity model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from shoptide.functions.events import (
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    has_behavior,
    all_not_null,
)
from shoptide.functions.time import local_day
from shoptide.models.logistic import fit_logistic_regression
from shoptide.sources.scratch import materialize_with_metrics

_BEHAVIORS = (VIEW, FAVOURITE, CART, BUY)
_DAILY_DECAY = 0.7


def purchase_propensity(user_behavior: DataFrame, training_days: int = 3) -> DataFrame:
    """Predict each user's purchase probability on the log's last local day from earlier days only.

    The model is trained with each of the preceding ``training_days`` as a target day. Returns
    ``user_id, earlier_buys, bought, score``, where ``bought`` is the ground-truth label.
    """
    activity, metrics = materialize_with_metrics(
        user_behavior.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", unix_date(local_day()).alias("day"))
        .agg(
            *(
                count_if(has_behavior(behavior)).alias(behavior)
                for behavior in _BEHAVIORS
            )
        ),
        last_day=zeroifnull(F.max("day")),
    )
    last_day = metrics["last_day"]
    features = [
        *(log1p(f"recent_{behavior}") for behavior in _BEHAVIORS),
        log("days_idle"),
        log("days_known"),
        col("days_active") / col("days_known"),
    ]
    training_data = _build_history_features(
        activity, [last_day - lag for lag in range(1, training_days + 1)]
    )
    score = fit_logistic_regression(training_data, features, "bought")
    scoring_data = _build_history_features(activity, [last_day])
    return scoring_data.select(
        "user_id", "earlier_buys", "bought", score.alias("score")
    )


def _build_history_features(activity: DataFrame, target_days: list[int]) -> DataFrame:
    """Build history features and the ``bought`` label per target day and previously active user."""
    age_days = col("target") - col("day")
    history_age = when(age_days > 0, age_days)
    return (
        activity.withColumn("target", explode(lit(target_days)))
        .filter(age_days >= 0)
        .groupBy("user_id", "target")
        .agg(
            *(
                F.sum(col(behavior) * F.pow(lit(_DAILY_DECAY), history_age - 1)).alias(
                    f"recent_{behavior}"
                )
                for behavior in _BEHAVIORS
            ),
            F.min(history_age).alias("days_idle"),
            F.max(history_age).alias("days_known"),
            count(history_age).alias("days_active"),
            F.sum(when(age_days > 0, col(BUY))).alias("earlier_buys"),
            bool_or((age_days == 0) & (col(BUY) > 0)).alias("bought"),
        )
        .filter(col("days_active") > 0)
    )
