"""Segment users by their view, favourite, cart and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, count_if, lit, log1p, struct

from shoptide.functions.events import (
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    has_behavior,
    all_not_null,
)
from shoptide.sources.scratch import materialize, materialize_with_metrics

_COUNTERS = {"views": VIEW, "favs": FAVOURITE, "carts": CART, "buys": BUY}


def shopper_segments(user_behavior: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's behavior counts and ``segment``, from 0 (least active) to ``k - 1``.

    Segments are k-means clusters of the log-transformed counts. Many users have identical counts,
    so the model is fitted on distinct feature vectors weighted by frequency.
    """
    user_counts = materialize(
        user_behavior.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                count_if(has_behavior(behavior)).alias(name)
                for name, behavior in _COUNTERS.items()
            )
        )
    )
    features = [log1p(name) for name in _COUNTERS]
    weighted_points, metrics = materialize_with_metrics(
        user_counts.groupBy(*_COUNTERS)
        .count()
        .withColumn("features", array_to_vector(array(*features)))
    )
    k = min(k, metrics["rows"])
    if k < 2:
        return user_counts.withColumn("segment", lit(0))

    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=5e-3).fit(
        weighted_points
    )
    centroid_distances = [
        struct(
            sum(
                (x - float(c)) * (x - float(c)) for x, c in zip(features, centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(sorted(model.clusterCenters(), key=sum))
    ]
    return user_counts.withColumn(
        "segment", array_min(array(*centroid_distances))["segment"]
    )
