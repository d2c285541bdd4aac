"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from shoptide.sources.scratch import materialize_with_metrics


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str, reg_param: float = 0.01
) -> Column:
    """Fit on the boolean ``label_col`` and return a probability expression over ``features``.

    If the training data has only one class, return the smoothed base rate as a constant.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    training_data, metrics = materialize_with_metrics(
        df.select(
            feature_vector.alias("features"),
            col(label_col).cast("double").alias("label"),
        ),
        positives=count_if(col("label") > 0),
    )
    if metrics["positives"] in (0, metrics["rows"]):
        return lit((metrics["positives"] + 1) / (metrics["rows"] + 2))

    model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5).fit(
        training_data
    )
    # Round for reproducibility: the trailing digits depend on task completion order.
    intercept, *weights = (
        np.append(model.intercept, model.coefficients.toArray()).round(6).tolist()
    )
    terms = (weight * feature for weight, feature in zip(weights, features))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))
