"""Shared classifier training utilities: bounded sampling of labelled data and logistic loss optimization."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shoptide.llm.batches import valid_utf8_text

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``doc_id``, ``text`` and the 0/1 ``label_cols``.

    Takes the labelled IDs with the lowest hashes, so the sample is independent of partitioning. Label rows
    containing nulls are dropped. Duplicate IDs resolve to the maximum of each label and the minimum text.
    """
    valid_labels = labels.select("doc_id", *label_cols).dropna()
    deduped = valid_labels.groupBy("doc_id").agg(
        *(F.max(col(name).cast("int")).alias(name) for name in label_cols)
    )
    sampled = deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    joined = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return joined.groupBy("doc_id", *label_cols).agg(F.min("text").alias("text"))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimize(
    objective: Objective, size: int, max_iterations: int = 300, tolerance: float = 1e-9
) -> np.ndarray:
    """Find the minimizer of a smooth convex function using L-BFGS. ``objective`` returns its value and gradient."""
    params = np.zeros(size)
    loss, gradient = objective(params)
    history = deque(maxlen=12)
    for _ in range(max_iterations):
        step = -_times_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and step.any():
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(loss, 1):
            break
        history.append((step, grad_delta))
    return params


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
