"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's *strength* is a linear function of features of its text alone. One document is preferred
to another with the probability sigmoid(difference of their strengths), so the weights are fitted by
minimising logistic loss on the feature differences of preference pairs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from shoptide.llm.arrays import (
    run_start_mask,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)
from shoptide.llm.batches import text_udf, valid_utf8_text
from shoptide.llm.training import labelled_sample, minimize, sigmoid
from shoptide.llm.words import NOT_SPACE, Words
from shoptide.sources.scratch import materialize

# One feature per character class; all other bytes, including non-ASCII, fall into a final catch-all class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

# Strengths are rounded and clipped, so their histogram has at most 60,001 rows for any corpus.
_DECIMALS = 3
_MAX_STRENGTH = 30.0
_PRIOR_ITERATIONS = 50


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and a linear calibration from strength to the good-versus-bad log-likelihood ratio."""

    weights: np.ndarray
    centre: np.ndarray
    slope: float
    bias: float

    def strength(self) -> Column:
        """Compute the strength of the ``text`` column, treating null as an empty string."""

        def compute_strengths(texts: pa.Array) -> np.ndarray:
            raw_strengths = ((features(texts) - self.centre) * self.weights).sum(axis=1)
            return raw_strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH).round(_DECIMALS)

        return text_udf(compute_strengths, "double")(valid_utf8_text())

    def threshold(
        self, strengths: DataFrame, reject_share: float | None = None
    ) -> float:
        """Return the ``reject_share`` quantile of the ``strength`` column over all rows.

        ``reject_share`` defaults to the estimated fraction of low-quality rows, so nothing is dropped
        from a clean corpus. Documents of equal strength are accepted or rejected together.
        """
        histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
        values = histogram["strength"].to_numpy()
        counts = histogram["count"].to_numpy()
        if not len(values):
            return 0.0
        quantile = (
            self._bad_share(values, counts) if reject_share is None else reject_share
        )
        thresholds = np.concatenate(
            [[values[0] - 1], (values[:-1] + values[1:]) / 2, [values[-1] + 1]]
        )
        return float(
            thresholds[
                np.abs(lengths_to_offsets(counts) - quantile * counts.sum()).argmin()
            ]
        )

    def _bad_share(self, strengths: np.ndarray, counts: np.ndarray) -> float:
        """Estimate the low-quality fraction by expectation-maximisation, as it may differ from the training set's."""
        prior = 0.5
        for _ in range(_PRIOR_ITERATIONS):
            bad_probs = sigmoid(
                np.log(prior / (1 - prior)) - self.slope * strengths - self.bias
            )
            prior = (bad_probs @ counts + 0.5) / (counts.sum() + 1)
        return counts[bad_probs > 0.5].sum() / counts.sum()


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    pairs_per_doc: int = 8,
    l2_penalty: float = 1e-4,
) -> QualityModel:
    """Train on ``labels.quality`` for at most ``max_rows`` documents; see `labelled_sample`.

    Each document is paired with ``pairs_per_doc`` random documents of the opposite label, and the good
    one is preferred. If either class is missing there are no pairs, and all documents get equal strength.
    """
    features_df = labelled_sample(documents, labels, ["quality"], max_rows).select(
        "doc_id",
        "quality",
        text_udf(_extract_feature_arrays, "array<double>")("text").alias("features"),
    )
    sample = features_df.toArrow().sort_by("doc_id")
    n_features = features(pa.array([""])).shape[1]
    matrix = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    is_good = sample["quality"].to_numpy() > 0
    positives = np.flatnonzero(is_good)
    negatives = np.flatnonzero(~is_good)
    if not len(positives) or not len(negatives):
        return QualityModel(
            np.zeros(n_features), np.zeros(n_features), 0.0, _MAX_STRENGTH
        )

    rng = np.random.default_rng(0)
    winners = np.concatenate(
        [
            positives.repeat(pairs_per_doc),
            rng.choice(positives, pairs_per_doc * len(negatives)),
        ]
    )
    losers = np.concatenate(
        [
            rng.choice(negatives, pairs_per_doc * len(positives)),
            negatives.repeat(pairs_per_doc),
        ]
    )
    weights = fit_bradley_terry(matrix, winners, losers, l2_penalty)
    feature_means = matrix.mean(axis=0)
    return QualityModel(
        weights, feature_means, *_calibrate((matrix - feature_means) @ weights, is_good)
    )


def fit_bradley_terry(
    matrix: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit Bradley-Terry weights on pairs where feature row ``winners[i]`` is preferred to ``losers[i]``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = matrix @ weights
        margins = strengths[winners] - strengths[losers]
        residuals = sigmoid(-margins) / len(margins)
        strength_grad = np.bincount(losers, residuals, len(matrix)) - np.bincount(
            winners, residuals, len(matrix)
        )
        loss = np.logaddexp(0, -margins).mean() + l2_penalty / 2 * weights @ weights
        return loss, strength_grad @ matrix + l2_penalty * weights

    return minimize(objective, matrix.shape[1])


def score_quality(
    documents: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id, strength, score`` for every row; a row is accepted if its score is at least 0.5.

    The score is the probability of being preferred to a document at `QualityModel.threshold`. Null
    texts are scored as empty. Ids may be null or duplicated, and other columns are ignored.
    """
    strengths = materialize(
        documents.select("doc_id", model.strength().alias("strength"))
    )
    margin = col("strength") - model.threshold(strengths, reject_share)
    return strengths.withColumn("score", 1 / (1 + exp(-margin)))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows `score_quality` accepts, with all columns. Scans the documents twice without shuffling them."""
    threshold = model.threshold(
        documents.select(model.strength().alias("strength")), reject_share
    )
    return documents.filter(model.strength() >= threshold)


def features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class frequencies, word lengths and repetition rates."""
    data, offsets = to_byte_buffers(texts)
    sizes = np.diff(offsets)
    n_classes = len(_CHAR_CLASSES) + 1
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    class_counts = np.array(
        [
            np.bincount(ids, minlength=n_classes)
            for ids in np.split(class_ids, offsets[1:-1])
        ]
    )

    words = Words.split(texts, NOT_SPACE)
    lines = Words.split(texts, _NOT_NEWLINE)
    hashes = words.hashes()
    repeats_previous = ~run_start_mask(hashes) & ~run_start_mask(words.text_numbers)
    word_masks = [
        repeats_previous,
        words.lengths <= 2,
        words.lengths <= 4,
        words.lengths > 12,
        words.lengths > 30,
    ]
    word_rates = [
        sum_segments(mask, words.offsets) / (words.counts + 2) for mask in word_masks
    ]
    duplicate_rates = [
        _duplicate_fraction(hashes, words.counts),
        _duplicate_fraction(*words.shingles(3)),
        _duplicate_fraction(lines.hashes(), lines.counts),
    ]
    lengths = [
        np.log1p(words.counts) / 10,
        np.log1p(words.counts / np.maximum(lines.counts, 1)) / 10,
    ]
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            *word_rates,
            *duplicate_rates,
            *lengths,
        ]
    )


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    id_bits = len(counts).bit_length()
    keys = np.sort(
        lengths_to_segment_ids(counts).view(np.uint64) << (64 - id_bits)
        | hashes >> id_bits
    )
    return sum_segments(~run_start_mask(keys), lengths_to_offsets(counts)) / np.maximum(
        counts, 1
    )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    matrix = features(texts)
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _calibrate(strengths: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets, then subtract the labels' prior log-odds from the bias."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([strengths, np.ones(len(strengths))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = inputs @ coefficients
        return (np.logaddexp(0, margins) - targets * margins).sum(), (
            sigmoid(margins) - targets
        ) @ inputs

    slope, bias = minimize(objective, 2)
    return float(slope), float(bias - np.log(n_good / n_bad))
