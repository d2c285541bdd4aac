"""Multi-label toxicity scoring with a chain of linear classifiers.

Each category has a logistic regression model over the text features and the predicted probabilities
of earlier categories (Read et al., "Classifier chains for multi-label classification", 2011).
Training uses out-of-fold predictions for those probabilities, so later models weight earlier ones
by how well they generalize to unseen text.

Features are words and word prefixes, which capture inflected forms. Counts are clipped at two and are
not normalised by text length, so a single insult is not diluted in a long document.

Exact and near duplicates share a total sample weight of one. Otherwise, ordinary words in a heavily
duplicated text would appear predictive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, when, xxhash64

from shoptide.llm.arrays import HashSet, run_start_mask
from shoptide.llm.batches import (
    ColumnBatch,
    map_batches,
    rebatch_by_bytes,
    text_udf,
    valid_utf8_text,
)
from shoptide.llm.copies import cluster_near_duplicates, signatures
from shoptide.llm.training import minimize, sigmoid
from shoptide.llm.words import Words
from shoptide.sources.scratch import delete_materialized, materialize

# Seed keywords used to assign categories to texts already labelled toxic.
CATEGORY_SEEDS = {
    "threat": ("kill", "murder", "shoot", "stab", "strangle", "beat", "hurt", "die"),
    "obscene": (
        "fuck",
        "fucking",
        "shit",
        "bitch",
        "bastard",
        "asshole",
        "crap",
        "damn",
    ),
    "insult": (
        "idiot",
        "stupid",
        "moron",
        "dumb",
        "fool",
        "imbecile",
        "loser",
        "clown",
        "jerk",
    ),
    "contempt": (
        "scum",
        "trash",
        "garbage",
        "vermin",
        "filth",
        "disgusting",
        "worthless",
        "pathetic",
    ),
}

_STEM_BYTES = (4, 6)
_MOST_TIMES = 2
_COUNTING_BYTES = 4 << 20

# Feature selection thresholds: the minimum ratio of toxic to clean document frequency, and the minimum
# G-test statistic (15 corresponds to a p-value of about 1e-4).
_MIN_LIFT = 3
_MIN_EVIDENCE = 15


class SparseCountMatrix(NamedTuple):
    """A sparse matrix of small counts in coordinate (COO) format, with one entry per occurrence."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


class _DuplicateGroups:
    """Exact and near-duplicate groups in a sample, indexed by the text hash column ``key``."""

    def __init__(self, sample: DataFrame) -> None:
        table = sample.select(
            "key", "toxic", text_udf(signatures, "binary")("text").alias("signature")
        ).toArrow()
        self._keys, first_indices, inverse = np.unique(
            table["key"].to_numpy(), return_index=True, return_inverse=True
        )
        self._groups = cluster_near_duplicates(
            table["signature"].combine_chunks().take(first_indices)
        )
        group_label_ids = 2 * self._groups[inverse] + (table["toxic"].to_numpy() > 0)
        self._sizes = np.bincount(
            group_label_ids, minlength=2 * len(self._keys)
        ).reshape(-1, 2)

    @property
    def toxic_share(self) -> float:
        num_clean, num_toxic = np.count_nonzero(self._sizes, axis=0).tolist()
        return (num_toxic + 0.5) / (num_clean + num_toxic + 1)

    def leaders(self, rows: pa.Table) -> np.ndarray:
        """Return the minimum key in each row's group."""
        return self._keys[self._groups_of(rows)]

    def shares(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's sample weight. Within a group, ``toxic`` and clean weights each sum to one."""
        return (
            1
            / self._sizes[
                self._groups_of(rows), np.minimum(rows["toxic"].to_numpy(), 1)
            ]
        )

    def _groups_of(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return self._groups[self._keys.searchsorted(rows["key"].to_numpy())]


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain. Each category has weights for the features, intercept and earlier categories."""

    categories: tuple[str, ...]
    features: HashSet
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        counts = _build_count_matrix(texts, self.features)
        inputs = np.ones((len(texts), 1))
        for weights in self.weights:
            inputs = np.column_stack(
                [inputs, sigmoid(_margins(weights, counts, inputs))]
            )
        return pa.StructArray.from_arrays(list(inputs.T[1:]), self.categories)


def with_seeded_categories(
    sample: DataFrame,
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    label_col: str = "toxic",
) -> DataFrame:
    """Add a 0/1 label per category, set when ``label_col`` is positive and the text contains a seed word."""

    def build_label(words: Sequence[str]) -> Column:
        pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
        return ((col(label_col) > 0) & col("text").rlike(pattern)).cast("int")

    return sample.withColumns(
        {category: build_label(words) for category, words in seeds.items()}
    )


def train_toxicity_chain(
    sample: DataFrame,
    categories: Sequence[str],
    num_folds: int = 5,
    penalty: float = 0.1,
) -> ToxicityChain:
    """Train a classifier chain on the 0/1 ``categories`` columns, in order, of a bounded `labelled_sample`.

    Feature selection runs in Spark, and all selected features are collected to the driver for fitting.
    Both steps count each duplicate group once, weighting its toxic and clean rows separately so that
    an abusive edit is not outweighed by clean duplicates. A category with no positive examples gets a
    probability near zero, as do all categories if the sample is empty.
    """
    labels = [
        col(name).cast("long").alias(f"label_{i}") for i, name in enumerate(categories)
    ]
    label_cols = [f"label_{i}" for i in range(len(categories))]
    is_toxic = greatest(lit(0), *label_cols)
    sample = materialize(
        sample.select(xxhash64("text").alias("key"), "text", *labels).withColumn(
            "toxic", is_toxic
        )
    )
    groups = _DuplicateGroups(sample)
    features = HashSet(_select_significant_features(sample, groups))

    def get_feature_indices(texts: pa.Array) -> list[np.ndarray]:
        counts = _build_count_matrix(texts, features)
        return np.split(
            counts.columns.astype(np.int32),
            counts.rows.searchsorted(np.arange(1, len(texts))),
        )

    featurized = sample.withColumn(
        "columns", text_udf(get_feature_indices, "array<int>")("text")
    ).drop("text")
    table = featurized.toArrow().sort_by(
        [(name, "ascending") for name in ["key", *label_cols]]
    )
    delete_materialized(sample)
    feature_indices = table["columns"].combine_chunks()
    shape = len(table), len(features.keys)
    counts = SparseCountMatrix(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
        shape,
    )
    # Assign duplicates to the same fold to prevent leakage into out-of-fold predictions.
    fold_ids = groups.leaders(table) % num_folds
    weights = fit_chain(
        counts,
        [table[name].to_numpy() for name in label_cols],
        fold_ids,
        penalty,
        groups.shares(table),
    )
    return ToxicityChain(tuple(categories), features, weights)


def fit_chain(
    present: SparseCountMatrix,
    labels: Sequence[np.ndarray],
    fold_ids: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, ...]:
    """Fit each classifier in the chain on the feature counts ``present`` and return their coefficients.

    Later classifiers also use out-of-fold predictions from earlier ones. ``sample_weights`` weights each row.
    """
    inputs, chain = np.ones((present.shape[0], 1)), []
    for targets in labels:
        fit = partial(_fit_link, present, inputs, targets, penalty)
        chain.append(fit(sample_weights * np.ones(len(targets))))
        oof_predictions = np.zeros(len(targets))
        for fold in np.unique(fold_ids) if len(chain) < len(labels) else ():
            held_out = fold_ids == fold
            oof_predictions[held_out] = sigmoid(
                _margins(fit(sample_weights * ~held_out), present, inputs)
            )[held_out]
        inputs = np.column_stack([inputs, oof_predictions])
    return tuple(chain)


def score_toxicity(documents: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Return ``doc_id`` and the predicted probability of each category for every row.

    Null texts are scored as empty. IDs may be null or duplicated, and other columns are ignored.
    """
    predict_udf = text_udf(
        chain.probabilities, ", ".join(f"`{name}` double" for name in chain.categories)
    )
    return documents.select(
        "doc_id", predict_udf(valid_utf8_text()).alias("chain")
    ).select("doc_id", "chain.*")


def _word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes, first for whole words and then for each prefix length."""
    words = Words.folded(texts)
    rows = words.text_numbers
    yield rows, words.hashes()
    for prefix_bytes in _STEM_BYTES:
        yield rows, words.hashes(prefix_bytes) + prefix_bytes


def _build_count_matrix(texts: pa.Array, features: HashSet) -> SparseCountMatrix:
    matches = []
    for rows, hashes in _word_features(texts):
        columns = features.find(hashes)
        matches.append((rows << 32 | columns)[columns >= 0])
    coords, counts = np.unique(np.concatenate(matches), return_counts=True)
    coords = coords.repeat(np.minimum(counts, _MOST_TIMES))
    return SparseCountMatrix(
        coords >> 32, coords & 0xFFFFFFFF, (len(texts), len(features.keys))
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], copies: _DuplicateGroups
) -> Iterator[ColumnBatch]:
    """Yield each feature's sample-weighted ``toxic`` and ``clean`` document frequencies per batch."""
    for batch in rebatch_by_bytes(batches, "text", _COUNTING_BYTES):
        is_toxic = batch["toxic"].to_numpy() > 0
        weights = copies.shares(batch)
        for rows, hashes in _word_features(batch["text"]):
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            coords = np.sort(rows << 32 | encoded.indices.to_numpy())
            coords = coords[run_start_mask(coords)]
            docs = coords >> 32
            counts = np.bincount(
                2 * (coords & 0xFFFFFFFF) + is_toxic[docs],
                weights[docs],
                2 * len(encoded.dictionary),
            )
            yield {
                "feature": encoded.dictionary,
                "toxic": counts[1::2],
                "clean": counts[::2],
            }


def _select_significant_features(
    sample: DataFrame, copies: _DuplicateGroups
) -> np.ndarray:
    """Select all features significantly associated with the overall toxic label, using lift and a G-test.

    Testing each category separately would also select features that only identify its texts' language.
    """
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = copies.toxic_share
    g_statistic = sum(
        when(
            count > 0, 2 * count * log(count / ((toxic + clean) * expected_rate))
        ).otherwise(0)
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    count_features = partial(_count_features, copies=copies)
    selected = (
        map_batches(
            sample.select("key", "text", "toxic"),
            count_features,
            "feature long, toxic double, clean double",
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic / toxic_rate >= _MIN_LIFT * clean / (1 - toxic_rate))
            & (g_statistic >= _MIN_EVIDENCE)
        )
    )
    return selected.toArrow()["feature"].to_numpy().view(np.uint64)


def _margins(
    weights: np.ndarray, present: SparseCountMatrix, inputs: np.ndarray
) -> np.ndarray:
    return present.times(weights) + (inputs * weights[present.shape[1] :]).sum(axis=1)


def _fit_link(
    present: SparseCountMatrix,
    inputs: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    used: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with sample weights ``used``, L2-regularized toward a 1% toxicity prior."""
    prior = np.zeros(present.shape[1] + inputs.shape[1])
    prior[present.shape[1]] = -np.log(99)

    # Diagonal preconditioning gives common and rare features similar curvature, which speeds up convergence.
    sum_squares = np.concatenate([present.transposed_times(used), used @ inputs**2])
    scale = 1 / np.sqrt(penalty + sum_squares / 100)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        delta = params * scale
        margins = _margins(prior + delta, present, inputs)
        softplus = np.logaddexp(0, margins)
        residuals = (np.exp(margins - softplus) - targets) * used
        gradient = (
            np.concatenate([present.transposed_times(residuals), residuals @ inputs])
            + penalty * delta
        )
        return (
            softplus - targets * margins
        ) @ used + penalty / 2 * delta @ delta, gradient * scale

    return prior + scale * minimize(objective, len(prior), tolerance=1e-6)
