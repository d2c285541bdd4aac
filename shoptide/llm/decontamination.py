"""Detect benchmark contamination: exact or near duplicates of benchmark items within documents.

Texts are compared as bags of word shingles, weighted by inverse document frequency (IDF) in the
benchmark. An item-length window slides over every document. Its weighted SimHash is looked up in a
multi-index over the items' fingerprints (Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing", 2012), and each candidate is verified by weighted Jaccard similarity. The
corpus is read once and never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shoptide.llm.arrays import (
    HashSet,
    to_binary_array,
    bounded_slices,
    run_start_mask,
    find,
    to_byte_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from shoptide.llm.batches import (
    ColumnBatch,
    map_batches,
    rebatch_by_bytes,
    text_udf,
    valid_utf8_text,
)
from shoptide.llm.words import Words
from shoptide.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
_WINDOWS_PER_BATCH = 512
_VALUES_PER_BATCH = 1 << 19
_SHINGLE_BYTES = 8

# Weights are integers so that their sums do not depend on batch boundaries.
_WEIGHT_UNIT = 64


@dataclass(frozen=True)
class MatchConfig:
    """Parameters that determine whether a window matches a benchmark item.

    At a similarity of 0.8, two fingerprints differ in about 10 bits, and in more than 17 bits less than
    1% of the time. Every fingerprint within ``radius`` is found, regardless of the number of ``blocks``.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``matches`` column with the best window for each ``benchmark`` item found in the row's text.

    Each match contains the ``item_id``, the window's ``first_word`` and ``n_words``, and the ``similarity``.
    Matches are sorted by item, and ties go to the earliest window. Case, punctuation and layout are
    ignored. An existing ``matches`` column is overwritten. Null texts and items shorter than one shingle
    never match. Rows are processed independently, so IDs may be null or duplicated.

    A benchmark larger than ``index_bytes`` is indexed in shards, with one pass over the corpus per shard.
    Sharding does not affect the results, because shingle weights are computed over the whole benchmark.
    """
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = -(-total_bytes // index_bytes)
    if num_shards > 1:
        return _find_contamination_sharded(
            documents, items, matching, num_shards, index_bytes
        )
    matches = text_udf(
        BenchmarkIndex(items.toArrow(), matching).matches, _MATCHES_SCHEMA
    )(valid_utf8_text())
    return documents.withColumn("matches", sort_array(matches))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all input columns."""
    matches_df = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, matching
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


class HammingIndex:
    """Multi-index hash tables for finding all fingerprints within a Hamming radius.

    If two fingerprints differ in at most ``radius`` bits, at least one of their ``blocks`` differs in
    at most ``radius // blocks`` bits. Each block is therefore probed with all such bit flips, unless
    a precomputed table shows that every probe would hit an empty bucket.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        if not 4 <= blocks <= 64:
            raise ValueError("a fingerprint must be cut into 4 to 64 blocks")
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(64 * i // blocks for i in range(blocks + 1)):
            values = np.arange(1 << (high - low))
            flip_masks = values[np.bitwise_count(values) <= radius // blocks]
            keys = (fingerprints >> low).view(np.int64) & values[-1]
            bucket_offsets = lengths_to_offsets(
                np.bincount(keys, minlength=len(values))
            ).astype(np.int32)
            has_candidates = np.zeros(len(values), bool)
            unique_keys = np.unique(keys)
            for flip_mask in flip_masks:
                has_candidates[unique_keys ^ flip_mask] = True
            self._tables.append(
                (
                    low,
                    values[-1],
                    flip_masks,
                    has_candidates,
                    bucket_offsets,
                    keys.argsort(),
                )
            )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        encoded_pairs = [np.zeros(0, np.int64)]
        for (
            low,
            mask,
            flip_masks,
            has_candidates,
            bucket_offsets,
            order,
        ) in self._tables:
            keys = (queries >> low).view(np.int64) & mask
            active_queries = np.flatnonzero(has_candidates[keys])
            probes = (keys[active_queries, None] ^ flip_masks).ravel()
            starts = bucket_offsets[probes]
            sizes = bucket_offsets[probes + 1] - bucket_offsets[probes]
            for chunk in bounded_slices(sizes, _VALUES_PER_BATCH):
                query_idx = active_queries[
                    (chunk.start + lengths_to_segment_ids(sizes[chunk]))
                    // len(flip_masks)
                ]
                entry_idx = order[concat_ranges(starts[chunk], sizes[chunk])]
                in_radius = (
                    np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                    <= self._radius
                )
                encoded_pairs.append(
                    query_idx[in_radius] * len(order) + entry_idx[in_radius]
                )
        return np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(self._fingerprints)
        )


class BenchmarkIndex:
    """Index of the benchmark items' weighted shingles, with fingerprints grouped by shingle count.

    If the items are one shard of a benchmark, they must include a ``weights`` column with one byte per
    shingle. Precomputed weights must then also be supplied for the texts being searched.
    """

    def __init__(self, items: pa.Table, matching: MatchConfig) -> None:
        self._matching = matching
        self._item_ids = items["item_id"].to_pylist()
        shingles, sizes = Words.folded(items["text"].combine_chunks()).shingles(
            matching.shingle_words
        )
        self._known = HashSet(shingles)
        shingle_ids = self._known.find(shingles)
        offsets = lengths_to_offsets(sizes)
        self._bags, self._times = np.unique(
            lengths_to_segment_ids(sizes) << 32 | shingle_ids, return_counts=True
        )

        # The last entry is for shingles absent from the benchmark, which get the maximum IDF weight.
        doc_freqs = np.append(np.bincount(self._bags & 0xFFFFFFFF), 1)
        self._weights = _compute_idf_weights(doc_freqs)
        if "weights" in items.column_names:
            self._weights[shingle_ids] = to_byte_buffers(
                items["weights"].combine_chunks()
            )[0]
        weights = self._weights[shingle_ids]
        self._item_weights = sum_segments(weights, offsets)
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            members = np.flatnonzero(sizes == size)
            fingerprints = _compute_simhashes(
                shingles, weights, offsets[members], offsets[members + 1]
            )
            self._by_size[size] = members, HammingIndex(
                fingerprints, matching.radius, matching.blocks
            )

    def matches(
        self, texts: pa.Array, text_weights: pa.Array | None = None
    ) -> list[list[tuple]]:
        """For each text, return the best-matching window of every benchmark item found in it."""
        shingles, counts = Words.folded(texts).shingles(self._matching.shingle_words)
        shingle_ids = self._known.find(shingles)
        offsets = lengths_to_offsets(counts)
        weights = None if text_weights is None else to_byte_buffers(text_weights)[0]
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(sum_segments(shingle_ids >= 0, offsets)):
            segment = slice(offsets[row], offsets[row + 1])
            row_weights = (
                self._weights[shingle_ids[segment]]
                if weights is None
                else weights[segment].astype(np.int64)
            )
            best_by_item = {}
            for item_idx, start, size, similarity in self._search(
                shingles[segment], shingle_ids[segment], row_weights
            ):
                if (
                    item_idx not in best_by_item
                    or similarity > best_by_item[item_idx][-1]
                ):
                    num_words = (
                        min(size, counts[row]) + self._matching.shingle_words - 1
                    )
                    best_by_item[item_idx] = (
                        self._item_ids[item_idx],
                        start,
                        num_words,
                        similarity,
                    )
            results[row] = list(best_by_item.values())
        return results

    def _search(
        self, shingles: np.ndarray, shingle_ids: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (item index, start, item size, similarity) per match in a text. A short text is a single window."""
        min_similarity = self._matching.min_similarity
        total_cumsum = lengths_to_offsets(weights)
        known_cumsum = lengths_to_offsets(weights * (shingle_ids >= 0))
        for size, (members, index) in self._by_size.items():
            span = min(size, len(shingles))
            window_weights = total_cumsum[span:] - total_cumsum[:-span]
            # The fraction of a window's weight from benchmark shingles is an upper bound on its similarity.
            candidates = np.flatnonzero(
                (known_cumsum[span:] - known_cumsum[:-span]) / window_weights
                >= min_similarity
            )
            for offset in range(0, len(candidates), _WINDOWS_PER_BATCH):
                starts = candidates[offset : offset + _WINDOWS_PER_BATCH]
                window_idx, entry_idx = index.near(
                    _compute_simhashes(shingles, weights, starts, starts + span)
                )
                for chunk in bounded_slices(
                    np.full(len(window_idx), span), _VALUES_PER_BATCH
                ):
                    start = starts[window_idx[chunk]]
                    item_idx = members[entry_idx[chunk]]
                    intersection = self._shared_weights(
                        shingle_ids[start[:, None] + np.arange(span)], item_idx
                    )
                    similarity = intersection / (
                        window_weights[start]
                        + self._item_weights[item_idx]
                        - intersection
                    )
                    for hit in np.flatnonzero(similarity >= min_similarity):
                        yield int(item_idx[hit]), int(start[hit]), size, float(
                            similarity[hit]
                        )

    def _shared_weights(self, windows: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Return the weight of the multiset intersection between each row of shingle IDs and its item."""
        windows = np.sort(windows, axis=1)
        positions = np.arange(windows.shape[1])
        prior_occurrences = positions - np.maximum.accumulate(
            positions * (np.diff(windows, prepend=-2) != 0), axis=1
        )
        bag_idx = find(self._bags, (item_idx[:, None] << 32 | windows).ravel()).reshape(
            windows.shape
        )
        in_item = (bag_idx >= 0) & (prior_occurrences < self._times[bag_idx])
        return (self._weights[windows] * in_item).sum(axis=1)


def _find_contamination_sharded(
    documents: DataFrame,
    items: DataFrame,
    matching: MatchConfig,
    num_shards: int,
    index_bytes: int,
) -> DataFrame:
    """Precompute shingle weights for items and documents, then search each benchmark shard in turn.

    A window may contain shingles from any shard, so no single index has all its weights. Only shingles shared
    by multiple items have a non-default weight, and these are also collected about ``index_bytes`` at a time.
    """
    partial_counts_df = map_batches(
        items.select("text"),
        partial(_count_document_frequencies, matching),
        "shingle long, holders long",
    )
    doc_freqs_df = partial_counts_df.groupBy("shingle").agg(
        F.sum("holders").alias("holders")
    )
    shared_shingles_df, metrics = materialize_with_metrics(
        doc_freqs_df.filter(col("holders") > 1)
    )
    num_weight_shards = max(-(-metrics["rows"] * _SHINGLE_BYTES // index_bytes), 1)
    weights_col = f"weights_{uuid.uuid4().hex}"

    def iter_weight_columns() -> Iterator[tuple[str, Column]]:
        for shard in range(num_weight_shards):
            table = shared_shingles_df.filter(
                pmod("shingle", lit(num_weight_shards)) == shard
            ).toArrow()
            shingles = table["shingle"].to_numpy().view(np.uint64)
            idf_weights = _compute_idf_weights(
                table["holders"].to_numpy()[shingles.argsort()]
            ).astype(np.uint8)
            weights_udf = text_udf(
                partial(
                    _compute_shingle_weights, matching, HashSet(shingles), idf_weights
                ),
                "binary",
            )
            yield weights_col, (
                weights_udf(valid_utf8_text(), weights_col)
                if shard
                else weights_udf(valid_utf8_text())
            )

    def iter_match_columns() -> Iterator[tuple[str, Column]]:
        for shard in range(num_shards):
            index = BenchmarkIndex(
                weighted_items_df.filter(
                    pmod(xxhash64("text"), num_shards) == shard
                ).toArrow(),
                matching,
            )
            shard_matches = text_udf(index.matches, _MATCHES_SCHEMA)(
                valid_utf8_text(), weights_col
            )
            yield "matches", sort_array(concat("matches", shard_matches))

    df, intermediate_dfs = _add_columns_in_passes(items, iter_weight_columns())
    weighted_items_df = materialize(df.withColumnRenamed(weights_col, "weights"))
    df, _ = _add_columns_in_passes(
        documents.withColumn("matches", array().cast(_MATCHES_SCHEMA)),
        chain(iter_weight_columns(), iter_match_columns()),
    )
    delete_materialized(shared_shingles_df, weighted_items_df, *intermediate_dfs)
    return df.drop(weights_col)


def _add_columns_in_passes(
    df: DataFrame, columns: Iterable[tuple[str, Column]]
) -> tuple[DataFrame, list[DataFrame]]:
    """Set one column per pass so that each task holds only one lookup table in memory.

    Return the result and the materialized intermediates it still depends on.
    """
    intermediate_dfs = []
    for i, (name, column) in enumerate(columns):
        if i:
            df = materialize(df)
            delete_materialized(*intermediate_dfs)
            intermediate_dfs = [df]
        df = df.withColumn(name, column)
    return df, intermediate_dfs


def _count_document_frequencies(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield per-batch counts of the items that contain each shingle."""
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, sizes = Words.folded(batch["text"]).shingles(matching.shingle_words)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        item_shingle_pairs = np.unique(
            lengths_to_segment_ids(sizes) << 32 | shingle_ids
        )
        yield {
            "shingle": unique_shingles.view(np.int64),
            "holders": np.bincount(item_shingle_pairs & 0xFFFFFFFF),
        }


def _compute_shingle_weights(
    matching: MatchConfig,
    known: HashSet,
    rarity: np.ndarray,
    texts: pa.Array,
    earlier: pa.Array | None = None,
) -> pa.Array:
    """Return one weight byte per shingle of each text.

    Shingles in ``known`` get their IDF weight from ``rarity``. The rest keep their weight from the
    previous pass (``earlier``), or get the default weight on the first pass.
    """
    shingles, counts = Words.folded(texts).shingles(matching.shingle_words)
    weights = (
        np.full(len(shingles), _WEIGHT_UNIT, np.uint8)
        if earlier is None
        else to_byte_buffers(earlier)[0].copy()
    )
    shingle_ids = known.find(shingles)
    weights[shingle_ids >= 0] = rarity[shingle_ids[shingle_ids >= 0]]
    return to_binary_array(weights, lengths_to_offsets(counts))


def _compute_idf_weights(doc_freqs: np.ndarray) -> np.ndarray:
    """Convert shingle document frequencies to integer IDF weights."""
    return np.ceil(_WEIGHT_UNIT / (1 + np.log(doc_freqs))).astype(np.int64)


def _compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the weighted SimHash of each shingle range using prefix sums of the per-bit votes."""
    fingerprints = []
    for chunk in bounded_slices(stops - starts, _VALUES_PER_BATCH // 16):
        positions = np.sort(concat_ranges(starts[chunk], (stops - starts)[chunk]))
        positions = positions[run_start_mask(positions)]
        bits = (
            np.unpackbits(shingles[positions].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        votes = np.zeros((len(positions) + 1, 64), np.int64)
        np.cumsum((2 * bits - 1) * weights[positions, None], axis=0, out=votes[1:])
        majority = (
            votes[positions.searchsorted(stops[chunk])]
            > votes[positions.searchsorted(starts[chunk])]
        )
        fingerprints.append(np.packbits(majority).view(np.uint64))
    return np.concatenate(fingerprints)
