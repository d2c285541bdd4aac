"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is ``length`` consecutive bytes of a document. Every window except the first occurrence of
its content is removed, so the problem reduces to finding first occurrences.

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed shorter length.
   Identical windows share an anchor, as do most adjacent windows, which form a *segment*.
2. Anchors are counted. Text with a unique anchor cannot repeat elsewhere, so it skips sharding.
3. Identical segments are deduplicated before the shuffle, reducing all copies to one row.
4. Segments are sharded by anchor. In a shard's suffix array, identical windows are adjacent with a
   longest common prefix (LCP) of at least ``length``, and the earliest is the first occurrence.
5. A skewed anchor with too many distinct segments, such as boilerplate, is reprocessed with a longer
   substring. The final pass hashes whole windows, which bounds the shard size.

Hashes are only used for partitioning; equality is determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptide.llm.arrays import (
    to_binary_array,
    run_start_mask,
    sliding_uint64_view,
    to_byte_buffers,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from shoptide.llm.batches import (
    ColumnBatch,
    byte_lengths,
    map_batches,
    rebatch_by_bytes,
    text,
    text_udf,
)
from shoptide.llm.suffix_array import permuted_lcp_array, suffix_array
from shoptide.operators.skew import broadcast_join_if_small
from shoptide.session import settings
from shoptide.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

_CHUNK_BYTES = 1 << 18
_SHARD_BYTES = 1 << 21

# A run of windows is packed into one integer: start offset in the document * 256 + window count.
_RUN_BITS = 8
_MAX_RUN_LENGTH = (1 << _RUN_BITS) - 1

# ``variant`` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "offset"]
_POSITION_SCHEMA = "doc_id long, variant long, offset long"


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    crowded_above: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches may overlap
    but never cross documents. Adds these columns, replacing any existing ones of the same name:

    - ``removed``: the maximal removed byte ranges of the UTF-8 ``text``, as ``start`` and ``stop``;
    - ``kept``: the remaining bytes. With ``whole_characters``, removal extends to character boundaries.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Rows with a null id are excluded
    from matching, so they keep their text and do not affect other rows. ``crowded_above`` is the skew
    threshold, the maximum distinct segments per anchor in a shard, and does not change the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    rows = documents.drop("removed", "kept").select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        xxhash64(text()).alias("variant"),
    )
    # Use stronger compression because segments are written while their shuffle files are still on disk.
    with settings(
        documents.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        first_runs = _find_first_occurrences(
            _chunk_documents(documents, length), length, crowded_above
        )
    dedup_udf = text_udf(
        partial(
            _remove_duplicate_ranges, length=length, whole_characters=whole_characters
        ),
        "removed array<struct<start: long, stop: long>>, kept binary",
    )
    data = coalesce(col("row.text").cast("binary"), lit(b""))
    runs = when(col("doc_id").isNotNull(), coalesce("runs", array()))
    return (
        rows.join(first_runs, _DOCUMENT_KEYS, "left")
        .select("row", dedup_udf(data, runs).alias("cut"))
        .select("row.*", "cut.*")
    )


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Apply `remove_repeated_substrings` to ``text`` at character boundaries and recompute ``n_chars``.

    Returns the same columns. Rows whose text is entirely removed are dropped. Rows with nothing
    removed, including those with null text, are unchanged.
    """
    # Avoid shuffling the text twice: the struct only records whether it was null.
    row = struct("*").withField("text", when(col("text").isNotNull(), ""))
    deduplicated = remove_repeated_substrings(
        documents.select(row.alias("fields"), "doc_id", "text"),
        length,
        whole_characters=True,
    )
    remaining_text = col("kept").cast("string")
    is_unchanged = F.size("removed") == 0
    row = col("fields").withField("text", concat("fields.text", remaining_text))
    if "n_chars" in documents.columns:
        char_count = F.length(remaining_text).cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("fields.n_chars")).otherwise(char_count)
        )
    # Avoid a filter here: predicate pushdown would evaluate the deduplication UDF twice.
    return deduplicated.select(
        inline(when(is_unchanged | (F.length("kept") > 0), array(row)))
    )


def _chunk_documents(documents: DataFrame, length: int) -> DataFrame:
    """Split documents into overlapping chunks of bounded size so that each window is in exactly one chunk."""
    eligible_docs = documents.filter(
        col("doc_id").isNotNull() & (octet_length(text()) >= length)
    ).select(
        col("doc_id").cast("long"),
        xxhash64(text()).alias("variant"),
        text().cast("binary").alias("data"),
    )
    offsets = sequence(lit(0), F.length("data") - length, lit(_CHUNK_BYTES))
    chunk = col("data").substr(col("offset") + 1, lit(_CHUNK_BYTES + length - 1))
    return eligible_docs.withColumn("offset", explode(offsets)).select(
        *_DOCUMENT_KEYS, col("offset").cast("long"), chunk.alias("data")
    )


def _find_first_occurrences(
    chunks: DataFrame, length: int, crowded_above: int
) -> DataFrame:
    """Return each document's ``runs`` of windows that do not occur earlier in the corpus."""
    run_dfs, temp_dfs = [], []
    for anchor_bytes in sorted({-(-2 * length // 5), -(-4 * length // 5), length}):
        splitter = _SegmentSplitter(length, anchor_bytes)
        unique_runs = materialize(_find_unique_runs(chunks, splitter))
        segments = materialize(
            _deduplicate_shared_segments(
                chunks.join(unique_runs, _POSITION_KEYS, "left"), splitter
            )
        )
        segment_counts = segments.groupBy("anchor").count()
        is_skewed = (col("count") > crowded_above) & lit(anchor_bytes < length)
        hot_anchors, metrics = materialize_with_metrics(
            segment_counts.filter(is_skewed).select("anchor")
        )
        non_skewed = (
            broadcast_join_if_small(segments, hot_anchors, ["anchor"], "anti")
            if metrics["rows"]
            else segments
        )
        run_dfs += [
            unique_runs.drop("offset"),
            materialize(_find_first_runs_by_shard(non_skewed, length)),
        ]
        temp_dfs += [segments, hot_anchors]
        if not metrics["rows"]:
            break
        chunks = broadcast_join_if_small(
            segments, hot_anchors, ["anchor"], "semi"
        ).drop("anchor")
    delete_materialized(*temp_dfs)
    runs = reduce(DataFrame.unionByName, run_dfs)
    return runs.groupBy(*_DOCUMENT_KEYS).agg(
        flatten(collect_list("runs")).alias("runs")
    )


def _find_unique_runs(chunks: DataFrame, splitter: _SegmentSplitter) -> DataFrame:
    """Return each chunk's ``runs`` of windows whose anchor occurs only once."""
    anchors = map_batches(
        chunks,
        splitter.anchors,
        f"{_POSITION_SCHEMA}, anchor long, run long, times int",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("times").alias("times"),
        *(F.max(name).alias(name) for name in [*_POSITION_KEYS, "run"]),
    )
    # Each task holds few runs per chunk, so map-side aggregation before this shuffle would not help.
    unique_runs = anchor_counts.filter(col("times") == 1).repartition(*_POSITION_KEYS)
    return unique_runs.groupBy(*_POSITION_KEYS).agg(collect_list("run").alias("runs"))


def _deduplicate_shared_segments(
    chunks: DataFrame, splitter: _SegmentSplitter
) -> DataFrame:
    """Return the earliest copy of each segment that is not among its chunk's unique ``runs``."""
    schema = f"{_POSITION_SCHEMA}, anchor long, times int, data binary"
    grouped = map_batches(chunks, splitter.shared_segments, schema).groupBy(
        "anchor", "data"
    )
    earliest = grouped.agg(
        F.min(struct(*_POSITION_KEYS)).alias("place"), F.min("times").alias("times")
    )
    return earliest.select("anchor", "data", "times", "place.*")


def _find_first_runs_by_shard(segments: DataFrame, length: int) -> DataFrame:
    def find_first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for shard in _iter_shards(batches):
            # After deduplication, a segment may hold the only occurrence of its anchor.
            is_start = run_start_mask(shard["anchor"].to_numpy())
            is_unique = (
                is_start
                & np.append(is_start[1:], True)
                & (shard["times"].to_numpy() == 1)
            )
            doc_id, variant, offset = (
                shard[name].to_numpy()[is_unique] for name in _POSITION_KEYS
            )
            n_windows = byte_lengths(shard["data"])[is_unique] - length + 1
            yield {
                "doc_id": doc_id,
                "variant": variant,
                "run": offset << _RUN_BITS | n_windows,
            }
            if not is_unique.all():
                yield _find_first_runs_in_shard(shard.filter(~is_unique), length)

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    runs = map_batches(
        by_anchor, find_first_runs, "doc_id long, variant long, run long"
    )
    return runs.select(*_DOCUMENT_KEYS, array("run").alias("runs"))


class _Segments(NamedTuple):
    """Runs of windows sharing an anchor, with their chunk index, offset in the chunk and anchor occurrence count."""

    piece: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    times: np.ndarray


class _SegmentSplitter(NamedTuple):
    """Splits chunks into segments by each window's minimum hash over substrings of ``anchor_bytes`` bytes."""

    length: int
    anchor_bytes: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_bytes(batches, "data", _CHUNK_BYTES):
            segments = self._split(batch["data"])
            positions = {
                name: batch[name].to_numpy()[segments.piece] for name in _POSITION_KEYS
            }
            run = (positions["offset"] + segments.start) << _RUN_BITS | segments.windows
            yield {
                **positions,
                "anchor": segments.anchor,
                "run": run,
                "times": segments.times,
            }

    def shared_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_bytes(batches, "data", _CHUNK_BYTES):
            data, boundaries = to_byte_buffers(batch["data"])
            offset_shifts = boundaries[:-1] - batch["offset"].to_numpy()
            unique_counts = batch["runs"].value_lengths().fill_null(0).to_numpy()
            is_unique = np.zeros(len(data), bool)
            is_unique[
                (batch["runs"].flatten().to_numpy() >> _RUN_BITS)
                + offset_shifts.repeat(unique_counts)
            ] = True

            segments = self._split(batch["data"])
            is_shared = ~is_unique[boundaries[segments.piece] + segments.start]
            chunk_idx, start, n_windows, anchor, occurrences = (
                column[is_shared] for column in segments
            )
            positions = {
                name: batch[name].to_numpy()[chunk_idx] for name in _POSITION_KEYS
            }
            sizes = n_windows + self.length - 1
            content = to_binary_array(
                data[concat_ranges(boundaries[chunk_idx] + start, sizes)],
                lengths_to_offsets(sizes),
            )
            positions["offset"] += start
            yield {**positions, "anchor": anchor, "times": occurrences, "data": content}

    def _split(self, chunks: pa.Array) -> _Segments:
        data, boundaries = to_byte_buffers(chunks)
        hashes = _substring_hashes(data, self.anchor_bytes)
        hashes_per_window = self.length - self.anchor_bytes + 1
        anchors = hashes
        for step in _doubling_steps(1, hashes_per_window):
            anchors = np.minimum(anchors[:-step], anchors[step:])

        ends = boundaries[1:] - self.length + 1
        is_start = run_start_mask(anchors)
        is_start[boundaries[:-1]] = is_start[ends[:-1]] = True
        starts = np.flatnonzero(is_start)
        n_parts = -(-np.diff(starts, append=len(anchors)) // _MAX_RUN_LENGTH)
        starts = starts.repeat(n_parts) + _MAX_RUN_LENGTH * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        n_windows = np.diff(starts, append=len(anchors))
        chunk_idx = boundaries.searchsorted(starts, "right") - 1
        in_bounds = starts < ends[chunk_idx]
        chunk_idx = chunk_idx[in_bounds]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]

        # Two windows in a segment can be identical only if the anchor substring occurs twice in that segment.
        anchor_pos = np.flatnonzero(
            hashes == _max_covering_anchor(anchors, hashes_per_window)
        )
        sorted_pos = anchor_pos[np.argsort(hashes[anchor_pos], kind="stable")]
        is_repeat = ~run_start_mask(hashes[sorted_pos]) & (
            np.diff(sorted_pos, prepend=0) < _MAX_RUN_LENGTH + hashes_per_window
        )
        occurrences = 1 + np.isin(anchors[starts], hashes[sorted_pos[is_repeat]])
        return _Segments(
            chunk_idx,
            starts - boundaries[chunk_idx],
            n_windows,
            anchors[starts].view(np.int64),
            occurrences,
        )


def _max_covering_anchor(anchors: np.ndarray, hashes_per_window: int) -> np.ndarray:
    """Return the maximum anchor of the windows covering each substring, which is its own hash if it is an anchor."""
    max_anchors = np.pad(anchors, hashes_per_window - 1)
    for step in _doubling_steps(1, hashes_per_window):
        max_anchors = np.maximum(max_anchors[:-step], max_anchors[step:])
    return max_anchors


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes, in order of start position."""
    lane_bytes = min(size, 8)
    hashes = mix(
        sliding_uint64_view(data)[: len(data) - lane_bytes + 1] << (64 - 8 * lane_bytes)
    )
    for step in _doubling_steps(lane_bytes, size):
        hashes = hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
    return hashes


def _doubling_steps(width: int, size: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``width`` to ``size`` positions by repeated doubling."""
    while width < size:
        step = min(width, size - width)
        width += step
        yield step


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group segments already sorted by anchor into shards of bounded size, keeping each anchor in one shard."""
    buffered = []
    for batch in rebatch_by_bytes(batches, "data", _SHARD_BYTES):
        anchors = batch["anchor"].to_numpy()
        split_idx = (
            anchors.searchsorted(buffered[-1]["anchor"][-1].as_py(), "right")
            if buffered
            else len(batch)
        )
        buffered.append(batch[:split_idx])
        if split_idx < len(batch):
            yield pa.concat_batches(buffered)
            buffered = [batch[split_idx:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_first_runs_in_shard(shard: pa.RecordBatch, length: int) -> ColumnBatch:
    """Return the runs of windows that are first occurrences within the shard, by corpus position."""
    # Segments share no windows, so after this sort the shard's windows are in corpus order.
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEYS])
    data, boundaries = to_byte_buffers(shard["data"])
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, suffixes)[suffixes] < length)
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(boundaries[:-1], np.diff(boundaries) - length + 1)] = True
    is_first = np.zeros(len(data) + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(is_window[suffixes], suffixes, len(data)), group_starts
        )
    ] = True

    edges = run_start_mask(is_first)
    edges[boundaries] = True
    edges = np.flatnonzero(edges)
    is_first_run = is_first[edges[:-1]]
    starts = edges[:-1][is_first_run]
    n_windows = np.diff(edges)[is_first_run]
    segment_idx = boundaries.searchsorted(starts, "right") - 1
    doc_id, variant, offset = (
        shard[name].to_numpy()[segment_idx] for name in _POSITION_KEYS
    )
    run = (offset + starts - boundaries[segment_idx]) << _RUN_BITS | n_windows
    return {"doc_id": doc_id, "variant": variant, "run": run}


def _remove_duplicate_ranges(
    texts: pa.Array, runs: pa.Array, length: int, whole_characters: bool
) -> list[dict]:
    results = []
    for data, first_runs in zip(texts.to_pylist(), runs):
        removed = (
            _removed_ranges(len(data), first_runs.values.to_numpy(), length)
            if first_runs.is_valid
            else []
        )
        spans = (
            _merge_spans(_expand_to_char_boundaries(data, *span) for span in removed)
            if whole_characters
            else _merge_spans(removed)
        )
        edges = [0, *(edge for span in spans for edge in span), len(data)]
        remaining_bytes = b"".join(
            data[start:stop] for start, stop in zip(edges[::2], edges[1::2])
        )
        results.append({"removed": spans, "kept": remaining_bytes})
    return results


def _removed_ranges(
    size: int, first_runs: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    """Return the sorted byte ranges covered by the duplicate windows between first-occurrence runs."""
    first_runs = np.sort(first_runs)
    starts = first_runs >> _RUN_BITS
    gap_starts = np.concatenate([[0], starts + (first_runs & _MAX_RUN_LENGTH)])
    gap_stops = np.concatenate([starts, [size - length + 1]])
    is_nonempty = gap_starts < gap_stops
    return zip(
        gap_starts[is_nonempty].tolist(), (gap_stops[is_nonempty] + length - 1).tolist()
    )


def _expand_to_char_boundaries(data: bytes, start: int, stop: int) -> tuple[int, int]:
    while start > 0 and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def _merge_spans(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in spans:
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, stop)
        )
    return merged
