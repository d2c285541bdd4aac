"""Near-duplicate grouping by exact Hamming distance search over tiled SimHash fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and the
same holds for each bit segment. Fingerprints with the same popcount in every segment form a *cell*,
which is split into *tiles* of bounded size. Tile pairs whose total popcount difference exceeds the
radius are pruned; the rest are compared exhaustively using XOR and popcount.
The number of segments grows with the number of fingerprints, which keeps each cell at about one tile
and makes the cost grow far more slowly than an all-pairs comparison.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from shoptide.llm.batches import ColumnBatch, map_batches, text, text_udf
from shoptide.operators.graphs import connected_components
from shoptide.operators.skew import broadcast_join_if_small, skew_join
from shoptide.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
# Matches about 1 MiB of text, extended to the end of a word.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)
_MAX_SEGMENTS = 16
_COMPARISON_BATCH_ROWS = 64


def fingerprint(texts: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each text: a bit is set if over half the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted.
    A text shorter than ``shingle_words`` words is a single shingle; null or blank text hashes to zero.
    """

    def fingerprint_batch(batch: pa.Array) -> list[int]:
        return [_fingerprint(data, shingle_words) for data in batch.to_pylist()]

    return text_udf(fingerprint_batch, "long")(coalesce(texts.cast("binary"), lit(b"")))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row.

    Fingerprints within Hamming distance ``radius`` share an edge, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. Null and blank texts are duplicates of each other. Duplicate
    rows are preserved. Rows with a null ID are grouped but never supply the ``component_id``.
    ``tile_size`` does not affect the result.
    """
    return _assign_components(documents, shingle_words, radius, tile_size).drop(
        "variant"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Keep the row with the minimum ID in each `near_duplicate_groups` group, preserving all columns.

    If several rows share that ID, one is kept per distinct text. Rows with a null ID are dropped.
    """
    keys = ["doc_id", "variant"]
    valid_docs = documents.filter(col("doc_id").isNotNull())
    groups = _assign_components(valid_docs, shingle_words, radius, tile_size)
    key_stats = groups.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
    )
    flagged_keys = materialize(key_stats.filter(~col("stays") | (col("rows") > 1)))
    rows = valid_docs.select(
        struct("*").alias("row"), "doc_id", xxhash64(text()).alias("variant")
    )
    deduped = broadcast_join_if_small(rows, flagged_keys.select(*keys), keys, "anti")
    duplicate_keys = flagged_keys.filter("stays").select(*keys)
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            broadcast_join_if_small(rows, duplicate_keys, keys, "semi").dropDuplicates(
                keys
            )
        )
    return deduped.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return edges ``a, b`` that yield the exact near-duplicate components of ``count`` distinct fingerprints."""
    widths = _segment_widths(count, tile_size)
    bucketed = fingerprints.select(
        "fingerprint", _cell_id(col("fingerprint"), widths).alias("cell")
    )
    cells = materialize(
        bucketed.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias("parts"))
    )
    with_parts = broadcast_join_if_small(
        bucketed, cells.filter(col("parts") > 1), ["cell"], "left"
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1)))
    tiles = materialize(
        with_parts.groupBy("cell", salt.alias("part")).agg(
            collect_list("fingerprint").alias("tile")
        )
    )

    # Build candidate pairs from tile keys only, so fingerprints are replicated only for matching tiles.
    offset = explode(lit(np.array(_neighbour_cell_offsets(widths, radius))))
    tile_keys = tiles.select(
        col("cell").alias("own_cell"),
        col("part").alias("own_part"),
        offset.alias("step"),
    )
    candidates = (
        tile_keys.withColumn("cell", col("own_cell") + col("step"))
        .join(cells, "cell")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .filter((col("step") > 0) | (col("part") >= col("own_part")))
    )
    pairs = candidates.join(
        tiles.toDF("own_cell", "own_part", "own_tile"), ["own_cell", "own_part"]
    )
    pairs = pairs.join(tiles, ["cell", "part"]).select("own_tile", "tile")
    return map_batches(pairs, partial(_compare_tiles, radius=radius), "a long, b long")


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    hash_cols = [
        xxhash64(text()).alias("variant"),
        fingerprint(text(), shingle_words).alias("fingerprint"),
    ]
    hashed_docs = materialize(documents.select("doc_id", *hash_cols))
    fingerprints, metrics = materialize_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, metrics["rows"], radius, tile_size)
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.filter(col("component").isNotNull() | (col("copies") > 1)).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_ids = members.groupBy("component").agg(F.min("first").alias("leader"))
    id_lookup = skew_join(members, canonical_ids, ["component"]).select(
        "fingerprint", "leader"
    )
    return broadcast_join_if_small(
        hashed_docs, id_lookup, ["fingerprint"], "left"
    ).select(
        "doc_id",
        "variant",
        "fingerprint",
        coalesce("leader", "doc_id").alias("component_id"),
    )


def _fingerprint(data: bytes, shingle_words: int) -> int:
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(data):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        shingle_count += len(digests) // 8
    if words and not shingle_count:
        return int.from_bytes(xxh64_digest(b" ".join(words), _SEED), signed=True)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count), signed=True)


def _segment_widths(count: int, tile_size: int) -> list[int]:
    """Return bit widths for the fewest segments that keep a random fingerprint's cell at about one tile."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [
            b - a
            for a, b in pairwise(
                64 * i // num_segments for i in range(num_segments + 1)
            )
        ]
        if (
            count
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
            <= tile_size
        ):
            break
    return widths


def _place_values(widths: list[int]) -> list[int]:
    return [math.prod(width + 1 for width in widths[:i]) for i in range(len(widths))]


def _cell_id(bits: Column, widths: list[int]) -> Column:
    """Encode the per-segment popcounts as a mixed-radix integer."""
    cell, bit_offset = lit(0), 0
    for width, place_value in zip(widths, _place_values(widths)):
        segment = shiftrightunsigned(shiftleft(bits, bit_offset), 64 - width)
        cell = cell + bit_count(segment).cast("long") * place_value
        bit_offset = bit_offset + width
    return cell


def _neighbour_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the non-negative cell ID offsets reachable by flipping up to ``radius`` bits."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * value
            for offset in offsets
            for value in _place_values(widths)
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for left, right in zip(batch["own_tile"], batch["tile"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            matches = []
            for start in range(0, len(left), _COMPARISON_BATCH_ROWS):
                block = left[start : start + _COMPARISON_BATCH_ROWS]
                distances = np.bitwise_count((block[:, None] ^ right).view(np.uint64))
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                matches.append([block[rows], right[columns]])
            a, b = np.concatenate(matches, axis=1)
            if (is_distinct := a != b).any():
                yield _to_star_edges(a[is_distinct], b[is_distinct])


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> ColumnBatch:
    """Reduce edges ``a, b`` to one star per connected component, with one edge per non-root node."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    return {"a": nodes[parent[is_leaf]], "b": nodes[is_leaf]}
