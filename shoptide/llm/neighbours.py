"""Approximate maximum inner product search using an inverted multi-index.

Each half of a vector is quantised by its own codebook, and the pair of codes is the vector's *cell*
(Babenko and Lempitsky, "The inverted multi-index", 2012). The query-to-centroid distance is the
negative inner product, which is additive across the halves. A heap yields cells in ascending order of
total distance until there are enough candidates, which are then reranked using the original vectors.

Entries are partitioned by first code into *tiles* of bounded size, so skewed cells are spread across
tasks. Queries are grouped into blocks and joined only to tiles whose first code they probe.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from shoptide.llm.arrays import run_start_mask, lengths_to_offsets
from shoptide.llm.batches import ColumnBatch, map_batches
from shoptide.sources.scratch import materialize, materialize_with_metrics

_ROWS_PER_BATCH = 256
_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook of centroids for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.first.shape[1]], axis=-1)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest-centroid codes for both halves of each vector."""
        first, second = self.halves(vectors)
        return _nearest_centroids(first, self.first), _nearest_centroids(
            second, self.second
        )

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield all cells in ascending order of total distance from the query."""
        first, second = self.halves(query)
        row_distances, row_codes = _sort_with_indices(-(self.first @ first))
        column_distances, column_codes = _sort_with_indices(-(self.second @ second))
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield row_codes[row], column_codes[column]
            if column == 0 and row + 1 < len(row_distances):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(column_distances):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with materialized ``tiles`` of all valid vectors and per-cell entry counts."""

    quantiser: Quantiser
    sizes: np.ndarray
    tiles: DataFrame
    tile_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        centroids: int = 64,
        sample_rows: int = 32_768,
        tile_size: int = 2048,
    ) -> MultiIndex:
        """Index all valid ``vec_id, embedding`` rows, training the codebooks on at most ``sample_rows``.

        A row is invalid if its ID is null, or its vector is null, all zeros, contains null or non-finite
        values, or differs from the most common length. Duplicate IDs keep the lexicographically smallest vector.
        """
        valid_df = _deduplicate_valid_vectors(vectors)
        lengths = (
            valid_df.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
        )
        dimension = (lengths.first() or [1])[0]
        valid_df = materialize(valid_df.filter(F.size("vector") == dimension))
        sample = valid_df.orderBy(xxhash64("id"), "id").limit(sample_rows).toArrow()
        halves = np.split(
            _to_matrix(sample["vector"].combine_chunks(), dimension),
            [dimension // 2],
            axis=1,
        )
        quantiser = Quantiser(*(_train_codebook(half, centroids) for half in halves))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                first, second = quantiser.cells(_to_matrix(batch["vector"], dimension))
                yield {
                    "id": batch["id"],
                    "vector": batch["vector"],
                    "first": first,
                    "second": second,
                }

        entries = materialize(
            map_batches(
                valid_df,
                assign_cells,
                "id long, vector array<double>, first int, second int",
            )
        )
        counts = entries.groupBy("first", "second").count().toArrow()
        sizes = np.zeros((len(quantiser.first), len(quantiser.second)), np.int64)
        sizes[counts["first"].to_numpy(), counts["second"].to_numpy()] = counts[
            "count"
        ].to_numpy()
        salt = pmod(
            xxhash64("id"), lit(_parts(sizes.sum(axis=1), tile_size))[col("first")]
        )
        tiles = entries.groupBy("first", salt.alias("part")).agg(
            sort_array(collect_list(struct("second", "id", "vector"))).alias("entries")
        )
        return cls(quantiser, sizes, materialize(tiles), tile_size)

    def search(
        self,
        queries: DataFrame,
        k: int,
        depth: int | None = None,
        block_size: int = 512,
    ) -> DataFrame:
        """Return the top ``k`` matches for each valid query as ``query_id, rank, vec_id, score``.

        Each query probes cells until it has ``depth`` candidates. If ``depth`` is None, all cells are
        probed and the result is exact. An entry with the same ID as the query is excluded. Scores are
        double-precision inner products, and ties go to the smaller ``vec_id``.
        """
        neighbours = self._search(self._usable_queries(queries), k, depth, block_size)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def depth_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> int:
        """Return the minimum search depth that reaches the target ``recall`` on a sample of the queries."""
        sample = materialize(
            self._usable_queries(queries)
            .orderBy(xxhash64("id"), "id")
            .limit(sample_queries)
        )
        ground_truth = (
            self._search(sample, k, None, sample_queries)
            .select("query_id", "first", "second")
            .toArrow()
        )
        query_ids, first, second = (
            column.to_numpy() for column in ground_truth.columns
        )
        depths = [np.ones(1, np.int64)]
        for query in sample.collect():
            cells = tuple(
                np.array(list(self.quantiser.traverse(np.array(query.vector)))).T
            )
            cell_offsets = np.empty_like(self.sizes)
            cell_offsets[cells] = lengths_to_offsets(self.sizes[cells])[:-1]
            depths.append(
                cell_offsets[
                    first[query_ids == query.id], second[query_ids == query.id]
                ]
                + 1
            )
        return int(np.quantile(np.concatenate(depths), recall, method="higher"))

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_valid_vectors(queries).filter(
            F.size("vector") == self.quantiser.dimension
        )

    def _search(
        self, queries: DataFrame, k: int, depth: int | None, block_size: int
    ) -> DataFrame:
        min_candidates = self.sizes.sum() if depth is None else max(depth, k + 1)
        probe = partial(
            _probe_cells,
            quantiser=self.quantiser,
            sizes=self.sizes,
            depth=min_candidates,
        )
        repartitioned = queries.repartition(
            queries.sparkSession.sparkContext.defaultParallelism, "id"
        )
        schema = "id long, vector array<double>, probes array<struct<first: int, seconds: binary>>"
        probes, metrics = materialize_with_metrics(
            map_batches(repartitioned, probe, schema)
        )
        block_id = pmod(xxhash64("id"), lit(max(-(-metrics["rows"] // block_size), 1)))
        blocks = (
            probes.select("id", "vector", inline("probes"))
            .groupBy("first", block_id.alias("block"))
            .agg(collect_list(struct("id", "vector", "seconds")).alias("queries"))
        )
        tile_count = lit(_parts(self.sizes.sum(axis=1), self.tile_size))[col("first")]
        pairs = blocks.withColumn(
            "part", explode(sequence(lit(0), tile_count - 1))
        ).join(self.tiles, ["first", "part"])
        rerank = partial(_rerank, dimension=self.quantiser.dimension, k=k)
        scored = map_batches(
            pairs,
            rerank,
            "query_id long, vec_id long, score double, first int, second int",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return scored.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Index ``vectors`` and find each query's neighbours, tuning the search depth to the target ``recall``.

    Both inputs require ``vec_id`` and ``embedding`` columns; others are ignored. See `MultiIndex.build` for
    which rows are dropped, and `MultiIndex.search` for the output schema. Empty inputs return no rows.
    """
    index = MultiIndex.build(vectors)
    return index.search(
        queries, k, index.depth_for_recall(queries, k, recall) if recall < 1 else None
    )


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def _parts(sizes: np.ndarray, max_size: int) -> np.ndarray:
    return np.maximum(-(-sizes // max_size), 1)


def _sort_with_indices(values: np.ndarray) -> tuple[list[float], list[int]]:
    order = values.argsort(kind="stable")
    return values[order].tolist(), order.tolist()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _train_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Fit up to ``size`` centroids with Lloyd's algorithm, seeded by a shuffled sample's first distinct points."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:size]]
    for _ in range(_LLOYD_ITERATIONS):
        codes = _nearest_centroids(points, centroids)
        centroids = np.array(
            [points[codes == code].mean(axis=0) for code in np.unique(codes)]
        )
    return centroids


def _probe_cells(
    batches: Iterator[pa.RecordBatch],
    quantiser: Quantiser,
    sizes: np.ndarray,
    depth: int,
) -> Iterator[ColumnBatch]:
    """Yield the cells each query probes, encoded as one bitmap of second codes per first code."""
    cell_sizes = sizes.tolist()
    for input_batch in batches:
        for start in range(0, len(input_batch), _ROWS_PER_BATCH):
            batch = input_batch.slice(start, _ROWS_PER_BATCH)
            probes = []
            for query in _to_matrix(batch["vector"], quantiser.dimension):
                probe_mask, remaining = np.zeros(sizes.shape, bool), int(depth)
                for first, second in quantiser.traverse(query):
                    if size := cell_sizes[first][second]:
                        probe_mask[first, second] = True
                        if (remaining := remaining - size) <= 0:
                            break
                bitmaps = np.packbits(probe_mask, axis=1)
                probes.append(
                    [
                        (first, bitmaps[first].tobytes())
                        for first in np.flatnonzero(probe_mask.any(axis=1))
                    ]
                )
            yield {"id": batch["id"], "vector": batch["vector"], "probes": probes}


def _rerank(
    batches: Iterator[pa.RecordBatch], dimension: int, k: int
) -> Iterator[ColumnBatch]:
    """Yield each query's top ``k`` entries from its probed cells, per (query block, tile) pair."""
    for batch in batches:
        for first_code, block, tile in zip(
            batch["first"].to_pylist(), batch["queries"], batch["entries"]
        ):
            query_ids, queries, bitmaps = block.values.flatten()
            second_codes, entry_ids, entries = tile.values.flatten()
            query_ids = query_ids.to_numpy()
            second_codes = second_codes.to_numpy()
            entry_ids = entry_ids.to_numpy()
            queries = _to_matrix(queries, dimension)
            entries = _to_matrix(entries, dimension)
            bits = np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint8)
            probe_mask = np.unpackbits(bits.reshape(len(queries), -1), axis=1).view(
                bool
            )

            approx_scores = np.full((len(queries), len(entries)), -np.inf)
            cell_offsets = np.append(
                np.flatnonzero(run_start_mask(second_codes)), len(second_codes)
            )
            for start, stop in zip(cell_offsets, cell_offsets[1:]):
                query_mask = probe_mask[:, second_codes[start]]
                approx_scores[query_mask, start:stop] = (
                    queries[query_mask] @ entries[start:stop].T
                )
            approx_scores[query_ids[:, None] == entry_ids] = -np.inf

            row, column, score = _exact_top_k(
                approx_scores, queries, entries, entry_ids, k
            )
            cell = {
                "first": np.full(len(row), first_code),
                "second": second_codes[column],
            }
            yield {
                "query_id": query_ids[row],
                "vec_id": entry_ids[column],
                "score": score,
                **cell,
            }


def _exact_top_k(
    approx_scores: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    entry_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and scores of the top ``k`` entries in each row.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. All candidates
    above or within tolerance of the k-th best score are therefore rescored one component at a time.
    """
    kth = max(len(entries) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(entries).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    row, column = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    score = np.zeros(len(row))
    for query_component, entry_component in zip(queries.T.copy(), entries.T.copy()):
        score += query_component[row] * entry_component[column]
    order = np.lexsort((entry_ids[column], -score, row))
    top_k = order[np.arange(len(row)) - row.searchsorted(row) < k]
    return row[top_k], column[top_k], score[top_k]
