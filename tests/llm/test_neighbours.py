from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shoptide.llm.neighbours import MultiIndex, Quantiser, nearest_neighbours
from tests.compare import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors: dict[int, np.ndarray], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k_indices = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_k_indices, 1)
        ]
    return neighbours


def recall(retrieved: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], *row[2:]) for row in retrieved}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) / len(ground_truth)


def test_traverse_yields_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    quantiser = Quantiser(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)

    cells = list(quantiser.traverse(query))

    distances = [
        -(np.append(quantiser.first[a], quantiser.second[b]) @ query) for a, b in cells
    ]
    assert len(set(cells)) == len(cells) == 35
    assert distances == sorted(distances)


def test_probing_all_cells_is_exact_with_ties_skew_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 7)) * rng.uniform(0.1, 3, (300, 1))
    matrix[::3] = matrix[0]
    vectors = dict(zip(rng.permutation(300).tolist(), matrix))
    rows = [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    invalid_vectors = [
        None,
        [],
        [0.0] * 7,
        [1.0] * 8,
        *(
            [9.0] * 6 + [invalid_value]
            for invalid_value in (None, np.nan, np.inf, -np.inf)
        ),
    ]
    rows += [
        *((1000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [9.0] * 7),
        rows[5],
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("id", "vector", "score")}
    )

    result = MultiIndex.build(embeddings_df, centroids=4, tile_size=16).search(
        embeddings_df.filter("vec_id % 10 = 0"), 20, block_size=7
    )

    assert collect_sorted_rows(result) == exact_neighbours(
        vectors, range(0, 300, 10), 20
    )


def test_clustered_vectors_reach_target_recall_at_low_probe_depth(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))[rng.integers(0, 40, 6000)]
    vectors = dict(enumerate(centres + rng.normal(0, 0.3, (6000, 16))))
    embeddings_df = spark.createDataFrame(
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()], SCHEMA
    )
    index = MultiIndex.build(embeddings_df, centroids=32, sample_rows=2000)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")

    depth = index.depth_for_recall(queries_df, 20, 0.96, sample_queries=100)

    assert index.sizes.sum() == 6000 and depth < 600
    assert (
        recall(
            collect_sorted_rows(index.search(queries_df, 20, depth)),
            exact_neighbours(vectors, range(0, 6000, 10), 20),
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [2.0])], [(0, [2.0]), (1, [-1.0]), (2, [3.0])]]
)
def test_fewer_rows_than_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, SCHEMA)

    assert collect_sorted_rows(
        nearest_neighbours(embeddings_df, embeddings_df)
    ) == exact_neighbours(dict(rows), dict(rows), 20)
