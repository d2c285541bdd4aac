from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import make_documents_df, make_prose

BENCHMARK_ITEMS = [
    (1, make_prose(1, 15)),
    (2, make_prose(2, 80)),
    (3, "Ünï two three four five"),
    (4, "too short"),
    (5, None),
    (6, ""),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]], "item_id long, text string"
    )


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (3, 4), (9, 5), (17, 6), (20, 64)]
)
def test_hamming_index_matches_brute_force_radius_search(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)

    actual = HammingIndex(fingerprints, radius, blocks).near(queries)

    assert np.array_equal(
        actual, np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    )


def test_benchmark_index_at_max_radius_matches_brute_force_sliding_window():
    def count_bigrams(words):
        return Counter(zip(words, words[1:]))

    rng = np.random.default_rng(0)
    item_words = list(rng.choice(list("abc"), 14))
    texts = [
        list(rng.choice(list("abcd"), size, p=[0.32, 0.32, 0.32, 0.04]))
        for size in range(2, 500, 2)
    ]
    config = MatchConfig(shingle_words=2, min_similarity=0.7, radius=64, blocks=16)
    index = BenchmarkIndex(
        pa.table({"item_id": [7], "text": [" ".join(item_words)]}), config
    )

    matches_per_text = index.matches(pa.array(map(" ".join, texts)))

    for words, matches in zip(texts, matches_per_text):
        windows = [
            count_bigrams(words[start : start + 14])
            for start in range(max(len(words) - 13, 1))
        ]
        scores = [
            (window & count_bigrams(item_words)).total()
            / (window | count_bigrams(item_words)).total()
            for window in windows
        ]
        best_match = (7, scores.index(max(scores)), min(len(words), 14), max(scores))
        assert matches == [best_match] * (max(scores) >= 0.7)
    assert 10 < sum(map(len, matches_per_text)) < len(texts)


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_finds_injected_benchmark_items_without_false_positives(
    spark, benchmark, index_bytes
):
    short_item = BENCHMARK_ITEMS[0][1]
    long_item_words = BENCHMARK_ITEMS[1][1].split()
    rows = [
        (1, f"{make_prose(10, 200_000)} {short_item} {make_prose(11, 30)}"),
        (2, f"“{short_item.title().replace('Ss', 'ß').replace(' ', ' —\n')}”"),
        (
            3,
            " ".join(
                [
                    make_prose(12, 9),
                    *long_item_words[:40],
                    "edited",
                    *long_item_words[41:],
                    short_item,
                ]
            ),
        ),
        (4, "ÜNÏ, two; THREE four five!"),
        (5, " ".join([make_prose(13, 50), *long_item_words[:30], make_prose(14, 50)])),
        (6, "this is too short to tell anything"),
        (7, None),
        (None, " ".join(long_item_words[:-3])),
    ]

    result = find_contamination(
        make_documents_df(spark, rows), benchmark, index_bytes=index_bytes
    )

    matches_by_doc = {
        row.doc_id: [(match.item_id, match.first_word) for match in row.matches]
        for row in result.collect()
    }
    assert [matches_by_doc.pop(doc_id) for doc_id in (5, 6, 7)] == [[], [], []]
    assert matches_by_doc == {
        1: [(1, 200_000)],
        2: [(1, 0)],
        3: [(1, 89), (2, 9)],
        4: [(3, 0)],
        None: [(2, 0)],
    }


@pytest.mark.parametrize("index_bytes", [900, 350])
def test_sharding_the_index_does_not_change_matches(spark, index_bytes):
    near_duplicate_words = make_prose(20, 54).split()
    unique_words = make_prose(21, 70).split()
    shared_prefix = make_prose(22, 5)
    texts = [
        " ".join(near_duplicate_words),
        " ".join([*near_duplicate_words, "more"]),
        " ".join(unique_words),
    ]
    texts += [f"{shared_prefix} {make_prose(n, 8)}" for n in range(30, 35)]
    items_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    )
    rows = [
        (
            1,
            " ".join(
                [*near_duplicate_words[:27], "edited", *near_duplicate_words[28:]]
            ),
        ),
        (2, " ".join([*near_duplicate_words[:-1], "edited"])),
        # The window's last shingle is missing from the matching item but appears in several other items.
        (3, " ".join([*unique_words[:-5], shared_prefix])),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)

    unsharded_df = find_contamination(docs_df, items_df)
    sharded_df = find_contamination(docs_df, items_df, index_bytes=index_bytes)

    matches_by_doc = {row.doc_id: row.matches for row in unsharded_df.collect()}
    assert [
        [match.item_id for match in matches_by_doc[doc_id]] for doc_id, _ in rows
    ] == [[], [0, 1], [2], []]
    assert {row.doc_id: row.matches for row in sharded_df.collect()} == matches_by_doc
    assert sharded_df.columns == unsharded_df.columns


def test_drop_contaminated_preserves_columns_and_avoids_shuffle(spark, benchmark):
    docs_df = make_documents_df(
        spark, [(1, BENCHMARK_ITEMS[0][1]), (2, "clean"), (2, "clean"), (3, None)]
    )
    docs_df = docs_df.withColumnRenamed("key", "matches")

    clean_df = drop_contaminated(docs_df, benchmark)

    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text", "matches") == [
        (2, "clean", "extra")
    ] * 2 + [(3, None, "extra")]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_tables(spark, benchmark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[0][1])]), benchmark.limit(0)
        ).count()
        == 1
    )
    assert find_contamination(make_documents_df(spark, []), benchmark).isEmpty()
