from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from shoptide.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    near_duplicate_groups,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import make_documents_df, make_prose


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_min_reachable_nodes(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints: dict, radius: int) -> list[tuple]:
    entries = fingerprints.items()
    return [
        (a, b)
        for a, x in entries
        for b, y in entries
        if a < b and ((x ^ y) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference_simhash(spark):
    long_text = " ".join(word * 60_000 for word in make_prose(2, 12).split())
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE  two",
        "a b c",
        "a\x0bb\x0cc\rd",
        "É é x y",
        "x " * 9,
    ]
    texts += [make_prose(1, 500), long_text]

    result = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", fingerprint(col("text"))
    )

    assert [value % 2**64 for _, value in collect_sorted_rows(result)] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "claimed_count"),
    [(2, 2048, 900), (2, 8, 900), (3, 4, 10**12)],
)
def test_components_match_brute_force_for_any_tile_size(
    spark, radius, tile_size, claimed_count
):
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(800):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = {(value + 2**63) % 2**64 - 2**63 for value in values}

    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(values), "fingerprint long"),
        claimed_count,
        radius,
        tile_size,
    )

    expected = find_near_duplicate_pairs({value: value for value in values}, radius)
    assert find_min_reachable_nodes(
        values, edges.collect()
    ) == find_min_reachable_nodes(values, expected)
    assert "Cartesian" not in get_physical_plan(
        edges
    ) and "NestedLoop" not in get_physical_plan(edges)


def test_groups_match_brute_force_on_skewed_data(spark):
    original = make_prose(0, 1500).split()
    edited = [
        " ".join(original[:index] + ["changed"] + original[index + 1 :])
        for index in range(0, 1500, 50)
    ]
    texts = [
        *edited,
        *[make_prose(1, 30)] * 60,
        *(make_prose(seed, 40) for seed in range(2, 50)),
        None,
        "",
        " ",
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in rows}

    result = near_duplicate_groups(make_documents_df(spark, rows))

    expected = find_min_reachable_nodes(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert dict(collect_sorted_rows(result, "doc_id", "component_id")) == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_keeps_one_row_per_group_with_duplicate_rows(spark):
    text_a = make_prose(1, 50)
    text_b = make_prose(2, 50)
    df = make_documents_df(
        spark,
        [
            (None, text_a),
            (3, text_a),
            (3, text_a),
            (5, text_a),
            (4, text_b),
            (4, "third text"),
        ],
    )

    deduplicated_df = drop_near_duplicates(df)

    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        [(3, text_a), (4, text_b), (4, "third text")]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
