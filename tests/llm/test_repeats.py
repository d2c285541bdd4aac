from __future__ import annotations

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.repeats import remove_repeated_substrings, without_repeats
from shoptide.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.compare import collect_sorted_rows
from tests.llm.texts import CONFLICTING_COLUMNS, make_documents_df, make_prose


def remove_repeats_brute_force(
    rows: list[tuple[int, str | None]], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed ranges and retained bytes by tracking every `length`-byte window in a set."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(rows):
        text_bytes = (text or "").encode()
        removed_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - length + 1):
            if text_bytes[start : start + length] in seen_windows:
                removed_mask[start : start + length] = b"\1" * length
            seen_windows.add(text_bytes[start : start + length])
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(text_bytes)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text_bytes, removed_mask) if not is_removed
        )
        results[doc_id] = [
            (run[0], run[-1] + 1) for run in removed_runs
        ], retained_bytes
    return results


def collect_removal_results(df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    }


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from([0, 1, 97, 255]), max_size=60), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, num_repeats):
    text = bytes(symbols) * num_repeats
    expected = sorted(range(len(text)), key=lambda start: text[start:])

    suffix_order = suffix_array(np.frombuffer(text, np.uint8))
    permuted_lcp = permuted_lcp_array(np.frombuffer(text, np.uint8), suffix_order)

    assert suffix_order.tolist() == expected
    assert permuted_lcp[suffix_order[:1]].sum() == 0
    for prev_start, start in pairwise(expected):
        assert permuted_lcp[start] == len(
            os.path.commonprefix([text[prev_start:], text[start:]])
        )


@pytest.mark.parametrize("crowded_above", [2048, 3])
def test_removal_matches_brute_force_regardless_of_anchor_skew_threshold(
    spark, crowded_above
):
    passage = make_prose(1, 60)
    phrase = make_prose(2, 20)[:60]
    original = make_prose(3, 300)
    texts = [None, "", "short", original, original, original.replace("ka", "ko", 5)]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "b" * 5000,
        "é" * 300,
        "abc " * 400,
        "x" + "lune " * 21 + "y",
    ]
    texts += [
        f"{make_prose(10 + n, n)} {passage} {make_prose(50 + n, 9)}" for n in range(20)
    ]
    texts += [
        f"{make_prose(100 + n, 30)} {phrase} {make_prose(200 + n, 30)}"
        for n in range(40)
    ]
    texts += [
        f"<{passage.encode()[3 : 3 + size].decode(errors='ignore')}>"
        for size in (98, 99, 100, 101)
    ]
    large_text = make_prose(4, 45_000)
    texts += [large_text + large_text[240_000:250_000], large_text[1234:260_000]]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))

    result = remove_repeated_substrings(
        make_documents_df(spark, rows), crowded_above=crowded_above
    )

    assert collect_removal_results(result) == remove_repeats_brute_force(rows, 100)


@pytest.mark.parametrize("length", [1, 7, 24])
def test_removal_matches_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randint(0, 400))))
        for doc_id in range(60)
    ]

    assert collect_removal_results(
        remove_repeated_substrings(make_documents_df(spark, rows), length)
    ) == remove_repeats_brute_force(rows, length)


def test_duplicate_ids_count_as_one_document_and_null_ids_pass_through(spark):
    text_a = make_prose(1, 50)
    text_b = make_prose(2, 50)
    rows = [(None, text_a), (1, text_a), (1, text_a), (1, text_b), (2, text_a)]

    result = remove_repeated_substrings(
        make_documents_df(spark, rows).withColumnRenamed("key", "kept")
    )

    assert result.columns == [
        "doc_id",
        "text",
        *(name for name in CONFLICTING_COLUMNS if name != "key"),
        "removed",
        "kept",
    ]
    expected = [(None, text_a), *sorted(rows[1:4]), (2, "")]
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (doc_id, text.encode()) for doc_id, text in expected
    ]


def test_without_repeats_preserves_columns_and_utf8_character_boundaries(spark):
    passage = make_prose(1, 40)
    rows = [
        (1, f"é{passage}é", 7),
        (2, f"AĩBĩ{passage}èZ", 7),
        (3, passage, 7),
        (4, None, None),
        (5, "", 0),
    ]

    result = without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    )

    assert collect_sorted_rows(result) == [rows[0], (2, "AĩBZ", 4), rows[3], rows[4]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()
