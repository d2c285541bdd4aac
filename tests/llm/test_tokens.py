from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shoptide.llm.lattice import Encoder, find_best_states
from shoptide.llm.pieces import Vocabulary
from shoptide.llm.tables import (
    TOKENIZER_FILE,
    TOKENIZER_FOLDER_VARIABLE,
    read_tokenizer,
)
from shoptide.llm.tokens import decode, encode
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents_df, make_prose

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  Hello   wörld\n\tＡ 123 <s> </s> <0x41> \x00 😀🧿",
    "a" * 301,
    " " * 211 + "x",
    "=" * 150 + "-" * 99,
    "漢字のテキストには空白がありません" * 9,
    "".join(random.Random(0).choices("acgt", k=700)),
    make_prose(1, 120).replace(" ", ""),
    make_prose(2, 300),
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_tokenizer()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_FILE)
    )


def test_encoder_matches_sentencepiece_on_random_pieces(vocabulary, library):
    rng = random.Random(0)
    pieces = list(vocabulary.ids)
    texts = [
        "".join(rng.choices(pieces[: rng.choice([200, 3000, None])], k=5))
        for _ in range(20_000)
    ]

    assert Encoder(vocabulary)(
        list(map(vocabulary.normalise, texts))
    ).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(3, 400), st.integers(3, 31_999)), max_size=12))
def test_decode_matches_sentencepiece(vocabulary, library, ids):
    ids = [library.piece_to_id("▁the"), *ids]

    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids)
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 6, 7])
def test_find_best_states_matches_brute_force(count):
    sizes = [1, *[3] * (count - 1), 1]
    matrices = [
        np.random.default_rng(n).normal(size=sizes[n : n + 2]) for n in range(count)
    ]

    def score_path(states):
        return sum(
            matrix[states[n], states[n + 1]] for n, matrix in enumerate(matrices)
        )

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


@pytest.mark.parametrize(("giant_bytes", "chunk"), [(32_768, 4096), (0, 16), (20, 37)])
def test_encode_matches_sentencepiece_for_any_chunk_size(
    spark, vocabulary, library, giant_bytes, chunk
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, None),
        (None, make_prose(3, 40)),
        (9, EDGE_CASE_TEXTS[9]),
    ]

    result = encode(make_documents_df(spark, rows), vocabulary, giant_bytes, chunk)

    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_large_document_round_trip(spark, vocabulary, library):
    text = f"{make_prose(4, 150_000)}{'a' * 9000} {'x▁y'}"
    rows = [(1, text.replace("▁", "_")), (2, text), (3, "x▁y")]

    result = encode(make_documents_df(spark, rows), vocabulary).withColumn(
        "text", decode(col("token_ids"), vocabulary)
    )

    assert collect_sorted_rows(result) == [
        (doc_id, library.encode(doc_text), doc_id == 1, doc_text.replace("▁", " "))
        for doc_id, doc_text in rows
    ]


@pytest.mark.parametrize("giant_bytes", [0, 10_000])
def test_unigram_encoding_matches_sentencepiece(spark, giant_bytes):
    rng, model = random.Random(1), ModelProto()
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "▁bc",
        "ab",
        "bc",
        "ca",
        "abc",
        "cab",
        "bca",
        "cb",
        "acb",
    ]:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 6))
    texts = ["".join(rng.choices("aaabbbccc ?", k=size)) for size in range(0, 120, 7)]

    result = encode(
        make_documents_df(spark, enumerate(texts)),
        Vocabulary(model.SerializeToString()),
        giant_bytes,
        9,
    )

    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert collect_sorted_rows(result, "doc_id", "token_ids") == list(
        enumerate(expected)
    )


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 10**6]), (3, [1, 2])],
        "n int, ids array<int>",
    )

    result = df.select("n", decode(col("ids"), vocabulary))

    assert [text.split() for _, text in collect_sorted_rows(result)] == [
        [],
        [],
        ["⁇"] * 3,
        [],
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(make_documents_df(spark, []), vocabulary).isEmpty()
