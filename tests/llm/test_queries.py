"""Validate the named queries on sample data against SQL, brute-force references and held-out labels."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shoptide.llm import queries
from shoptide.llm.tables import TOKENIZER_FILE, TOKENIZER_FOLDER_VARIABLE
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.test_neighbours import exact_neighbours, recall
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_simhash import (
    find_min_reachable_nodes,
    find_near_duplicate_pairs,
    plain_simhash,
)
from tests.llm.texts import make_documents_df


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def larger_folder(data_root) -> str:
    return str(data_root / "sf0.01")


def table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def load_tokenizer() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_FILE)
    )


def test_token_ids(spark, larger_folder):
    doc_ids, texts = zip(*sorted(table(larger_folder, "documents", "doc_id", "text")))

    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(doc_ids, load_tokenizer().encode(list(texts)))
    ]
    assert collect_sorted_rows(queries.token_ids(spark, larger_folder)) == expected


def test_repeated_passages(spark, larger_folder):
    rows = table(larger_folder, "documents", "doc_id", "text")
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in rows}

    assert collect_sorted_rows(queries.repeated_passages(spark, larger_folder)) == [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in remove_repeats_brute_force(
            rows, 100
        ).items()
    ]


def test_license_labels(spark, larger_folder):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{larger_folder}/documents.parquet'")

    result = queries.license_labels(spark, larger_folder)

    assert_matches_sql(
        result.drop("labels", "score"), conn, queries.LICENSE_FAMILIES_SQL
    )
    labelled_rows = [row for row in result.collect() if row.n_base]
    assert labelled_rows and all(
        {*row.base_labels.split(",")} <= {*row.labels.split(",")} and row.score
        for row in labelled_rows
    )
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_page_texts(spark, larger_folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = sorted(table(larger_folder, "pages", "page_id", "url", "html"))

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, larger_folder)) == expected


def test_benchmark_leaks(spark, larger_folder):
    items = table(larger_folder, "benchmark", "item_id", "text")
    rows = sorted(table(larger_folder, "documents", "doc_id", "text"))

    result = queries.benchmark_leaks(spark, larger_folder)

    item_ids_per_doc = [
        [item_id for item_id, item in sorted(items) if item in text] for _, text in rows
    ]
    assert any(item_ids_per_doc)
    assert collect_sorted_rows(result, "doc_id", "contaminated", "matches.item_id") == [
        (doc_id, bool(item_ids), item_ids)
        for (doc_id, _), item_ids in zip(rows, item_ids_per_doc)
    ]


def test_embedding_neighbours(spark, larger_folder):
    vectors = {
        vec_id: np.array(embedding)
        for vec_id, embedding in table(
            larger_folder, "embeddings", "vec_id", "embedding"
        )
    }

    retrieved = collect_sorted_rows(queries.embedding_neighbours(spark, larger_folder))

    ground_truth = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        len(retrieved) == len(ground_truth) and recall(retrieved, ground_truth) >= 0.9
    )


def test_near_duplicates(spark, folder):
    fingerprints = {
        doc_id: plain_simhash(text)
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    }

    cluster_ids = find_min_reachable_nodes(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, folder)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_language_scores(spark, folder):
    token_counts = {
        doc_id: len(text.encode().split()) + 1
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    }

    scores = queries.language_scores(spark, folder).collect()

    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in token_counts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    assert {row.doc_id: row.n_tokens for row in scores} == token_counts
    assert {row.train_tokens for row in scores} == {
        sum(row.n_known for row in scores if not row.held_out)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_toxicity_scores(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    is_held_out = labels["doc_id"].to_numpy() % 4 == 0
    pq.write_table(labels.filter(~is_held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    predictions = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "predicted"
        )
    )

    held_out = labels.filter(is_held_out).to_pylist()
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if row["toxic"]]) > 0.85
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["toxic"]])
        < 0.005
    )


def test_quality_scores(spark, larger_folder):
    predictions = dict(
        collect_sorted_rows(
            queries.quality_scores(spark, larger_folder).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )

    labels = table(larger_folder, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        > 0.98
    )


def test_pipeline_matches_brute_force(spark, folder):
    high_quality_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            queries.quality_scores(spark, folder).filter("predicted = 1"), "doc_id"
        )
    }
    texts = {
        doc_id: text
        for doc_id, text in table(folder, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    }
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    canonical_ids = set(
        find_min_reachable_nodes(
            fingerprints, find_near_duplicate_pairs(fingerprints, 2)
        ).values()
    )
    deduplicated_texts = {}
    for doc_id, (spans, _) in remove_repeats_brute_force(
        [(doc_id, texts[doc_id]) for doc_id in canonical_ids], 100
    ).items():
        text_bytes, boundaries = texts[doc_id].encode(), [
            0,
            *np.ravel(spans).tolist(),
            None,
        ]
        deduplicated_texts[doc_id] = "".join(
            text_bytes[start:end].decode(errors="ignore")
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    items = [item for (item,) in table(folder, "benchmark", "text")]
    clean_texts = {
        doc_id: text
        for doc_id, text in deduplicated_texts.items()
        if text and not any(item in text for item in items)
    }

    result = corpus_pipeline.run(spark, folder)

    assert len(clean_texts) < len(canonical_ids) < len(high_quality_ids)
    assert dict(collect_sorted_rows(result, "doc_id", "token_ids")) == dict(
        zip(clean_texts, load_tokenizer().encode(list(clean_texts.values())))
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_stages_handle_edge_cases_and_preserve_schema(spark, folder, is_empty):
    [(text,), *_] = table(folder, "documents", "text")
    rows = [
        (None, None),
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text[::-1] * 300),
    ]
    docs_df = make_documents_df(spark, [] if is_empty else rows)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES

    for _, stage in filter_stages:
        result = stage(spark, docs_df, folder)
        assert (result.dtypes, not result.collect()) == (docs_df.dtypes, is_empty)
    assert (
        tokenize(spark, docs_df, folder).filter("lossless").count() == docs_df.count()
    )
