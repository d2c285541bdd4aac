from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import toxicity
from shoptide.llm.copies import cluster_near_duplicates, signatures
from shoptide.llm.quality import (
    drop_low_quality,
    features,
    fit_bradley_terry,
    score_quality,
    train_quality_model,
)
from shoptide.llm.toxicity import (
    CATEGORY_SEEDS,
    SparseCountMatrix,
    fit_chain,
    score_toxicity,
    train_toxicity_chain,
    with_seeded_categories,
)
from shoptide.llm.training import labelled_sample, sigmoid
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents_df, make_prose

EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1001, ""),
    (None, "x"),
    (1002, "y" * 2_000_000),
]


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: a navigation menu, all caps, or repeated words."""
    words = make_prose(seed, 60).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * 20)),
    ][seed % 3]


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else make_prose(n, 10 + n))
        for n in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(120)], "doc_id long, quality int"
    )
    return train_quality_model(make_documents_df(spark, rows), labels_df)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (None, "d"),
            *((n, "e") for n in range(10, 50)),
        ],
    )
    edge_case_labels = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)]
    labels_df = spark.createDataFrame(
        [(n, 1) for n in range(10, 50)], "doc_id long, toxic int"
    )

    sample_df = labelled_sample(
        docs_df, spark.createDataFrame(edge_case_labels, labels_df.schema), ["toxic"], 9
    )

    assert collect_sorted_rows(sample_df) == [(1, 1, "a"), (2, 0, "")]
    assert labelled_sample(docs_df, labels_df, ["toxic"], 7).count() == 7


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    feature_matrix = rng.normal(size=(500, 3))
    true_weights = np.array([1.5, -0.7, 0.0])
    a, b = rng.integers(0, 500, (2, 50_000))
    a_wins = rng.random(len(a)) < sigmoid(
        (feature_matrix[a] - feature_matrix[b]) @ true_weights
    )

    fitted_weights = fit_bradley_terry(
        feature_matrix, np.where(a_wins, a, b), np.where(a_wins, b, a), 1e-6
    )

    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


def test_features_are_independent_of_batching():
    texts = [
        "a a",
        "a",
        "",
        "a b\na b",
        make_prose(0, 99),
        make_low_quality_text(2),
        "\n",
    ]

    assert np.array_equal(
        features(pa.array(texts)),
        np.vstack([features(pa.array([text])) for text in texts]),
    )


def test_quality_model_rejects_unseen_low_quality_text_and_scores_edge_cases(
    spark, quality
):
    rows = [
        (n, make_low_quality_text(n) if n % 5 == 0 else make_prose(n, 50))
        for n in range(200, 300)
    ]

    scores = collect_sorted_rows(
        score_quality(make_documents_df(spark, rows + EDGE_CASE_ROWS), quality),
        "doc_id",
        "score",
    )

    assert len(scores) == 105 and all(0 <= score <= 1 for _, score in scores)
    assert {n for n, score in scores if score < 0.5} & set(range(200, 300)) == set(
        range(200, 300, 5)
    )


def test_drop_low_quality_keeps_clean_corpus_unless_reject_share_is_set(spark, quality):
    docs_df = make_documents_df(
        spark, [(n, make_prose(n, 20 + n % 90)) for n in range(200, 600)]
    )

    assert collect_sorted_rows(
        drop_low_quality(docs_df, quality)
    ) == collect_sorted_rows(docs_df)
    assert drop_low_quality(
        docs_df, quality, reject_share=0.25
    ).count() == pytest.approx(300, abs=2)


def test_quality_model_trained_on_single_class_keeps_all_documents(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])

    model = train_quality_model(
        docs_df, spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    )

    assert drop_low_quality(docs_df, model).count() == 2
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_toxicity_chain_learns_categories_and_generalises_to_unseen_inflections(spark):
    # The toxic text is synthetic; "grobnik" is an invented insult that appears in no seed list.
    def make_text(n: int) -> str:
        phrase = (
            ["you Idiot", "I will kill you", f"grobnik{make_prose(n, 1)}"][n // 4 % 3]
            if n % 4 == 0
            else "kind you"
        )
        return f"{make_prose(n, 5 + n % 200)} {phrase} {make_prose(-n, 9)}"

    docs_df = make_documents_df(
        spark, [*((n, make_text(n)) for n in range(600)), *EDGE_CASE_ROWS]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], "doc_id long, toxic int"
    )
    sample_df = with_seeded_categories(
        labelled_sample(docs_df, labels_df, ["toxic"], 1000)
    )

    scores = score_toxicity(
        docs_df, train_toxicity_chain(sample_df, [*CATEGORY_SEEDS, "toxic"])
    ).collect()

    def get_flagged_held_out_ids(category: str) -> set[int]:
        return {row.doc_id for row in scores if row[category] >= 0.5} - set(range(400))

    assert len(scores) == 605
    assert get_flagged_held_out_ids("toxic") == set(range(400, 600, 4))
    assert (get_flagged_held_out_ids("insult"), get_flagged_held_out_ids("threat")) == (
        set(range(408, 600, 12)),
        set(range(400, 600, 12)),
    )
    assert not get_flagged_held_out_ids("obscene")


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in np.random.default_rng(seed).integers(0, len(words), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def train_chain(spark, rows: list[tuple[str, int]]) -> toxicity.ToxicityChain:
    return train_toxicity_chain(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(2), ["toxic"]
    )


def predict_toxic(chain: toxicity.ToxicityChain, texts: list[str]) -> list[bool]:
    return [
        row["toxic"] >= 0.5 for row in chain.probabilities(pa.array(texts)).to_pylist()
    ]


@pytest.mark.parametrize("edits", [0, 30], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_skew_training(spark, edits):
    # The toxic text is synthetic.
    def make_text(n: int) -> str:
        keyword = (
            ["idiot", "moron", "grobnik", "vermin", "loser"][n // 4 % 5]
            if n % 4 == 0
            else "friend"
        )
        return f"{make_prose(n, 20)} {keyword} {make_prose(-n, 9)}"

    rows = [(make_text(n), int(n % 4 == 0)) for n in range(400)]
    long_toxic_text = f"{make_prose(5000, 3000)} idiot"

    baseline_chain = train_chain(spark, [*rows, (long_toxic_text, 1)])
    chain_with_duplicates = train_chain(
        spark,
        rows + [(apply_random_edits(long_toxic_text, n, edits), 1) for n in range(200)],
    )

    assert predict_toxic(
        chain_with_duplicates, [make_text(n) for n in range(400, 600)]
    ) == [n % 4 == 0 for n in range(400, 600)]
    assert np.array_equal(
        chain_with_duplicates.features.keys, baseline_chain.features.keys
    )
    assert chain_with_duplicates.weights[0] == pytest.approx(
        baseline_chain.weights[0], abs=0.1
    )


def test_feature_selection_keeps_all_informative_features(spark):
    # Each synthetic insult appears in twelve toxic texts that are not duplicates of each other.
    insults = [f"x{n:03x}" for n in range(1000)]
    rng = np.random.default_rng(0)
    toxic_rows = [
        (" ".join(words), 1)
        for _ in range(12)
        for words in rng.permutation(insults).reshape(10, -1)
    ]

    chain = train_chain(
        spark, toxic_rows + [(make_prose(n, 10), 0) for n in range(400)]
    )

    assert len(chain.features.keys) == 3 * len(insults)


def test_clustering_groups_only_near_duplicates():
    original = make_prose(1, 300)
    uppercased = original.upper().replace("SS", "ß")
    texts = [
        original,
        make_prose(2, 300),
        apply_random_edits(original, 0, 4),
        uppercased,
        f"{original} {make_prose(3, 600)}",
        "a",
        "b",
        "A!",
        "",
        "",
    ]

    assert cluster_near_duplicates(signatures(pa.array(texts))).tolist() == [
        0,
        1,
        0,
        0,
        4,
        5,
        6,
        5,
        8,
        8,
    ]


def test_chain_passes_predictions_downstream_without_label_leakage(monkeypatch):
    row_indices = np.arange(400)
    labels = np.random.default_rng(0).integers(0, 2, 400)
    fit_link_spy = mock.Mock(wraps=toxicity._fit_link)
    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)

    def get_chained_feature_correlation(feature_matrix: SparseCountMatrix) -> float:
        fit_chain(feature_matrix, [labels, labels], row_indices % 5, 0.1)
        return np.corrcoef(fit_link_spy.call_args.args[1][:, -1], labels)[0, 1]

    assert (
        get_chained_feature_correlation(
            SparseCountMatrix(row_indices, labels, (400, 2))
        )
        > 0.99
    )
    assert (
        get_chained_feature_correlation(
            SparseCountMatrix(row_indices, row_indices, (400, 400))
        )
        <= 0
    )


def test_toxicity_chain_trained_without_labels_flags_nothing(spark):
    docs_df = make_documents_df(spark, [(1, "you idiot"), (2, None)])
    sample_df = labelled_sample(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"], 9
    )

    chain = train_toxicity_chain(sample_df, ["toxic"])

    assert collect_sorted_rows(score_toxicity(docs_df, chain)) == [
        (1, pytest.approx(0.01)),
        (2, pytest.approx(0.01)),
    ]
    assert score_toxicity(docs_df.limit(0), chain).isEmpty()
