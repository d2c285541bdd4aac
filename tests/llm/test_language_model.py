from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shoptide.llm import parcels
from shoptide.llm.language_model import LanguageModel, ModelConfig
from shoptide.llm.parcels import (
    PARCELS,
    partition_records,
    cogroup_and_apply,
    serialize_records,
    shuffle_blocks,
    deserialize_records,
)
from shoptide.llm.seating import sample_table_counts
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents_df

SHORT_CHAIN_SETTINGS = ModelConfig(burn_in=1, samples=2, min_stripes=2)
WORDS = [f"w{index}" for index in range(30)]


def make_markov_text(seed: int, length: int) -> str:
    """Generate text from a Markov chain where each word transitions to one of the next three in `WORDS`."""
    return " ".join(
        WORDS[index % 30]
        for index in np.random.default_rng(seed).integers(1, 4, length).cumsum()
    )


TRAINING_TEXTS = [
    *(make_markov_text(seed, 80) for seed in range(40)),
    "",
    None,
    "W1\tw2  RARE É",
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.train(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), SHORT_CHAIN_SETTINGS
    )


def table_count_distribution(
    customers: int, rate: float, discount: float
) -> np.ndarray:
    """Compute the exact table count distribution of a Chinese restaurant process by summing over all seatings."""
    weights = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        existing_table_weights = weights * (
            num_seated - discount * np.arange(num_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    ("customers", "rate"), [(1, 5.0), (2, 0.3), (7, 2.0), (60, 0.01), (60, 40.0)]
)
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    samples = sample_table_counts(
        np.full(40_000, customers), np.full(40_000, rate), 0.8, np.random.default_rng(0)
    )

    frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert frequencies == pytest.approx(
        table_count_distribution(customers, rate, 0.8), abs=0.01
    )


@pytest.mark.parametrize("rate", [0.001, 30.0, 300.0])
def test_asymptotic_table_counts_approximate_exact_distribution(rate):
    samples = sample_table_counts(
        np.full(5000, 1100), np.full(5000, rate), 0.8, np.random.default_rng(0)
    )

    exact_pmf = table_count_distribution(1100, rate, 0.8)
    table_counts = np.arange(1101)
    mean = exact_pmf @ table_counts
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_pmf @ (table_counts - mean) ** 2), rel=0.1, abs=0.1
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    texts = [
        *TRAINING_TEXTS[-5:],
        "never seen é",
        "x" * 100_000,
        make_markov_text(99, 400_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "w3")]

    result = collect_sorted_rows(
        model.score(make_documents_df(spark, rows)),
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
    )

    assert model.tokens == counts.total()
    assert len(result) == len(rows)
    for doc_id, n_tokens, n_known, base_score in result:
        token_frequencies = [counts[token] for token in tokenize(dict(rows)[doc_id])]
        expected = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_frequencies
        )
        assert (n_tokens, n_known, base_score) == (
            len(token_frequencies),
            np.count_nonzero(token_frequencies),
            pytest.approx(expected, rel=1e-12),
        )


def test_text_probabilities_sum_to_one(spark):
    lengths = np.random.default_rng(0).poisson(0.25, 400)
    model = LanguageModel.train(
        make_documents_df(spark, enumerate("a " * length for length in lengths)),
        SHORT_CHAIN_SETTINGS,
    )
    texts = [
        " ".join(words)
        for length in range(14)
        for words in product("a?", repeat=length)
    ]

    scores = (
        model.score(make_documents_df(spark, enumerate(texts)))
        .toArrow()["score"]
        .to_numpy()
    )

    assert (10**scores).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    text = make_markov_text(1000, 2000)
    shuffled_text = " ".join(np.random.default_rng(0).permutation(text.split()))

    original_row, shuffled_row = sorted(
        model.score(make_documents_df(spark, [(0, text), (1, shuffled_text)])).collect()
    )

    assert 3 < original_row.perplexity < 3.3
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(shuffled_row.base_score)
    )
    assert shuffled_row.score < shuffled_row.base_score


def test_scores_match_closed_form_when_table_counts_are_deterministic(spark):
    discount = SHORT_CHAIN_SETTINGS.discount
    strength = SHORT_CHAIN_SETTINGS.strength
    model = LanguageModel.train(
        make_documents_df(spark, [(0, "a b c")]), SHORT_CHAIN_SETTINGS
    )

    result = collect_sorted_rows(
        model.score(make_documents_df(spark, [(0, "a b c"), (1, "b z")])),
        "doc_id",
        "score",
    )

    oov_prob = (strength + 4 * discount) / 5 / (strength + 4)
    unigram_prob = (1 - discount) / (strength + 4) + oov_prob
    backoff = (strength + discount) / (strength + 1)
    bigram_prob = (1 - discount) / (strength + 1) + backoff * unigram_prob
    expected = [
        bigram_prob**4,
        backoff * unigram_prob * backoff * oov_prob * unigram_prob,
    ]
    assert [10**score for _, score in result] == pytest.approx(expected, rel=1e-5)


def test_model_is_independent_of_partitioning(spark, model):
    docs_df = make_documents_df(spark, enumerate(TRAINING_TEXTS))

    retrained_model = LanguageModel.train(docs_df.repartition(5), SHORT_CHAIN_SETTINGS)

    assert collect_sorted_rows(
        retrained_model.score(docs_df.repartition(3))
    ) == collect_sorted_rows(model.score(docs_df))


def test_empty_tables(spark, model):
    empty_model = LanguageModel.train(
        make_documents_df(spark, []), ModelConfig(burn_in=0, samples=1)
    )

    assert collect_sorted_rows(
        empty_model.score(make_documents_df(spark, [(1, "a b")]))
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_multi_stage_shuffle_routes_records_by_key(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    values = np.random.default_rng(0).integers(-(2**62), 2**62, 500)
    blocks = [
        block
        for chunk in np.split(values, 5)
        for block in partition_records({"value": chunk}, chunk % 20, 20)
    ]

    def collect_values(key, records):
        yield {"key": key, "values": sorted(records["value"])}

    result = cogroup_and_apply(
        collect_values,
        "key long, values array<long>",
        records=shuffle_blocks(spark.createDataFrame(blocks, PARCELS), 20),
    )

    assert len(blocks) <= 15
    assert collect_sorted_rows(result) == [
        (key, sorted(values[values % 20 == key])) for key in range(20)
    ]
    assert (
        deserialize_records(serialize_records({"none": values[:0]}))["none"].size == 0
    )
