"""Named corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    zeroifnull,
)

from shoptide.llm.decontamination import find_contamination
from shoptide.llm.extraction import extract_main_text
from shoptide.llm.language_model import LanguageModel
from shoptide.llm.license_rules import FAMILY_RULES
from shoptide.llm.licenses import scan_licenses
from shoptide.llm.neighbours import nearest_neighbours
from shoptide.llm.quality import QualityModel, score_quality, train_quality_model
from shoptide.llm.repeats import remove_repeated_substrings
from shoptide.llm.simhash import near_duplicate_groups
from shoptide.llm.tables import read_table, read_tokenizer
from shoptide.llm.tokens import encode
from shoptide.llm.toxicity import (
    CATEGORY_SEEDS,
    score_toxicity,
    train_toxicity_chain,
    with_seeded_categories,
)
from shoptide.llm.training import labelled_sample


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and flag whether it round-trips losslessly."""
    encoded = encode(read_table(spark, sf_dir, "documents"), read_tokenizer())
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for exact substring deduplication with a 100-byte minimum match."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=100
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licenses, match positions for four common families, and confidence score."""

    def join_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    scans = scan_licenses(read_table(spark, sf_dir, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection.rule < len(FAMILY_RULES)
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return scans.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.first_word).alias("first_word"),
        array_max(base_detections.first_word).alias("last_word"),
        join_labels(base_detections.label).alias("base_labels"),
        join_labels(concat(base_detections.label, unsuppressed.label)).alias("labels"),
        (zeroifnull(array_max(unsuppressed.priority)) / 100).alias("score"),
    )


LICENSE_FAMILIES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    ahead AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
        FROM words),
    phrases(phrase, label) AS (VALUES
        (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')),
    found AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON words[:len(phrase)] = phrase)
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and their similarity."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        "matches",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking fingerprints within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on six of seven folds."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = LanguageModel.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict overall and per-category toxicity probabilities, training on up to 50,000 labelled documents."""
    documents = read_table(spark, sf_dir, "documents")
    sample = labelled_sample(
        documents, read_table(spark, sf_dir, "labels"), ["toxic"], max_rows=50_000
    )
    chain = train_toxicity_chain(
        with_seeded_categories(sample), [*CATEGORY_SEEDS, "toxic"]
    )
    return score_toxicity(documents, chain).select(
        "doc_id",
        col("toxic").alias("score"),
        (col("toxic") >= 0.5).cast("int").alias("predicted"),
        *CATEGORY_SEEDS,
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    scores = score_quality(
        read_table(spark, sf_dir, "documents"), quality_model(spark, sf_dir)
    )
    return scores.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality model for a data directory, holding out a third of the labels for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(1, of=3))
    return train_quality_model(read_table(spark, sf_dir, "documents"), labels)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
