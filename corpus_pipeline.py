"""Prepare training tokens from raw documents: filter by quality, deduplicate, decontaminate, tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last preserves the input columns. Null text is
treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shoptide.llm.decontamination import drop_contaminated
from shoptide.llm.quality import drop_low_quality
from shoptide.llm.queries import quality_model
from shoptide.llm.repeats import without_repeats
from shoptide.llm.simhash import drop_near_duplicates
from shoptide.llm.tables import read_table, read_tokenizer
from shoptide.llm.tokens import encode
from shoptide.sources.scratch import delete_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using a model trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Drops rows with a null id."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 100+ bytes, update ``n_chars`` and drop emptied documents."""
    return without_repeats(docs, length=100)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id, token_ids, lossless, n_tokens``."""
    return encode(docs, read_tokenizer()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
