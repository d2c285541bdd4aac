"""Readers for the corpus tables and the tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoptide.llm.pieces import Vocabulary
from shoptide.session import get_missing_defaults
from shoptide.sources.files import join

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "piece_bpe_32k.model"

# Spark's default batch sizes assume small rows; a batch of documents would take hundreds of megabytes.
_LONG_ROW_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, lowering the session's batch sizes unless already configured."""
    for key, value in get_missing_defaults(spark, _LONG_ROW_CONFIG).items():
        spark.conf.set(key, value)
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def read_tokenizer(
    model_dir: str | None = None, name: str = TOKENIZER_FILE
) -> Vocabulary:
    """Load a SentencePiece model from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    model_dir = model_dir or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not model_dir:
        raise RuntimeError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return Vocabulary.load(os.path.join(model_dir, name))
