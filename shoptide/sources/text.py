"""Read directories of log files line by line, preserving each line's position."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, struct, unix_millis, xxhash64

from shoptide.sources.feeds import stream_files


def scan_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Return ``seq, line`` for every line of the text files under ``path``.

    Text files have no sequence numbers, so ``seq`` is a unique struct that sorts in arrival order.
    It holds the file's ``modified`` time, the ``file`` path, the starting byte offset of the line's
    ``block``, and the line's ``row`` index within that block.
    """
    if streaming:
        text_df = stream_files(spark, path, "text", "value string", max_files)
    else:
        text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = text_df.select(
        col("value").alias("line"),
        unix_millis("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
    )
    indexed_df = lines_df.withColumn(
        "row", _row_index_in_block(xxhash64("file", "block"))
    )
    return indexed_df.select(
        struct("modified", "file", "block", "row").alias("seq"), "line"
    )


def _row_index_in_block(block_hash: Column) -> Column:
    """Return each row's zero-based index within its block, in read order.

    Spark's built-in row IDs are not supported on streams. Only the block hash is serialized to
    Python, and the UDF is pruned from queries that do not use ``seq``.
    """

    def assign_row_indices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        row_counts = pd.Series(dtype="int64")
        for block_hashes in batches:
            yield block_hashes.groupby(block_hashes).cumcount() + row_counts.reindex(
                block_hashes, fill_value=0
            ).to_numpy()
            row_counts = row_counts.add(
                block_hashes.value_counts(), fill_value=0
            ).astype("int64")

    return pandas_udf(assign_row_indices, "bigint").asNondeterministic()(block_hash)
