"""Bitmaps stored as rows of 64-bit words so that Spark can partition and merge them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from shoptide.functions.hashing import word_bit_mask, word_index


def count_distinct_positions(
    df: DataFrame, groups: Sequence[str], position: Column
) -> DataFrame:
    """Count the distinct non-null positions in each group as ``cnt``.

    The aggregation keeps at most one row per group and bitmap word. For streaming input,
    ``groups`` must include a watermarked window.
    """
    bit_position = col("_position")
    return (
        df.withColumn("_position", position)
        .groupBy(*groups, word_index(bit_position).alias("_word"))
        .agg(bit_or(word_bit_mask(bit_position)).alias("_bits"))
        .groupBy(*groups)
        .agg(F.sum(bit_count("_bits")).alias("cnt"))
        .filter(col("cnt") > 0)
    )
