"""Helpers for splitting a table into incremental loads, fingerprinting them and deduplicating across them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from shoptide.sources.feeds import read_parquet
from shoptide.sources.files import Location
from shoptide.sources.sinks import publish_atomically

_LOWEST_SEQ, _END_OF_SEQ = -(2**63), 2**63
_SAMPLES_PER_PART = 1_000


def compute_range_boundaries(
    df: DataFrame, column: str, num_ranges: int
) -> list[float]:
    """Return boundaries that split a column into up to ``num_ranges`` ranges with similar row counts.

    The values with the lowest hashes are sampled, so the boundaries depend only on the data.
    """
    values_df = df.select(column).dropna().orderBy(xxhash64(column), column)
    sample = sorted(
        value for (value,) in values_df.limit(_SAMPLES_PER_PART * num_ranges).collect()
    )
    return sorted(
        {
            sample[(len(sample) - 1) * i // num_ranges]
            for i in range(1, num_ranges)
            if sample
        }
    )


def split_by_arrival_order(df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ``seq`` ranges for an incremental backfill."""
    starts = [
        _LOWEST_SEQ,
        *(
            int(bound)
            for bound in compute_range_boundaries(df, "seq", num_loads)
            if _LOWEST_SEQ < bound < _END_OF_SEQ
        ),
    ]
    ranges = pairwise([*starts, _END_OF_SEQ])
    return [df.filter(col("seq").between(start, end - 1)) for start, end in ranges]


def content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, used to detect duplicate loads."""
    checksum_expr = F.sum(xxhash64(*df.columns).cast("decimal(20,0)"))
    row_count, checksum = df.agg(count(lit(1)), checksum_expr).first()
    return f"{row_count}-{int(checksum or 0) % 2**64:016x}"


def drop_already_loaded(
    df: DataFrame, table_path: str, load: str, completed_loads: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``seq`` appeared in any of the table's ``completed_loads``.

    Each load's ``seq`` values are first stored alongside the table as a bitmap of 64-bit words. A
    bitmap applies only once its load completes, so a failed load never causes rows to be dropped.
    """
    bitmap_dir = Location(df.sparkSession, table_path) / "seqs"
    word_index = shiftright("seq", 6)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), pmod("seq", lit(64)))
    publish_atomically(
        df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits")),
        bitmap_dir,
        load,
    )
    indexed_loads = set(bitmap_dir.names()).intersection(completed_loads)
    if not indexed_loads:
        return df
    schema = "_word bigint, _bits bigint"
    current_bitmap_df = read_parquet(df.sparkSession, schema, (bitmap_dir / load).path)
    min_word, max_word = current_bitmap_df.agg(F.min("_word"), F.max("_word")).first()
    previous_bitmaps_df = read_parquet(
        df.sparkSession, schema, *((bitmap_dir / name).path for name in indexed_loads)
    )
    loaded_bitmap_df = (
        previous_bitmaps_df.filter(col("_word").between(min_word, max_word))
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    joined_df = df.join(loaded_bitmap_df, word_index == col("_word"), "left")
    return joined_df.filter(zeroifnull("_bits").bitwiseAND(bit_mask) == 0).select(
        *df.columns
    )
