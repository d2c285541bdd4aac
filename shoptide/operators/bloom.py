"""A blocked Bloom filter stored as a partitioned DataFrame, so it can scale beyond one machine.

All bits for a value fall in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so building the filter is an aggregation by word and a lookup is a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from shoptide.functions.hashing import salt, word_bit_mask
from shoptide.functions.time import floor_div

# 3 values per word (under 3 bytes per value) gives a false positive rate of about 0.16%.
VALUES_PER_WORD = 3
_BITS_PER_VALUE = 6
_WORDS_PER_PAGE = 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words, stored in ``pages`` with columns ``page, words``."""

    size: int
    pages: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str, size: int) -> BloomFilter:
        """Build a filter from the values in ``column``."""
        return cls(
            size,
            _pack_into_pages(with_bloom_bits(df, column, size).select("word", "bits")),
        )

    def including(self, df: DataFrame, column: str) -> BloomFilter:
        """Return a copy of this filter with the values in ``column`` added."""
        masks = with_bloom_bits(df, column, self.size).select("word", "bits")
        return BloomFilter(
            self.size, _pack_into_pages(masks.unionByName(self._words()))
        )

    def error_rate(self) -> float:
        """Return the expected false positive rate."""
        match_probability = F.pow(bit_count("bits") / 64, _BITS_PER_VALUE)
        return (
            self._words().agg(zeroifnull(F.sum(match_probability))).first()[0]
            / self.size
        )

    def look_up(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add boolean ``output_col``; false means the value in ``column`` is definitely absent."""
        stored_words = self._words().withColumnRenamed("bits", "stored")
        joined = with_bloom_bits(df, column, self.size).join(
            stored_words, "word", "left"
        )
        return joined.select(
            *df.columns, has_bloom_bits(col("stored")).alias(output_col)
        )

    def _words(self) -> DataFrame:
        exploded = self.pages.select("page", posexplode("words").alias("place", "bits"))
        return exploded.select(
            (col("page") * _WORDS_PER_PAGE + col("place")).alias("word"), "bits"
        )


def required_word_count(value_count: int) -> int:
    """Return the number of words a filter needs to hold ``value_count`` values."""
    return value_count // VALUES_PER_WORD + 1


def with_bloom_bits(df: DataFrame, column: str, size: int) -> DataFrame:
    """Add each value's ``word`` index and ``bits`` mask for a filter of ``size`` words."""
    value_hash = xxhash64(lit("bits"), column)
    bit_masks = (
        word_bit_mask(shiftright(value_hash, 6 * i)) for i in range(_BITS_PER_VALUE)
    )
    return df.withColumns(
        {"word": salt(size, column), "bits": reduce(Column.bitwiseOR, bit_masks)}
    )


def has_bloom_bits(word: Column) -> Column:
    """Check whether ``word`` has all ``bits`` from `with_bloom_bits` set, treating null as zero."""
    return zeroifnull(word).bitwiseAND(col("bits")) == col("bits")


def _pack_into_pages(masks: DataFrame) -> DataFrame:
    """Pack words into fixed-size arrays to avoid storing an index for each word."""
    entry = struct(pmod("word", lit(_WORDS_PER_PAGE)).cast("int"), "bits")
    offsets = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
    words = transform(
        offsets, lambda offset: zeroifnull(try_element_at("filled", offset))
    )
    return (
        masks.groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor_div(col("word"), _WORDS_PER_PAGE).alias("page"))
        .agg(map_from_entries(collect_list(entry)).alias("filled"))
        .select("page", words.alias("words"))
    )
