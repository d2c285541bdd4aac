"""Deterministic hash functions, so that a retried task produces the same rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, shiftright, xxhash64

_BIGINT_DIGITS = 19


def salt(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the given columns to an evenly distributed salt in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def polynomial_hash(id_column: str, seed: int) -> Column:
    """Return the unsigned 32-bit hash ``h = h * seed + code`` of an integer column's decimal string.

    The recurrence is unrolled into a weighted sum over the decimal places. Spark compiles that to
    plain arithmetic, whereas it would interpret a fold over the characters.
    """
    weights = [pow(seed, place, 2**32) for place in range(_BIGINT_DIGITS + 1)]
    digit_sum_sql = " + ".join(
        f"`{id_column}` div {10**place}L % 10L * {weights[place]}L"
        for place in range(_BIGINT_DIGITS)
    )
    # Indexed by string length: the hash of an all-zero string, and the offset for a leading minus.
    zero_hashes = [ord("0") * weight for weight in accumulate(weights)]
    sign_offsets = [(ord("-") - ord("0")) * weight for weight in weights]

    def lookup_by_length(values: list[int]) -> str:
        literals = ", ".join(f"{value}L" for value in values)
        return f"element_at(array({literals}), length(string(`{id_column}`)))"

    hash_sql = f"abs({digit_sum_sql}) + {lookup_by_length(zero_hashes)} + IF(`{id_column}` < 0, {lookup_by_length(sign_offsets)}, 0)"
    return expr(hash_sql).bitwiseAND(2**32 - 1)


def validate_bitmap_size(num_bits: int) -> int:
    """Return ``num_bits`` if it is a power of two up to 2**32, as masking a 32-bit hash requires."""
    if not 0 < num_bits <= 2**32 or num_bits & (num_bits - 1):
        raise ValueError(f"bits must be a power of two up to 2**32, got {num_bits}")
    return num_bits


def bitmap_position(id_column: str, num_bits: int, seed: int) -> Column:
    """Hash an integer id to a position in a bitmap of ``num_bits`` bits."""
    return polynomial_hash(id_column, seed).bitwiseAND(
        validate_bitmap_size(num_bits) - 1
    )


def word_index(position: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains ``position``."""
    return shiftright(position, 6)


def word_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``position`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
