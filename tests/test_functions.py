from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from shoptide.functions.hashing import bitmap_position, polynomial_hash
from shoptide.functions.time import floor_div, local_day, duration_to_ms
from shoptide.sources.feeds import AD_CLICKS
from tests.events import click, table


def evaluate(spark, numbers, column):
    df = spark.range(1).select(explode(lit(numbers).cast("array<bigint>")).alias("n"))
    return [value for (value,) in df.select(column).collect()]


def test_duration_to_ms():
    assert [
        duration_to_ms(text) for text in ("1 millisecond", "15 minutes", "2 days")
    ] == [1, 900_000, 172_800_000]


@pytest.mark.parametrize("text", ["", "5", "1.5 hours", "-1 hour", "1 month"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        duration_to_ms(text)


def test_floor_div_is_exact_and_rounds_down(spark):
    numbers = [-7, -1, 0, 7, 2**62 + 1]

    assert evaluate(spark, numbers, floor_div(col("n"), 3)) == [n // 3 for n in numbers]


def test_local_day_changes_at_local_midnight(spark):
    days = (
        table(spark, AD_CLICKS, click(-0.000001), click(0))
        .select(local_day())
        .collect()
    )

    assert [day for (day,) in days] == [date(2025, 4, 1), date(2025, 4, 2)]


def test_known_bitmap_positions(spark):
    positions = evaluate(
        spark, [0, 149, 1234567890123], bitmap_position("n", 2**29, 61)
    )

    assert positions == [48, 185558, 134946931]


@pytest.mark.parametrize("seed", [1, 61, -31, 2**31 - 1])
def test_polynomial_hash_matches_reference_for_every_length_and_sign(spark, seed):
    numbers = [
        sign * (10**power + offset)
        for sign in (1, -1)
        for power in range(19)
        for offset in (-1, 0, 7)
    ]
    numbers += [2**63 - 1, -(2**63)]

    def compute_reference_hash(number: int) -> int:
        value = 0
        for character in str(number):
            value = (value * seed + ord(character)) % 2**32
        return value

    assert evaluate(spark, numbers, polynomial_hash("n", seed)) == list(
        map(compute_reference_hash, numbers)
    )


@pytest.mark.parametrize("bits", [0, 1000, 2**33])
def test_bitmap_size_must_be_a_power_of_two(spark, bits):
    with pytest.raises(ValueError):
        bitmap_position("n", bits, 61)
