"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka to mi re lu sa ven dor pi na é ñu ßo ter ga bi".split()

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "variant",
    "runs",
    "fingerprint",
    "count",
    "key",
    "score",
    "strength",
    "n_words",
    "a.b",
)


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    suffixes = [""] * 8 + [",", "."]
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``, coalesced to two partitions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
