"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a bounded sample. The sample only affects partitioning, never the
results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    explode_outer,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
)

from shoptide.functions.hashing import salt
from shoptide.session import settings
from shoptide.sources.scratch import materialize_with_metrics

MIN_SLICE_ROWS_SETTING = "spark.shoptide.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

ROWS_PER_TASK_SETTING = "spark.shoptide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Upper bound on the number of hot keys and split points, which makes them safe to broadcast.
MAX_CUTS = 32_768
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_NO_CUTS = pa.table({})

# About 100 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the split points that divide them into slices.

    The table has one row per ``_key``, with its slice count in ``_slices``. ``_cuts`` holds the
    sorted split points: the lower bound of every slice except the first. Slice IDs are unique
    across all hot keys, and each key's IDs start at ``_first_slice``.
    """

    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _table: pa.Table

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        row_count: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by sampling ``rows`` in a single pass.

        Sampling is skipped if ``row_count`` is too small for any key to be hot. Null is treated
        as a regular key value.
        """
        min_slice_rows = int(
            rows.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
            )
        )
        if row_count is not None and row_count <= min_slice_rows:
            return cls(tuple(keys), tuple(order_by), _NO_CUTS)
        # Sample densely enough for the minimum slice size, then downsample once the count is known.
        sample_df = (
            rows.select(*keys, *order_by)
            .sample(min(_SAMPLES_PER_SLICE / min_slice_rows, 1.0), seed=0)
            .select(
                struct(*keys).alias("_key"),
                struct(*(order_by or keys)).alias("_position"),
            )
            .persist()
        )
        try:
            return cls(
                tuple(keys),
                tuple(order_by),
                _compute_hot_key_splits(
                    sample_df, min(_SAMPLES_PER_SLICE, min_slice_rows)
                ),
            )
        finally:
            sample_df.unpersist()

    def __bool__(self) -> bool:
        """Return whether any hot keys were detected."""
        return self._table.num_rows > 0

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Equi-join on the keys, salting hot keys in ``rows`` and replicating them in ``other``."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a salted join must be inner, left, semi or anti, not {how!r}"
            )
        if not self:
            return rows.join(other, list(self._keys), how)
        slice_count = col("_slices")
        salted_df = self.with_slice_count(rows).withColumn(
            "_salt", salt(slice_count, *rows.columns)
        )
        replicated_df = self.with_slice_count(other).withColumn(
            "_salt", explode(sequence(lit(0), slice_count - 1))
        )
        return (
            salted_df.drop("_slices")
            .join(replicated_df.drop("_slices"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    def has_tied_cuts(self) -> bool:
        """Return whether a split point repeats, i.e. rows with equal key and sort values fill a slice."""
        return bool(self) and any(
            a == b
            for split_points in self._table["_cuts"]
            for a, b in pairwise(split_points)
        )

    def with_slice_count(self, rows: DataFrame) -> DataFrame:
        """Add ``_slices``, the number of tasks to distribute the row's key across."""
        return self._attach(rows, "_slices").fillna(1, ["_slices"])

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the row's ``_slice`` and its key's ``_first_slice``; both are null unless the key is hot."""
        max_split_points = max(self._table["_slices"].to_pylist()) - 1
        rows = self._attach(rows, "_first_slice", "_cuts").withColumns(
            {
                "_position": when(col("_cuts").isNotNull(), struct(*self._order)),
                "_passed": lit(0),
            }
        )
        # Binary search over the split points, one projection per step.
        for bit in reversed(range(max_split_points.bit_length())):
            probe = col("_passed") + (1 << bit)
            is_at_or_after_split = try_element_at("_cuts", probe) <= col("_position")
            rows = rows.withColumn(
                "_passed", when(is_at_or_after_split, probe).otherwise(col("_passed"))
            )
        # Catalyst inlines the projections that feed a join key, tripling the expression size with
        # each search step. A generator acts as an optimization barrier.
        slice_id = explode_outer(array(col("_first_slice") + col("_passed")))
        return (
            rows.drop("_cuts", "_position")
            .withColumn("_slice", slice_id)
            .drop("_passed")
        )

    def _attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        hot_keys_df = broadcast(
            rows.sparkSession.createDataFrame(self._table.select(["_key", *columns]))
        )
        return rows.join(hot_keys_df, struct(*self._keys) == col("_key"), "left").drop(
            "_key"
        )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys in ``rows`` to distribute them across tasks.

    Only rows of ``other`` that match a hot key are replicated. Pass a cheaper DataFrame with a
    similar key distribution as ``sample_from`` to avoid computing ``rows`` just to sample it.
    """
    return HotKeys.find(rows if sample_from is None else sample_from, keys).join(
        rows, other, how
    )


def broadcast_join_if_small(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join ``other`` if it is small enough, otherwise fall back to a skew join.

    ``other`` should have fixed-width columns, and is materialized and counted first. When it is
    broadcast, ``rows`` is not shuffled.
    """
    other, metrics = materialize_with_metrics(other)
    if metrics["rows"] <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(other), list(keys), how)
    return skew_join(rows, other, keys, how)


def shuffle_partition_count(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and bounds the number of rows per task.

    Spark sizes tasks by input bytes, which is a poor estimate when rows fan out within a task.
    """
    return max(
        math.ceil(row_count / _rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def partitioning_for_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes scans and shuffles using `estimate_partition_count`.

    It has no effect on a DataFrame that is only evaluated after the block exits.
    """
    partition_count = estimate_partition_count(spark, row_count)
    overrides = {
        "spark.sql.files.minPartitionNum": partition_count,
        "spark.sql.shuffle.partitions": partition_count,
        # Narrow numeric rows take many times their shuffle size in a hash table or a sort.
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return settings(spark, overrides if row_count > _rows_per_task(spark) else {})


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def _compute_hot_key_splits(
    sample_df: DataFrame, min_samples_per_slice: int
) -> pa.Table:
    """Build the `HotKeys` table from a sample of any size."""
    slice_count = min(
        shuffle_partition_count(sample_df) * _SLICES_PER_TASK, MAX_CUTS // 2
    )
    sample_size = sample_df.count()
    input_samples_per_slice = max(sample_size // slice_count + 1, min_samples_per_slice)
    if sample_size <= input_samples_per_slice:
        return _NO_CUTS
    samples_per_slice = min(_SAMPLES_PER_SLICE, input_samples_per_slice)
    downsampled_df = sample_df.sample(
        samples_per_slice / input_samples_per_slice, seed=1
    ).orderBy("_key", "_position")
    return _split_sorted_sample(
        downsampled_df.limit(2 * slice_count * samples_per_slice).toArrow(),
        samples_per_slice,
    )


def _split_sorted_sample(sample: pa.Table, samples_per_slice: int) -> pa.Table:
    """Build the `HotKeys` table from a sorted sample, splitting each key every ``samples_per_slice`` rows."""
    split_indices, start = [], 0
    for _, group in groupby(sample["_key"].to_pylist()):
        stop = start + sum(1 for _ in group)
        if stop - start > samples_per_slice:
            split_indices.append(
                range(start + samples_per_slice, stop, samples_per_slice)
            )
        start = stop

    def take(column: str, indices: list[int]) -> pa.Array:
        return sample[column].take(pa.array(indices, pa.int64())).combine_chunks()

    slice_counts = [len(indices) + 1 for indices in split_indices]
    offsets = pa.array(accumulate(map(len, split_indices), initial=0), pa.int32())
    split_points = take(
        "_position", [index for indices in split_indices for index in indices]
    )
    return pa.table(
        {
            "_key": take("_key", [indices[0] for indices in split_indices]),
            "_slices": pa.array(slice_counts, pa.int64()),
            "_first_slice": pa.array(
                list(accumulate(slice_counts, initial=0))[:-1], pa.int32()
            ),
            "_cuts": pa.ListArray.from_arrays(offsets, split_points),
        }
    )
