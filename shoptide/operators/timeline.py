"""Skew-tolerant window aggregates over each key's preceding and following events.

A standard window function sorts all rows of a key in one task. `KeyedTimeline` range-partitions
each hot key into slices, evaluates the window within each slice, and merges in partial aggregates
from the other slices. Without hot keys it reduces to a standard window: one shuffle and a sort.

    timeline = KeyedTimeline.of(requests, ["ip"], ["event_time", "seq"])
    timeline.add(previous_url=before(nearest(F.col("url")))).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.operators.skew import HotKeys
from shoptide.sources.scratch import materialize

_WHOLE = "_whole"
_BEFORE, _AFTER, _ALL = "before", "after", "all"


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate that can be computed per slice and then merged. It is null for an empty frame.

    The frame covers all rows of a key unless restricted by `before` or `after`.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False
    covers: str = _ALL

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply the aggregate to ``value`` as a window function."""
        window = Window.partitionBy(*partition_by)
        if self.covers == _ALL:
            if self.positional:
                raise ValueError(
                    "the nearest value needs a direction: use before or after"
                )
            return self.aggregate(value).over(window)
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        window = window.orderBy(*map(desc if self.covers == _AFTER else asc, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole slice, to be merged into the rows of other slices."""
        if not self.positional:
            return self.aggregate(self.value)
        agg_func = min_by if self.covers == _AFTER else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def complete(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice aggregates into the final result."""
        if self.covers == _ALL:
            return coalesce(across_slices, within_slice)
        return self.merge(within_slice, across_slices)


def total(value: Column) -> PartialAggregate:
    """Return an aggregate for the sum of the non-null values."""
    return PartialAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def greatest(value: Column) -> PartialAggregate:
    """Return an aggregate for the maximum non-null value."""
    return PartialAggregate(value, F.max, F.greatest)


def least(value: Column) -> PartialAggregate:
    """Return an aggregate for the minimum non-null value."""
    return PartialAggregate(value, F.min, F.least)


def nearest(value: Column) -> PartialAggregate:
    """Return an aggregate for the non-null value closest to the current row."""
    return PartialAggregate(
        value, lambda column: last(column, ignorenulls=True), coalesce, positional=True
    )


def before(agg: PartialAggregate) -> PartialAggregate:
    """Restrict an aggregate to the key's rows preceding the current row."""
    return replace(agg, covers=_BEFORE)


def after(agg: PartialAggregate) -> PartialAggregate:
    """Restrict an aggregate to the key's rows following the current row."""
    return replace(agg, covers=_AFTER)


@dataclass(frozen=True)
class KeyedTimeline:
    """Rows ordered within each key. Chained operations share one shuffle."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
        copies: str | None = None,
    ) -> KeyedTimeline:
        """Create a timeline that orders ``df`` within each key, or globally if ``keys`` is empty.

        The input is sampled eagerly to detect hot keys. Pass a cheaper DataFrame with the same
        key and sort columns as ``sample_from`` to sample that instead.

        The ``order_by`` columns must be non-null and uniquely identify a row within its key. If
        exact duplicates can occur, set ``copies`` to the name of an output column that will hold
        the number of input rows each row represents. Duplicates cannot be split across slices,
        so they are collapsed when there are too many.
        """
        sample_df = df if sample_from is None else sample_from
        if not keys:
            # Avoid a literal: Catalyst would constant-fold it and lose the equi-join with the split points.
            constant_key = xxhash64(order_by[0]).bitwiseAND(0)
            df = df.withColumn(_WHOLE, constant_key)
            sample_df = sample_df.withColumn(_WHOLE, constant_key)
            keys = [_WHOLE]
        hot_keys = HotKeys.find(sample_df, keys, order_by)
        if copies and hot_keys.has_tied_cuts():
            df = df.groupBy(*df.columns).agg(count(lit(1)).alias(copies))
        elif copies:
            df = df.withColumn(copies, lit(1).cast("bigint"))
        # Materialize sliced rows because every `add` rereads them for the per-slice aggregates.
        df = materialize(hot_keys.with_slice(df)) if hot_keys else df
        return cls(df, tuple(keys), tuple(order_by), bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(_WHOLE, "_first_slice", "_slice")

    def with_columns(self, **columns: Column) -> KeyedTimeline:
        return replace(self, _rows=self._rows.withColumns(columns))

    def numbered(self, name: str, **aggregates: PartialAggregate) -> KeyedTimeline:
        """Add a 1-based row number within each key, passing any extra ``aggregates`` to `add`."""
        timeline = self.add(**{name: before(total(lit(1)))}, **aggregates)
        return timeline.with_columns(**{name: zeroifnull(name) + 1})

    def add(self, **aggregates: PartialAggregate) -> KeyedTimeline:
        """Add one column per aggregate. Aggregates in the same call share one pass over the hot keys."""
        partition_by = (
            (*self._keys, "_first_slice", "_slice") if self._sliced else self._keys
        )
        windowed_df = self._rows.withColumns(
            {
                name: agg.over(agg.value, partition_by, self._order)
                for name, agg in aggregates.items()
            }
        )
        if not self._sliced:
            return replace(self, _rows=windowed_df)

        cross_slice_cols = {name: f"_outside_{name}" for name in aggregates}
        cross_slice_df = (
            self._rows.filter(col("_first_slice").isNotNull())
            .groupBy("_first_slice", "_slice")
            .agg(
                *(
                    agg.of_slice(self._order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                "_slice",
                *(
                    agg.over(col(name), ["_first_slice"], ["_slice"]).alias(
                        cross_slice_cols[name]
                    )
                    for name, agg in aggregates.items()
                ),
            )
        )
        # Safe to broadcast: there is one row per hot key slice, and `HotKeys` bounds the slice count.
        merged_df = windowed_df.join(
            broadcast(cross_slice_df), "_slice", "left"
        ).withColumns(
            {
                name: agg.complete(col(name), col(cross_slice_cols[name]))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, _rows=merged_df.drop(*cross_slice_cols.values()))
