"""Batch sliding-window aggregations that avoid replicating each event into all of its windows.

Windows are half-open, start at multiples of the slide and are identified by ``window_end``, in
epoch milliseconds. Events are pre-aggregated per *pane*: a time interval whose events all belong
to the same windows, ``first_end`` to ``last_end`` (Li et al., "No Pane, No Gain", 2005).
After that step each key has at most one row per pane, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    getbit,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shoptide.functions.time import (
    EVENT_TIME,
    epoch_ms,
    first_window_end,
    floor_div,
    floor_to_multiple,
    last_window_end,
    duration_to_ms,
)
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import shuffle_partition_count

_WINDOWS_PER_MASK = 62
_MAX_THRESHOLDS = 2**17


def with_window_end(windowed_df: DataFrame) -> DataFrame:
    """Replace Spark's built-in ``window`` struct with a ``window_end`` column."""
    return windowed_df.select(epoch_ms("window.end").alias("window_end"), "*").drop(
        "window"
    )


def pane_bounds(size: str, slide: str) -> list[Column]:
    """Return the ``first_end`` and ``last_end`` columns for an event's pane."""
    _validate_window_spec(size, slide)
    return [
        first_window_end(epoch_ms(), size, slide).alias("first_end"),
        last_window_end(epoch_ms(), size, slide).alias("last_end"),
    ]


def pane_counts(
    events: DataFrame, keys: Sequence[str], size: str, slide: str, **measures: Column
) -> DataFrame:
    """Aggregate additive ``measures`` per key and pane. Defaults to the event count, ``cnt``."""
    measures = measures or {"cnt": count(lit(1))}
    return (
        events.filter(col(EVENT_TIME).isNotNull())
        .groupBy(*keys, *pane_bounds(size, slide))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def constant_count_runs(panes: DataFrame, keys: Sequence[str], slide: str) -> DataFrame:
    """Return window totals per key, run-length encoded as ranges of windows with constant totals.

    Totals only change when a pane enters or leaves the window, so a running sum over two delta
    rows per pane is sufficient. Runs whose first measure is zero are dropped.
    """
    measures = panes.drop(*keys, "first_end", "last_end").columns
    slide_ms = duration_to_ms(slide)

    def build_delta(window_end: Column, sign: int) -> Column:
        return struct(
            window_end.alias("first_end"),
            *((col(name) * sign).alias(name) for name in measures),
        )

    deltas = inline(
        array(
            build_delta(col("first_end"), 1),
            build_delta(col("last_end") + slide_ms, -1),
        )
    )
    ordered_window = Window.partitionBy(*keys).orderBy("first_end")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs_df = panes.select(*keys, deltas).select(
        *keys,
        "first_end",
        (lead("first_end").over(ordered_window) - slide_ms).alias("last_end"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
    return runs_df.filter(
        (col("first_end") <= col("last_end")) & (col(measures[0]) != 0)
    )


def explode_runs(runs_df: DataFrame, slide: str) -> DataFrame:
    """Explode each run into one row per window."""
    window_ends = explode(sequence("first_end", "last_end", lit(duration_to_ms(slide))))
    return runs_df.select(
        window_ends.alias("window_end"), *runs_df.drop("first_end", "last_end").columns
    )


def sliding_counts(
    events: DataFrame, keys: Sequence[str], size: str, slide: str
) -> DataFrame:
    """Count events (``cnt``) per key and sliding window, without shuffling the exploded rows."""
    runs_df = constant_count_runs(pane_counts(events, keys, size, slide), keys, slide)
    # Runs are far smaller than their exploded output, so by default Spark would use too few tasks.
    repartitioned_df = runs_df.repartition(
        shuffle_partition_count(runs_df), *keys, "first_end"
    )
    return explode_runs(repartitioned_df, slide).select(*keys, "window_end", "cnt")


def sliding_top_n(
    panes: DataFrame, key: str, n: int, size: str, slide: str, by: str = "cnt"
) -> DataFrame:
    """Return the ``n`` keys with the highest positive ``by`` per window, given `pane_counts` output.

    The long tail is pruned before runs are exploded. Within a block of consecutive windows, a
    key's lower bound is the sum of the positive panes shared by all of the windows and the
    negative panes overlapping any of them. A run below the n-th highest lower bound cannot reach
    the top ``n`` anywhere in the block.
    """
    slide_ms = duration_to_ms(slide)
    block_ms = max(duration_to_ms(size) // slide_ms // 2, 1) * slide_ms
    first_end = col("first_end")
    last_end = col("last_end")
    block_start = col("_stretch")
    block_end = block_start + block_ms - slide_ms

    def floor_to_block(window_end: Column) -> Column:
        return floor_to_multiple(
            window_end - duration_to_ms(size), block_ms
        ) + duration_to_ms(size)

    overlapping_blocks = explode(
        sequence(floor_to_block(first_end), floor_to_block(last_end), lit(block_ms))
    )
    lower_bound_term = when(
        ((first_end <= block_start) & (last_end >= block_end)) | (col(by) < 0), col(by)
    )
    # Both uses of the panes group by key, so they can share this shuffle.
    panes = panes.repartition(key)
    lower_bounds_df = (
        panes.withColumn("_stretch", overlapping_blocks)
        .filter(lower_bound_term.isNotNull())
        .groupBy(key, "_stretch")
        .agg(F.sum(by).alias("_needed"))
        .filter(col("_needed") > 1)
    )
    # A block without a threshold is simply not pruned, so the limit does not affect the result.
    thresholds_df = (
        top_n(lower_bounds_df, key, n, "_needed", ["_stretch"])
        .filter(col("row_num") == n)
        .select("_stretch", "_needed")
        .orderBy(desc("_needed"))
        .limit(_MAX_THRESHOLDS)
    )
    candidates_df = (
        constant_count_runs(panes, [key], slide)
        .withColumn("_stretch", overlapping_blocks)
        .join(broadcast(thresholds_df), "_stretch", "left")
        .filter(col(by) >= greatest("_needed", lit(1)))
        .withColumns(
            {
                "first_end": greatest(first_end, block_start),
                "last_end": least(last_end, block_end),
            }
        )
        .drop("_stretch", "_needed")
    )
    return top_n(explode_runs(candidates_df, slide), key, n, by)


def sliding_distinct_counts(
    events: DataFrame, value_col: str, size: str, slide: str
) -> DataFrame:
    """Return the exact count (``cnt``) of distinct non-null values in each sliding window.

    The windows containing a value are encoded as one bitmask per block of windows. A bitwise OR
    deduplicates them, so the shuffle has one row per value and block instead of one per window.
    """
    _validate_window_spec(size, slide)
    slide_ms = duration_to_ms(slide)
    block_start = col("_block")
    first_window = floor_div(epoch_ms() - duration_to_ms(size), slide_ms) + 1
    last_window = floor_div(epoch_ms(), slide_ms)

    def build_bitmask(position: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))

    blocks = sequence(
        floor_to_multiple(first_window, _WINDOWS_PER_MASK),
        floor_to_multiple(last_window, _WINDOWS_PER_MASK),
        lit(_WINDOWS_PER_MASK),
    )
    start_bit = greatest(first_window - block_start, lit(0))
    stop_bit = least(last_window - block_start + 1, lit(_WINDOWS_PER_MASK))
    return (
        events.dropna(subset=[value_col, EVENT_TIME])
        .withColumn("_block", explode(blocks))
        .groupBy("_block", value_col)
        .agg(bit_or(build_bitmask(stop_bit) - build_bitmask(start_bit)).alias("_mask"))
        .groupBy("_block", "_mask")
        .count()
        .withColumn("_place", explode(sequence(lit(0), lit(_WINDOWS_PER_MASK - 1))))
        .filter(getbit("_mask", "_place") == 1)
        .groupBy(
            ((block_start + col("_place")) * slide_ms + duration_to_ms(size)).alias(
                "window_end"
            )
        )
        .agg(F.sum("count").alias("cnt"))
    )


def _validate_window_spec(size: str, slide: str) -> None:
    if not 0 < duration_to_ms(slide) <= duration_to_ms(size):
        raise ValueError(
            f"the slide ({slide}) must be positive and at most the size ({size})"
        )
