"""Pane-based sliding-window aggregation for streams with high-cardinality keys.

Spark's sliding windows keep a counter for every key and window: 120 per request for a ten-minute
window with a five-second slide. Here a key has one counter per pane in which it occurs, and panes
are combined into windows when those close. A batch stores only its own panes, and reads earlier
ones only if it closes a window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from shoptide.functions.events import all_not_null
from shoptide.functions.time import EVENT_TIME, duration_to_ms
from shoptide.operators.skew import shuffle_partition_count
from shoptide.operators.windows import explode_runs, pane_counts, constant_count_runs
from shoptide.sources.files import join
from shoptide.sources.sinks import Output
from shoptide.sources.tables import SummaryTable
from shoptide.streaming.job import StreamJob
from shoptide.streaming.ordered import (
    EventTimeInterval,
    for_each_interval,
    emit_with_bounded_delay,
)


class PaneStateStore:
    """Stores the `pane_counts` of a job's open windows in its checkpoint directory."""

    def __init__(self, job: StreamJob, keys: DataFrame, size: str, slide: str) -> None:
        """Initialize the store. Only the schema of ``keys`` is used, not its rows."""

        def sum_counts(panes: DataFrame) -> DataFrame:
            return panes.groupBy(*keys.columns, "first_end", "last_end").agg(
                F.sum("cnt").alias("cnt")
            )

        self._size = duration_to_ms(size)
        self._step = duration_to_ms(slide)
        schema = keys.withColumns(
            dict.fromkeys(("first_end", "last_end", "cnt"), lit(0).cast("bigint"))
        ).schema
        self._table = SummaryTable(
            job.spark,
            join(job.config.checkpoint, "panes"),
            schema,
            sum_counts,
            col("last_end"),
        )

    def last_closed(self, time_us: int) -> int:
        """Return the end, in epoch milliseconds, of the latest window closed as of ``time_us``."""
        time_ms = time_us // 1_000
        return time_ms - (time_ms - self._size) % self._step

    def open_at(self, panes: DataFrame, time_us: int) -> DataFrame:
        """Restrict panes to the windows that are still open at ``time_us``."""
        first_open_end = greatest(
            "first_end", lit(self.last_closed(time_us) + self._step)
        )
        return panes.filter(col("last_end") > self.last_closed(time_us)).withColumn(
            "first_end", first_open_end
        )

    def before(self, interval: EventTimeInterval) -> DataFrame:
        """Read the open panes stored by earlier intervals. A pane may have multiple rows."""
        return self.open_at(
            self._table.read_parts(before=interval.name), interval.start_us
        )

    def add(self, interval: EventTimeInterval, panes: DataFrame) -> None:
        self._table.add(
            self.open_at(panes, interval.end_us),
            interval.name,
            now=self.last_closed(interval.end_us) + 1,
        )


def write_sliding_windows(
    job: StreamJob,
    output: Output,
    events: DataFrame,
    condition: Column,
    keys: Sequence[str],
    size: str,
    slide: str,
    aggregate_panes: Callable[[DataFrame], DataFrame],
) -> None:
    """Write ``aggregate_panes(panes)`` once per window, when the watermark passes the window's end.

    ``aggregate_panes`` receives `pane_counts` restricted to the closing windows. A late row still
    counts toward any of its windows that remain open.
    """
    pane_store = PaneStateStore(job, events.select(*keys), size, slide)

    def process_interval(interval: EventTimeInterval) -> None:
        new_panes = pane_store.open_at(
            pane_counts(interval.events, keys, size, slide), interval.start_us
        )
        last_closed_end = pane_store.last_closed(interval.end_us)
        if last_closed_end > pane_store.last_closed(interval.start_us):
            closing_panes = (
                interval.cache(new_panes)
                .unionByName(pane_store.before(interval))
                .filter(col("first_end") <= last_closed_end)
            )
            interval.emit(
                output,
                aggregate_panes(
                    closing_panes.withColumn(
                        "last_end", least("last_end", lit(last_closed_end))
                    )
                ),
            )
        pane_store.add(interval, new_panes)

    event = when(condition & all_not_null(*keys, EVENT_TIME), struct(*keys, EVENT_TIME))
    for_each_interval(
        job, emit_with_bounded_delay(events, event, job.delay), process_interval
    )


def write_sliding_counts(
    job: StreamJob,
    output: Output,
    events: DataFrame,
    condition: Column,
    keys: Sequence[str],
    size: str,
    slide: str,
) -> None:
    """Write the event count ``cnt`` per key and window using `write_sliding_windows`."""

    def aggregate_panes(panes: DataFrame) -> DataFrame:
        if not keys:
            return (
                explode_runs(panes, slide)
                .groupBy("window_end")
                .agg(F.sum("cnt").alias("cnt"))
            )
        runs = constant_count_runs(panes, keys, slide)
        return explode_runs(
            runs.repartition(shuffle_partition_count(runs), *keys, "first_end"), slide
        )

    write_sliding_windows(
        job, output, events, condition, keys, size, slide, aggregate_panes
    )
