"""Apply order-sensitive batch logic to a stream.

Events are buffered in Spark's state store until the watermark passes them. Each micro-batch then covers
a complete event-time interval, so the regular batch functions apply, including hot-key handling.
Pending state, such as an order still awaiting payment, is carried over to the next interval.
Events for an interval that has already been processed go to the job's `late_events_output`.

A per-key stateful function would instead send all events of a hot key through one Python process.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from shoptide.functions.time import (
    EVENT_TIME,
    epoch_us,
    floor_to_multiple,
    duration_to_us,
)
from shoptide.operators.skew import MAX_BROADCAST_ROWS
from shoptide.sources.feeds import Feed, read_parquet
from shoptide.sources.files import Location, ManagedFolders
from shoptide.sources.sinks import Output, publish_atomically
from shoptide.streaming.clock import clock_to_event_time, event_time_to_clock
from shoptide.streaming.job import INVALID_COLUMN, MicroBatch, StreamJob

_MIN_TIMESTAMP_US = -(2**60)


@dataclass(frozen=True)
class EventTimeInterval:
    """The event-time interval ``(start, end]``. No further events at or before ``end`` are expected."""

    events: DataFrame
    start_us: int
    end_us: int
    _batch: MicroBatch
    _received: Location | None
    _handed_on: Location

    @property
    def start(self) -> Column:
        return timestamp_micros(lit(self.start_us))

    @property
    def end(self) -> Column:
        return timestamp_micros(lit(self.end_us))

    @property
    def number(self) -> int:
        """The micro-batch ID, which increases with each interval."""
        return self._batch.id

    @property
    def name(self) -> str:
        """The batch name that identifies this interval's writes; stable across retries."""
        return self._batch.name

    def sharing_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with keys taken from the events. Small batches broadcast the keys to avoid shuffling ``df``."""
        can_broadcast = self._batch.measured["rows"] <= MAX_BROADCAST_ROWS
        return df.join(
            broadcast(keys_df.distinct()) if can_broadcast else keys_df.distinct(),
            keys_df.columns,
            "semi",
        )

    def cache(self, df: DataFrame) -> DataFrame:
        return self._batch.cache(df)

    def emit(self, output: Output, df: DataFrame) -> None:
        self._batch.emit(output, df)

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` in the job's checkpoint directory as state for the next interval."""
        publish_atomically(df, self._handed_on, name)

    def carried(self, name: str, schema: str | StructType) -> DataFrame:
        """Load the state that the previous interval saved under ``name``."""
        paths = [(self._received / name).path] if self._received else []
        return read_parquet(self.events.sparkSession, schema, *paths)

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous interval's state under ``name``, read with the same schema."""
        return df.unionByName(self.carried(name, df.schema))


def late_events_output(feed: Feed) -> Output:
    """Return the output for a feed's late events. Only the columns that the job uses are populated."""
    return Output(f"late/feed={feed.name}", feed.schema)


def watermark_source(events: DataFrame, event: Column, delay: str) -> DataFrame:
    """Prepare one source for `emit_in_event_time_order`, giving it its own watermark.

    ``event`` is a struct that includes ``event_time`` and ``seq``, or null for a row that only
    advances the watermark. Each row also produces a marker at the watermark it implies. Markers are
    emitted with the events, so they track event-time progress even through periods with no events.
    """

    def make_entry(due_time: Column, payload: Column) -> Column:
        return struct(
            event_time_to_clock(due_time).alias("due"), payload.alias("event")
        )

    event_entry = make_entry(col(EVENT_TIME), event)
    marker_entry = make_entry(_watermark(delay), lit(None))
    entries = when(col(EVENT_TIME).isNotNull(), array(event_entry, marker_entry))
    if INVALID_COLUMN in events.columns:
        entries = entries.when(col(INVALID_COLUMN).isNotNull(), array(marker_entry))
    return events.select(inline(entries), *_invalid_columns(events)).withWatermark(
        "due", delay
    )


def emit_in_event_time_order(*watermarked_sources: DataFrame) -> DataFrame:
    """Emit each event once, after the watermarks of all sources have passed it.

    Spark silently drops late events, so each event is also emitted immediately in the ``arrival`` column.
    """
    arrivals = (
        source.select(col("event").alias("arrival"), *_invalid_columns(source))
        .dropna(how="all")
        .withColumn("source", lit(source_index))
        for source_index, source in enumerate(watermarked_sources)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        arrivals,
        _buffer_until_watermark(*watermarked_sources),
    )


def emit_with_bounded_delay(events: DataFrame, event: Column, delay: str) -> DataFrame:
    """Emit events on arrival, in a single pass. Each interval ends ``delay`` before the latest event time seen."""
    return events.select(
        event_time_to_clock(_watermark(delay)).alias("due"),
        event.alias("event"),
        *_invalid_columns(events),
    )


def emit_immediately(events: DataFrame, event: Column) -> DataFrame:
    """Emit events on arrival. Each interval ends at the latest event time seen."""
    return events.select(event_time_to_clock().alias("due"), event.alias("event"))


def for_each_interval(
    job: StreamJob, stream: DataFrame, handler: Callable[[EventTimeInterval], None]
) -> None:
    """Call ``handler`` for each successive `EventTimeInterval` of a stream from one of the ``emit_*`` functions."""
    state_root = Location(job.spark, job.config.checkpoint) / "carried"
    created_dirs = ManagedFolders()

    def process_batch(batch: MicroBatch) -> None:
        # State directories are named <batch name>_<interval end>.
        previous_names = [name for name in state_root.names() if name < batch.name]
        previous_state_dir = state_root / previous_names[-1] if previous_names else None
        start_us = (
            int(previous_names[-1].rpartition("_")[2])
            if previous_names
            else _MIN_TIMESTAMP_US
        )
        end_us = max(batch.measured["last_due"], start_us)
        if "arrival" in stream.columns:
            if batch.measured["first_arrival"] <= start_us:
                _write_late_events(job, batch, start_us)
            if end_us == start_us:
                return
        next_state_dir = state_root / f"{batch.name}_{end_us}"
        if not next_state_dir.exists():
            created_dirs.add(next_state_dir.make_folder())

        events = batch.rows.filter(col("event").isNotNull()).select("event.*")
        handler(
            EventTimeInterval(
                events, start_us, end_us, batch, previous_state_dir, next_state_dir
            )
        )
        for state_dir in created_dirs:
            if state_dir not in (previous_state_dir, next_state_dir):
                created_dirs.remove(state_dir)

    metrics = {
        "last_due": coalesce(
            F.max(epoch_us(clock_to_event_time("due"))), lit(_MIN_TIMESTAMP_US)
        )
    }
    if "arrival" in stream.columns:
        metrics["first_arrival"] = coalesce(
            F.min(epoch_us("arrival.event_time")), lit(-_MIN_TIMESTAMP_US)
        )
    job.for_each_batch(stream, process_batch, **metrics)


def _watermark(delay: str) -> Column:
    """Return the watermark implied by a row, floored to Spark's millisecond watermark precision."""
    return timestamp_micros(
        floor_to_multiple(
            epoch_us() - duration_to_us(delay), duration_to_us("1 millisecond")
        )
    )


def _invalid_columns(df: DataFrame) -> list[str]:
    return [INVALID_COLUMN] if INVALID_COLUMN in df.columns else []


def _buffer_until_watermark(*watermarked_sources: DataFrame) -> DataFrame:
    timestamped_dfs = (
        source.select("due", "event").dropna(subset="due")
        for source in watermarked_sources
    )
    return (
        reduce(DataFrame.unionByName, timestamped_dfs)
        .groupBy("due", "event")
        .count()
        .drop("count")
    )


def _write_late_events(
    job: StreamJob, batch: MicroBatch, processed_until_us: int
) -> None:
    late_df = batch.rows.filter(epoch_us("arrival.event_time") <= processed_until_us)
    for source_index, feed in enumerate(job.feeds):
        events = (
            late_df.filter(col("source") == source_index)
            .select("arrival.*")
            .withColumn("seq", job.numeric_seq())
        )
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in feed.types.items()
            if name not in events.columns
        }
        batch.emit(late_events_output(feed), events.withColumns(missing_columns))
