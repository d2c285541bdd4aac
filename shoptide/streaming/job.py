"""Streaming job runner: sources, quarantine, query lifecycle and end-of-input handling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.functions.time import EVENT_TIME
from shoptide.session import ROCKSDB_STATE_CONFIG, get_missing_defaults, settings
from shoptide.sources.feeds import Feed
from shoptide.sources.files import Location, join
from shoptide.sources.logs import LogFormat
from shoptide.sources.scratch import temporary_steps
from shoptide.sources.sinks import Output, print_labelled
from shoptide.sources.text import scan_lines

# Source formats: a table of raw lines, text files, or a table of typed events.
LINES = "lines"
TEXT = "text"
EVENTS = "events"

# Watermark delay for time-ordered input. With zero delay, Spark would drop rows tied with the latest timestamp.
IN_ORDER_DELAY = "1 millisecond"

# Column that holds unparseable lines in the event stream until their micro-batch quarantines them.
INVALID_COLUMN = "invalid"

_MAX_TIMESTAMP_SECONDS = 10**12
_POLL_SECONDS = 1
_CHECKPOINT_ID_FILE = "_checkpoint_id"


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and trigger settings for a streaming job.

    Attributes:
        source: Landing directory for input files.
        output: Root output directory. Each output is written to a subdirectory named after its label.
        checkpoint: Checkpoint directory for progress and state. It is tied to a single ``output``.
        second_source: Second input directory, for jobs that read two logs.
        source_format: `LINES`, `TEXT` or `EVENTS`.
        delay: Watermark delay for out-of-order rows, or None to use the job's default.
        interval: Processing-time trigger interval for a long-running job. If None, the job processes
            all available input and stops; the next run resumes from the checkpoint.
        end_of_input: Marks the input as complete, which closes all windows and fires all timeouts.
        max_files_per_batch: Maximum number of input files per micro-batch.
        console: Labels of the outputs to also print, in full, while the job runs.
    """

    source: str
    output: str
    checkpoint: str
    second_source: str | None = None
    source_format: str = LINES
    delay: str | None = None
    interval: str | None = None
    end_of_input: bool = False
    max_files_per_batch: int | None = None
    console: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.source_format not in (LINES, TEXT, EVENTS):
            raise ValueError(f"unknown source format {self.source_format!r}")
        if self.interval and self.end_of_input:
            raise ValueError(
                "a job cannot both keep running and be at the end of its input"
            )


def quarantine_output(log: LogFormat) -> Output:
    """Return the quarantine output for a log's invalid lines."""
    return Output(
        f"quarantine/feed={log.name}", "seq bigint, line string, reason string"
    )


class MicroBatch:
    """The rows of one micro-batch, with helpers for exactly-once writes."""

    def __init__(self, rows: DataFrame, batch_id: int, job: StreamJob) -> None:
        self.id = batch_id
        self.name = f"batch-{batch_id:012d}"
        self._job = job
        self._cached: list[DataFrame] = []
        self.rows = self.cache(rows)
        self.measured: dict[str, object] = {}

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until the batch completes, so that multiple writes can reuse them."""
        self._cached.append(rows.persist())
        return rows

    def emit(self, output: Output, rows: DataFrame) -> None:
        """Append to an output idempotently, so that retrying a failed batch writes no duplicates."""
        config = self._job.config
        self._job.claim(output.label)
        output.append(rows, config.output, self.name)
        if output.label in config.console:
            print_labelled(
                output.read(rows.sparkSession, config.output, self.name), output.label
            )

    def set_aside_invalid(self, logs: Sequence[LogFormat]) -> None:
        """Write invalid lines to each log's quarantine and remove them from this batch."""
        if self.measured[INVALID_COLUMN]:
            for log in logs:
                self.emit(
                    quarantine_output(log),
                    self.rows.select(f"{INVALID_COLUMN}.*").filter(
                        col("log") == log.name
                    ),
                )
        self.rows = self.rows.filter(col(INVALID_COLUMN).isNull()).drop(INVALID_COLUMN)
        self.measured["rows"] -= self.measured[INVALID_COLUMN]

    def release(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()


class StreamJob:
    """The streaming queries that make up one job, started and stopped together."""

    def __init__(
        self, spark: SparkSession, config: StreamConfig, delay: str = IN_ORDER_DELAY
    ) -> None:
        self.spark = spark
        self.config = config
        self.delay = config.delay or delay
        self.queries: list[StreamingQuery] = []
        self._writers: list[DataStreamWriter] = []
        self._end_folder = Location(spark, join(config.checkpoint, "end_of_input"))
        self._waits_for_time = False
        self._logs_with_invalid: list[LogFormat] = []
        self.feeds: list[Feed] = []

    def claim(self, label: str) -> None:
        """Bind an output directory to this checkpoint. A different checkpoint would skip batches as already written."""
        checkpoint_id_file = (
            Location(self.spark, self.config.checkpoint) / _CHECKPOINT_ID_FILE
        )
        output_id_file = (
            Location(self.spark, self.config.output) / label / _CHECKPOINT_ID_FILE
        )
        if not checkpoint_id_file.exists():
            checkpoint_id_file.write_text(uuid.uuid4().hex)
        if not output_id_file.exists():
            output_id_file.write_text(checkpoint_id_file.read_text())
        elif output_id_file.read_text() != checkpoint_id_file.read_text():
            raise RuntimeError(
                f"{join(self.config.output, label)} was written with another checkpoint"
            )

    def read(
        self,
        source: LogFormat | Feed,
        path: str | None = None,
        with_invalid: bool = False,
    ) -> DataFrame:
        """Read a source's events, plus a sentinel row that advances the watermark at the end of input.

        The sentinel has only an ``event_time``, far in the future. It must reach the watermark, so
        mask unwanted rows instead of filtering them; Catalyst pushes filters below a watermark.
        """
        self._waits_for_time = True
        sentinel_df = self.spark.readStream.text(self._end_folder.make_folder().path)
        sentinel_df = sentinel_df.select(
            timestamp_seconds(lit(_MAX_TIMESTAMP_SECONDS)).alias(EVENT_TIME)
        )
        return self.read_events(source, path, with_invalid).unionByName(
            sentinel_df, allowMissingColumns=True
        )

    def read_events(
        self,
        source: LogFormat | Feed,
        path: str | None = None,
        with_invalid: bool = False,
    ) -> DataFrame:
        """Read a source's events without the end-of-input sentinel, quarantining invalid lines.

        Quarantining runs as a separate query that parses the log again. A stream that can propagate
        `INVALID_COLUMN` to `for_each_batch` can avoid this by setting ``with_invalid``: invalid lines
        then stay in the stream as rows whose other columns are null.
        """
        path = path or self.config.source
        feed = source if isinstance(source, Feed) else source.events
        self.feeds.append(feed)
        if feed is source or self.config.source_format == EVENTS:
            return feed.stream(self.spark, path, self.config.max_files_per_batch)
        parsed_df = source.parse(self.read_lines(source, path))
        events = source.accepted(parsed_df)
        if not with_invalid:
            self.write(
                quarantine_output(source),
                source.rejected(parsed_df).withColumn("seq", self.numeric_seq()),
            )
            return events
        self._logs_with_invalid.append(source)
        is_valid = col("reason").isNull()
        invalid_record = struct(
            lit(source.name).alias("log"),
            self.numeric_seq().alias("seq"),
            "line",
            "reason",
        )
        event_columns = (
            when(is_valid, col(name)).alias(name) for name in events.columns
        )
        return parsed_df.select(
            *event_columns, when(~is_valid, invalid_record).alias(INVALID_COLUMN)
        )

    def read_lines(self, log: LogFormat, path: str) -> DataFrame:
        """Read a log's raw lines as a stream."""
        if self.config.source_format == TEXT:
            return scan_lines(self.spark, path, True, self.config.max_files_per_batch)
        return log.lines.stream(self.spark, path, self.config.max_files_per_batch)

    def numeric_seq(self) -> Column:
        """Return a numeric ``seq`` for outputs, or null for text files, which have none until ingested."""
        return (
            lit(None).cast("bigint")
            if self.config.source_format == TEXT
            else col("seq")
        )

    def write(self, output: Output, stream: DataFrame) -> None:
        """Append a stream to an output with exactly-once semantics, using Spark's file sink."""
        self.claim(output.label)
        writer = output.select(stream).writeStream.format("parquet")
        self._add(output.label, writer.option("path", output.path(self.config.output)))
        if output.label in self.config.console:
            console_writer = output.select(stream).writeStream.foreachBatch(
                lambda rows, _: print_labelled(rows, output.label)
            )
            self._add(f"console/{output.label}", console_writer)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
        **metrics: Column,
    ) -> None:
        """Compute ``metrics`` for each micro-batch and call ``handler`` if the batch has valid rows."""
        if self._logs_with_invalid:
            metrics[INVALID_COLUMN] = count(INVALID_COLUMN)
        aggregates = [
            expr.alias(name)
            for name, expr in {"rows": count(lit(1)), **metrics}.items()
        ]

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(rows, batch_id, self)
            try:
                # Spark commits state only for partitions that were computed, so compute them all.
                batch.measured = batch.rows.agg(*aggregates).first().asDict()
                if self._logs_with_invalid:
                    batch.set_aside_invalid(self._logs_with_invalid)
                if batch.measured["rows"]:
                    with temporary_steps():
                        handler(batch)
            finally:
                batch.release()

        self._add(
            "batches", stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def run(self) -> StreamJob:
        """Start the job. Without a trigger interval, block until all available input is processed."""
        end_marker = self._end_folder / "reached"
        if end_marker.exists() and not self.config.end_of_input:
            raise RuntimeError(
                f"the input of {self.config.checkpoint} has already been ended"
            )
        if self.config.interval:
            self._start(processingTime=self.config.interval)
            return self
        if self.config.end_of_input and not end_marker.exists():
            if self.config.max_files_per_batch:
                self._work_off()
            end_marker.write_text("end of input\n")
        self._work_off()
        return self

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        self._writers.append(
            writer.option("checkpointLocation", join(self.config.checkpoint, name))
        )

    def _work_off(self) -> None:
        self._start(availableNow=True)
        self.wait()

    def _start(self, **trigger) -> None:
        query_settings = {
            **get_missing_defaults(self.spark, ROCKSDB_STATE_CONFIG),
            # Merge a hot key's sessions locally before the shuffle.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
            # No-data micro-batches are only useful if advancing the watermark alone can produce output.
            "spark.sql.streaming.noDataMicroBatches.enabled": self._waits_for_time,
        }
        self.queries = []
        with settings(self.spark, query_settings):
            try:
                for writer in self._writers:
                    self.queries.append(writer.trigger(**trigger).start())
            except Exception:
                self.stop()
                raise
