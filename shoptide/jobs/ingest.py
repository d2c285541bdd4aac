"""Ingest raw logs into typed tables. Every line is either loaded or quarantined.

The output directory has the same layout as a data directory, so queries can read it directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from shoptide.sources.files import Location
from shoptide.sources.logs import LogFormat
from shoptide.sources.rotation import assign_file_numbers
from shoptide.sources.scratch import materialize, temporary_steps
from shoptide.sources.sinks import Output
from shoptide.sources.text import scan_lines
from shoptide.streaming.job import (
    LINES,
    TEXT,
    StreamConfig,
    StreamJob,
    quarantine_output,
)

# For text files, ``seq`` = file number * LINES_PER_FILE + line number.
LINES_PER_FILE = 10**10


def typed_table(log_format: LogFormat) -> Output:
    """Return the target table for a log's parsed events."""
    return Output(f"{log_format.events.name}.parquet", log_format.events.schema)


def ingest(
    spark: SparkSession,
    log_format: LogFormat,
    source: str,
    output_dir: str,
    source_format: str = LINES,
) -> DataFrame:
    """Incrementally load new lines from ``source`` and return the full typed table."""
    with temporary_steps():
        if source_format == TEXT:
            lines = _assign_sequence_numbers(
                log_format, scan_lines(spark, source), output_dir
            )
        else:
            lines = log_format.lines.read(spark, source)
        _load_lines(log_format, lines, output_dir)
    return typed_table(log_format).read(spark, output_dir)


def ingest_stream(
    spark: SparkSession, log_format: LogFormat, config: StreamConfig
) -> StreamJob:
    """Run ingestion as a stream. Each path is read only once, so use `ingest` for logs that rotate in place."""
    job = StreamJob(spark, config)

    def load_batch(lines: DataFrame) -> None:
        if config.source_format == TEXT:
            lines = _assign_sequence_numbers(log_format, lines, config.output)
        _load_lines(log_format, lines, config.output)

    job.for_each_batch(
        job.read_lines(log_format, config.source), lambda batch: load_batch(batch.rows)
    )
    return job.run()


def quarantine_bad_lines(
    log_format: LogFormat, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Quarantine a log's invalid lines and return its full quarantine table."""
    _append_new_rows(
        log_format.rejected(log_format.parse(lines)),
        quarantine_output(log_format),
        output_dir,
    )
    quarantined = quarantine_output(log_format).read(lines.sparkSession, output_dir)
    return quarantined.select(lit(log_format.name).alias("feed"), "*")


def _load_lines(log_format: LogFormat, lines: DataFrame, output_dir: str) -> None:
    parsed = log_format.parse(lines).persist()
    try:
        _append_new_rows(
            log_format.accepted(parsed), typed_table(log_format), output_dir
        )
        _append_new_rows(
            log_format.rejected(parsed), quarantine_output(log_format), output_dir
        )
    finally:
        parsed.unpersist()


def _append_new_rows(df: DataFrame, table: Output, output_dir: str) -> None:
    """Append rows whose ``seq`` is not yet in the table, scanning only the incoming ``seq`` range."""
    spark = df.sparkSession
    if Location(spark, table.path(output_dir)).exists():
        min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        existing = table.read(spark, output_dir).filter(
            col("seq").between(min_seq, max_seq)
        )
        df = df.join(existing.select("seq"), "seq", "anti")
    table.append(df, output_dir, f"run-{uuid.uuid4().hex}")


def _assign_sequence_numbers(
    log_format: LogFormat, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Convert the positions from `scan_lines` into sequence numbers that are stable across runs."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Materialize first so that all steps see the same lines even if a file is still being written.
    snapshot = materialize(lines.select("seq.*", "line"))
    block_counts = snapshot.groupBy("file", "block").count()
    offsets = block_counts.select(
        "file",
        "block",
        zeroifnull(F.sum("count").over(preceding_blocks)).alias("passed"),
    )
    snapshot = snapshot.join(offsets, ["file", "block"]).withColumn(
        "line_no", col("passed") + col("row") + 1
    )
    file_numbers = assign_file_numbers(
        snapshot, output_dir, f"files/feed={log_format.name}"
    )
    seq = col("number") * LINES_PER_FILE + col("line_no")
    return snapshot.join(file_numbers, "file").select(seq.alias("seq"), "line")
