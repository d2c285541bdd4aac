"""Replay stored logs through a streaming job to backfill its output or test a change."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from shoptide.functions.time import epoch_ms
from shoptide.session import settings
from shoptide.sources.feeds import Feed
from shoptide.sources.files import Location
from shoptide.sources.loads import compute_range_boundaries
from shoptide.sources.logs import LogFormat
from shoptide.sources.scratch import new_workspace
from shoptide.streaming.job import EVENTS, LINES, StreamConfig

ROWS_PER_STATE_PARTITION = 1_000_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Concurrent writers let a task keep one file open per output partition instead of sorting its rows first.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": 8}

Source = LogFormat | Feed


def replay(
    spark: SparkSession,
    job: Callable[[SparkSession, StreamConfig], object],
    data_dir: str,
    *sources: Source,
    output: str | None = None,
    deliveries: int = 1,
    as_arrived: bool = False,
    delay: str | None = None,
    fixed_borders: bool = False,
) -> str:
    """Stream entire tables from ``data_dir`` through ``job`` and return the job's output directory.

    ``output`` defaults to a new directory in the shared scratch space.

    Input is split into at least ``deliveries`` chunks, or more if one micro-batch would hold too
    much state. Set ``fixed_borders`` if the job's result depends on batch boundaries: no extra chunks
    are then added, and their boundaries depend only on the data. The job stops after each chunk
    and restarts from its checkpoint for the next. Chunks are event-time ranges, so no row is
    late regardless of log order. With ``as_arrived`` they are ``seq`` ranges, and rows are
    as late as they were in production.
    """
    row_count = sum(_table(source).load(spark, data_dir).count() for source in sources)
    num_partitions, required_deliveries = size_replay(spark, row_count)
    deliveries = deliveries if fixed_borders else max(deliveries, required_deliveries)
    workspace = new_workspace(spark, "replay")
    output = output or (workspace / "output").path

    def run_job(paths: Sequence[str], is_last: bool) -> None:
        config = StreamConfig(
            paths[0],
            output,
            (workspace / "checkpoint").path,
            *paths[1:],
            source_format=LINES if isinstance(sources[0], LogFormat) else EVENTS,
            delay=delay,
            end_of_input=is_last,
        )
        with settings(spark, {_PARTITIONS_SETTING: num_partitions}):
            job(spark, config)

    if deliveries == 1:
        run_job([_table(source).path(data_dir) for source in sources], True)
        return output

    staged_dirs, parts = _stage_sources(
        workspace / "staged", data_dir, sources, deliveries, as_arrived
    )
    landing_dirs = [
        (workspace / "inbox" / source.name).make_folder() for source in sources
    ]
    for part in range(parts):
        for staged_dir, landing_dir in zip(staged_dirs, landing_dirs):
            if (staged_dir / f"part={part}").exists():
                (staged_dir / f"part={part}").move_to(landing_dir / f"part-{part}")
        run_job([landing_dir.path for landing_dir in landing_dirs], part == parts - 1)
    return output


def size_replay(spark: SparkSession, state_rows: int) -> tuple[int, int]:
    """Return the number of state partitions and input chunks needed for ``state_rows`` rows of state.

    Streaming queries do not use adaptive query execution, and every partition writes files in every
    batch, so a small replay uses fewer partitions than the session setting.
    """
    required_partitions = math.ceil(state_rows / ROWS_PER_STATE_PARTITION)
    max_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    num_partitions = min(
        max_partitions, max(required_partitions, spark.sparkContext.defaultParallelism)
    )
    return num_partitions, math.ceil(required_partitions / num_partitions)


def _stage_sources(
    staging_dir: Location,
    data_dir: str,
    sources: Sequence[Source],
    parts: int,
    as_arrived: bool,
) -> tuple[list[Location], int]:
    """Range-partition each source into ``part=<n>`` directories, using the same boundaries for all sources."""
    source_dfs = [
        _with_position(staging_dir.spark, data_dir, source, as_arrived)
        for source in sources
    ]
    positions = reduce(DataFrame.union, (df.select("position") for df in source_dfs))
    splits = [
        -math.inf,
        *compute_range_boundaries(positions, "position", parts),
        math.inf,
    ]
    for source, df in zip(sources, source_dfs):
        if len(splits) > 2:
            df = Bucketizer(
                splits=splits, inputCol="position", outputCol="part"
            ).transform(df)
        else:
            df = df.withColumn("part", lit(0))
        staged_df = df.drop("position").withColumn(
            "part", zeroifnull("part").cast("int")
        )
        with settings(staging_dir.spark, _WRITE_UNSORTED):
            staged_df.write.partitionBy("part").parquet(
                (staging_dir / source.name).path
            )
    return [staging_dir / source.name for source in sources], len(splits) - 1


def _with_position(
    spark: SparkSession, data_dir: str, source: Source, as_arrived: bool
) -> DataFrame:
    source_df = _table(source).load(spark, data_dir)
    events = source.parse(source_df) if isinstance(source, LogFormat) else source_df
    position = col("seq") if as_arrived else epoch_ms()
    return events.select(*source_df.columns, position.cast("double").alias("position"))


def _table(source: Source) -> Feed:
    return source.lines if isinstance(source, LogFormat) else source
