"""Streaming jobs for page views, unique visitors and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    session_window,
    unix_date,
    when,
)

from shoptide.analytics import shoppers, traffic
from shoptide.functions.events import (
    ANONYMOUS,
    VIEW,
    has_behavior,
    has_text,
    is_get,
    all_not_null,
)
from shoptide.functions.hashing import bitmap_position, salt
from shoptide.functions.time import EVENT_TIME, epoch_ms, epoch_us
from shoptide.operators.filters import filter_page_views
from shoptide.sources.files import join
from shoptide.sources.logs import ACCESS_LINES, BEHAVIOR_LINES
from shoptide.sources.sinks import Output
from shoptide.sources.tables import VersionedTable
from shoptide.streaming.clock import CLOCK
from shoptide.streaming.job import MicroBatch, StreamConfig, StreamJob
from shoptide.streaming.ordered import late_events_output
from shoptide.streaming.windows import (
    local_day_window,
    running_counts,
    salted_window_counts,
    watermark_bounded,
    window_bitmap_counts,
    window_counts,
    window_day,
    window_distinct_counts,
)

_WINDOW_COUNT_SCHEMA = "window_end bigint, cnt bigint"

PAGE_VIEWS = Output("page_views", _WINDOW_COUNT_SCHEMA)
VISITORS = Output("visitors", _WINDOW_COUNT_SCHEMA)
VISITS = Output(
    "visits",
    "ip string, user_id string, start_ms bigint, end_ms bigint, requests bigint, gets bigint",
)
CLEAN_BEHAVIOR = Output(
    "clean_behavior",
    "user_id bigint, item_id bigint, category_id int, behavior string, event_time timestamp",
)


def page_views(
    spark: SparkSession,
    config: StreamConfig,
    size: str = traffic.WINDOW_SIZE,
    salts: int = 1,
) -> StreamJob:
    """Count site-wide page views per tumbling window.

    Spark pre-aggregates within each input partition. With a very large number of partitions,
    use ``salts`` to also distribute the merge of those partial counts.
    """
    job = StreamJob(spark, config)
    events = watermark_bounded(job.read(BEHAVIOR_LINES), job.delay)
    if salts > 1:
        counts = salted_window_counts(
            events, has_behavior(VIEW), salt(salts, "user_id", EVENT_TIME), size
        )
    else:
        counts = window_counts(events, has_behavior(VIEW), [], size)
    job.write(PAGE_VIEWS, counts)
    return job.run()


def unique_visitors(
    spark: SparkSession, config: StreamConfig, size: str = traffic.WINDOW_SIZE
) -> StreamJob:
    """Compute the exact distinct visitor count per tumbling window."""
    job = StreamJob(spark, config)
    events = watermark_bounded(job.read(BEHAVIOR_LINES), job.delay)
    job.write(
        VISITORS, window_distinct_counts(events, has_behavior(VIEW), "user_id", size)
    )
    return job.run()


def unique_visitors_bitmap(
    spark: SparkSession,
    config: StreamConfig,
    bits: int = traffic.BITMAP_BITS,
    seed: int = traffic.BITMAP_SEED,
    size: str = traffic.WINDOW_SIZE,
) -> StreamJob:
    """Estimate distinct visitors per tumbling window in bounded memory by counting set bits in a hashed bitmap."""
    job = StreamJob(spark, config)
    events = watermark_bounded(job.read(BEHAVIOR_LINES), job.delay)
    bit_position = bitmap_position("user_id", bits, seed)
    job.write(
        VISITORS, window_bitmap_counts(events, has_behavior(VIEW), bit_position, size)
    )
    return job.run()


def visit_sessions(
    spark: SparkSession, config: StreamConfig, gap: str = shoppers.SESSION_GAP
) -> StreamJob:
    """Sessionize requests by IP address and user, emitting each session once it is idle for more than ``gap``."""
    job = StreamJob(spark, config)
    visitor_id = when(has_text("user_id"), col("user_id")).otherwise(ANONYMOUS)
    sessions = (
        watermark_bounded(job.read(ACCESS_LINES), job.delay)
        .withColumn("user_id", visitor_id)
        .groupBy("ip", "user_id", session_window(CLOCK, gap))
        .agg(
            F.min(epoch_ms()).alias("start_ms"),
            F.max(epoch_ms()).alias("end_ms"),
            count("ip").alias("requests"),
            count_if(is_get()).alias("gets"),
        )
    )
    job.write(VISITS, sessions.filter(col("requests") > 0))
    return job.run()


def dedupe_behavior(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Deduplicate behaviour events, emitting the first occurrence of each immediately.

    State is retained for the configured watermark delay; later rows go to `late_events_output`.
    """
    job = StreamJob(spark, config)
    events = CLEAN_BEHAVIOR.select(job.read_events(BEHAVIOR_LINES)).filter(
        all_not_null(EVENT_TIME)
    )
    flagged_events = running_counts(
        watermark_bounded(events, job.delay), [CLOCK, *events.columns]
    ).drop(CLOCK, "cnt")

    def write_batch(batch: MicroBatch) -> None:
        batch.emit(CLEAN_BEHAVIOR, batch.rows.filter("is_new"))
        # Spark drops rows at or before the watermark, so late rows are older than every aggregated row.
        min_counted_us = batch.measured["first_counted"]
        if min_counted_us != batch.measured["first_seen"]:
            late_events = (
                batch.rows
                if min_counted_us is None
                else batch.rows.filter(epoch_us() < min_counted_us)
            )
            batch.emit(
                late_events_output(job.feeds[0]),
                late_events.withColumn("seq", lit(None).cast("bigint")),
            )

    job.for_each_batch(
        flagged_events.unionByName(events, allowMissingColumns=True),
        write_batch,
        mode="update",
        first_seen=F.min(epoch_us()),
        first_counted=F.min(when(all_not_null("is_new"), epoch_us())),
    )
    return job.run()


def daily_visitors_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table that `daily_visitors` maintains in its output directory."""
    schema = "day date, category_id int, page_views bigint, visitors bigint"
    return VersionedTable(
        spark, join(output_dir, "daily_visitors"), schema, unix_date("day")
    )


def daily_visitors(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Upsert page view and exact distinct visitor counts per local day and category as events arrive."""
    job = StreamJob(spark, config)
    job.claim("daily_visitors")
    table = daily_visitors_table(spark, config.output)
    keys = ["day", "category_id"]
    # Count each view under its user ID, and under a null user ID for the category total.
    user_keys = array_distinct(array("user_id", lit(None)))
    views = filter_page_views(job.read_events(BEHAVIOR_LINES), "category_id")
    views = watermark_bounded(
        views.withColumn("user_id", explode(user_keys)), job.delay
    )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        aggregates = (
            F.max("page_views").alias("page_views"),
            F.sum("visitors").alias("visitors"),
        )
        return existing.unionByName(updates).groupBy(*keys).agg(*aggregates)

    def upsert_batch(batch: MicroBatch) -> None:
        daily_counts = batch.rows.withColumn("day", window_day())
        updates = daily_counts.groupBy(*keys).agg(
            F.max("cnt").alias("page_views"),
            count_if(col("is_new") & all_not_null("user_id")).alias("visitors"),
        )
        table.merge(updates, batch.name, merge_counts)

    counts = running_counts(views, [local_day_window(), "category_id", "user_id"])
    job.for_each_batch(counts, upsert_batch, mode="update")
    return job.run()
