"""Order timeouts that are emitted without waiting for late events, and corrected when those arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when, zeroifnull

from shoptide.analytics import orders
from shoptide.functions.events import is_create, is_pay, all_not_null
from shoptide.functions.time import EVENT_TIME
from shoptide.jobs.timeouts import split_resolved_and_pending
from shoptide.operators.skew import broadcast_join_if_small
from shoptide.operators.timeline import KeyedTimeline, before, greatest
from shoptide.sources.feeds import ORDER_EVENTS
from shoptide.sources.loads import content_fingerprint
from shoptide.sources.scratch import materialize_with_metrics, temporary_steps
from shoptide.sources.sinks import Output
from shoptide.streaming.job import StreamConfig, StreamJob
from shoptide.streaming.ordered import (
    EventTimeInterval,
    for_each_interval,
    late_events_output,
    emit_immediately,
)

PAID = "paid"
TIMED_OUT = "timed_out"
MISSED = "missed"

_OUTCOME_SCHEMA = "create_seq bigint, order_id bigint, status string"
LIVE_OUTCOMES = Output("live_outcomes", _OUTCOME_SCHEMA)
CORRECTIONS = Output("corrections", _OUTCOME_SCHEMA)
LATE_EVENTS = late_events_output(ORDER_EVENTS)


def order_outcomes(
    spark: SparkSession, config: StreamConfig, within: str = orders.PAYMENT_TIMEOUT
) -> StreamJob:
    """Process ingested order events immediately, divert late ones, and correct the outcomes they affect.

    An event is late if one with a later event time arrived before it. A run-to-completion job calls
    `repair_outcomes` at the end; for a continuously running job, call it separately on a schedule.
    """

    def process_interval(interval: EventTimeInterval) -> None:
        with_max_time = (
            KeyedTimeline.of(interval.events, [], ["seq"])
            .add(latest=before(greatest(col(EVENT_TIME))))
            .rows
        )
        events = interval.cache(with_max_time.filter(is_create() | is_pay()))
        is_late = col(EVENT_TIME) < F.greatest("latest", interval.start)
        interval.emit(LATE_EVENTS, events.filter(is_late))
        on_time_events = events.filter(~is_late).select(
            "seq", "order_id", "event_type", EVENT_TIME
        )
        resolved, _ = split_resolved_and_pending(
            interval, on_time_events, lambda df: orders.creates_with_pay(df, within)
        )
        interval.emit(LIVE_OUTCOMES, _to_outcomes(resolved))

    job = StreamJob(spark, config)
    # Keep the end-of-input sentinel row, which has a null ``order_id`` and ``seq``.
    events = job.read(ORDER_EVENTS).filter(
        all_not_null("order_id", EVENT_TIME) | ~all_not_null("seq")
    )
    for_each_interval(
        job,
        emit_immediately(events, when(all_not_null("seq"), struct(*events.columns))),
        process_interval,
    )
    job.run()
    if not config.interval:
        source_events = spark.read.schema(ORDER_EVENTS.schema).parquet(
            config.source, recursiveFileLookup=True
        )
        repair_outcomes(source_events, config.output, within, config.end_of_input)
    return job


def repair_outcomes(
    order_events: DataFrame,
    output_dir: str,
    within: str = orders.PAYMENT_TIMEOUT,
    end_of_input: bool = False,
) -> None:
    """Recompute outcomes for orders with late events, and append any not already reported as corrections."""
    spark = order_events.sparkSession
    with temporary_steps():
        late_events = LATE_EVENTS.read(spark, output_dir)
        affected_ids = late_events.select("order_id").distinct()
        creates = orders.creates_with_pay(
            broadcast_join_if_small(order_events, affected_ids, ["order_id"], "semi"),
            within,
        )
        if not end_of_input:
            max_event_time = (
                order_events.filter(all_not_null("order_id"))
                .agg(F.max(EVENT_TIME))
                .scalar()
            )
            creates = creates.filter(
                orders.is_paid() | (col("deadline") <= max_event_time)
            )
        late_creates = late_events.filter(is_create()).select(
            col("seq").alias("create_seq")
        )
        reported = broadcast_join_if_small(
            _read_reported_outcomes(spark, output_dir),
            affected_ids,
            ["order_id"],
            "semi",
        ).select("create_seq", "status")
        # Skip on-time create events with no outcome yet; the streaming job will resolve them.
        recomputed = _to_outcomes(creates).join(
            late_creates.union(reported.select("create_seq")), "create_seq", "semi"
        )
        corrections, metrics = materialize_with_metrics(
            recomputed.join(reported, ["create_seq", "status"], "anti")
        )
        if metrics["rows"]:
            CORRECTIONS.append(
                corrections, output_dir, content_fingerprint(corrections)
            )


def read_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each create event's ``live_status`` and ``final_status``, and its order's ``late_events`` count."""
    statuses = (
        _read_reported_outcomes(spark, output_dir)
        .groupBy("create_seq", "order_id")
        .agg(
            coalesce(F.max(when(col("is_live"), col("status"))), lit(MISSED)).alias(
                "live_status"
            ),
            when(bool_or(col("status") == PAID), PAID)
            .otherwise(TIMED_OUT)
            .alias("final_status"),
        )
    )
    late_counts = LATE_EVENTS.read(spark, output_dir).groupBy("order_id").count()
    with_late_counts = broadcast_join_if_small(
        statuses, late_counts, ["order_id"], "left"
    )
    return with_late_counts.select(
        *statuses.columns, zeroifnull("count").alias("late_events")
    )


def _to_outcomes(creates: DataFrame) -> DataFrame:
    status = when(orders.is_paid(), PAID).otherwise(TIMED_OUT)
    return creates.select(
        col("seq").alias("create_seq"), "order_id", status.alias("status")
    )


def _read_reported_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    live_outcomes = LIVE_OUTCOMES.read(spark, output_dir).withColumn(
        "is_live", lit(True)
    )
    return live_outcomes.unionByName(
        CORRECTIONS.read(spark, output_dir).withColumn("is_live", lit(False))
    )
