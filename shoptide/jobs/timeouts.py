"""Streaming jobs that detect payment timeouts and abandoned carts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from shoptide.analytics import orders, shoppers
from shoptide.functions.events import (
    BUY,
    CART,
    has_behavior,
    is_create,
    is_pay,
    all_not_null,
)
from shoptide.functions.time import epoch_ms, tumbling_window_end
from shoptide.sources.logs import BEHAVIOR_LINES, ORDER_LINES
from shoptide.sources.sinks import Output
from shoptide.streaming.job import StreamConfig, StreamJob
from shoptide.streaming.ordered import (
    EventTimeInterval,
    watermark_source,
    for_each_interval,
    emit_in_event_time_order,
)

PAID = Output("paid", "order_id bigint, result_msg string")
TIMED_OUT = Output("timed_out", "order_id bigint, result_msg string")
TIMEOUT_RATE = Output(
    "timeout_rate",
    "window_end bigint, creates bigint, timeouts bigint, timeout_rate double",
)
ABANDONED_CARTS = Output(
    "abandoned_carts", "seq bigint, user_id bigint, item_id bigint, deadline_ms bigint"
)


def order_timeouts(
    spark: SparkSession, config: StreamConfig, within: str = orders.PAYMENT_TIMEOUT
) -> StreamJob:
    """Emit each created order when it is paid on time, or when its deadline passes."""

    def process_interval(interval: EventTimeInterval) -> None:
        resolved, _ = split_resolved_and_pending(
            interval, interval.events, partial(orders.creates_with_pay, within=within)
        )
        for output, condition in (
            (PAID, orders.is_paid()),
            (TIMED_OUT, ~orders.is_paid()),
        ):
            interval.emit(
                output,
                resolved.filter(condition).select("order_id", orders.result_message()),
            )

    return _run_order_stream(StreamJob(spark, config), process_interval)


def read_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the paid and timed-out orders written by `order_timeouts`."""
    return PAID.read(spark, output_dir).unionByName(TIMED_OUT.read(spark, output_dir))


def timeout_rate(
    spark: SparkSession,
    config: StreamConfig,
    within: str = orders.PAYMENT_TIMEOUT,
    size: str = "10 minutes",
) -> StreamJob:
    """Emit each window's order timeout rate once all of its orders are resolved."""

    def process_interval(interval: EventTimeInterval) -> None:
        resolved, pending = split_resolved_and_pending(
            interval, interval.events, partial(orders.creates_with_pay, within=within)
        )
        new_counts = resolved.groupBy(tumbling_window_end(size)).agg(
            count(lit(1)).alias("creates"),
            count_if(~orders.is_paid()).alias("timeouts"),
        )
        pending_windows = pending.select(
            tumbling_window_end(size), lit(True).alias("undecided")
        ).distinct()
        window_totals = interval.cache(
            interval.with_carried("open_windows", new_counts)
            .groupBy("window_end")
            .agg(F.sum("creates").alias("creates"), F.sum("timeouts").alias("timeouts"))
            .join(pending_windows, "window_end", "left")
        )
        is_final = (col("window_end") <= epoch_ms(interval.end)) & col(
            "undecided"
        ).isNull()
        rate = col("timeouts") / col("creates")
        interval.emit(
            TIMEOUT_RATE,
            window_totals.filter(is_final).withColumn("timeout_rate", rate),
        )
        interval.carry(
            "open_windows", window_totals.filter(~is_final).drop("undecided")
        )

    return _run_order_stream(StreamJob(spark, config), process_interval)


def cart_abandonment(
    spark: SparkSession, config: StreamConfig, within: str = shoppers.PURCHASE_TIMEOUT
) -> StreamJob:
    """Emit each item that was added to a cart but not purchased by its deadline."""

    def process_interval(interval: EventTimeInterval) -> None:
        resolved, _ = split_resolved_and_pending(
            interval,
            interval.events,
            partial(shoppers.carts_with_purchase, within=within),
        )
        abandoned = resolved.filter(col("follower").isNull())
        columns = {"seq": job.numeric_seq(), "deadline_ms": epoch_ms("deadline")}
        interval.emit(ABANDONED_CARTS, abandoned.withColumns(columns))

    job = StreamJob(spark, config)
    payload = when(
        (has_behavior(CART) | has_behavior(BUY)) & all_not_null("user_id", "item_id"),
        struct("seq", "user_id", "item_id", "behavior", "event_time"),
    )
    events = job.read(BEHAVIOR_LINES, with_invalid=True)
    for_each_interval(
        job,
        emit_in_event_time_order(watermark_source(events, payload, job.delay)),
        process_interval,
    )
    return job.run()


def _run_order_stream(
    job: StreamJob, process_interval: Callable[[EventTimeInterval], None]
) -> StreamJob:
    payload = when(
        (is_create() | is_pay()) & all_not_null("order_id"),
        struct("seq", "order_id", "event_type", "event_time"),
    )
    events = job.read(ORDER_LINES, with_invalid=True)
    for_each_interval(
        job,
        emit_in_event_time_order(watermark_source(events, payload, job.delay)),
        process_interval,
    )
    return job.run()


def split_resolved_and_pending(
    interval: EventTimeInterval,
    events: DataFrame,
    match_follow_ups: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split start events into resolved (matched or timed out) and pending, saving the pending ones as state."""
    start_events = interval.cache(
        match_follow_ups(interval.with_carried("waiting", events))
    )
    is_resolved = col("follower").isNotNull() | (col("deadline") <= interval.end)
    pending = start_events.filter(~is_resolved).select(*events.columns)
    interval.carry("waiting", pending)
    return start_events.filter(is_resolved), pending
