"""Streaming reconciliation of the order log (``source``) against receipts (``second_source``)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shoptide.analytics import payments
from shoptide.functions.events import is_pay, all_not_null
from shoptide.functions.time import EVENT_TIME, elapsed_us, duration_to_us
from shoptide.sources.logs import ORDER_LINES, RECEIPT_LINES
from shoptide.sources.sinks import Output, split_outputs
from shoptide.streaming.job import StreamConfig, StreamJob
from shoptide.streaming.ordered import (
    EventTimeInterval,
    watermark_source,
    for_each_interval,
    emit_in_event_time_order,
)

_REPORT_SCHEMA = (
    "tx_id string, order_id bigint, pay_ms bigint, pay_channel string, receipt_ms bigint,"
    " status string"
)
_UNMATCHED_STATUSES = (payments.UNMATCHED_PAY, payments.UNMATCHED_RECEIPT)

# One output per status: matched pairs, unmatched payments and unmatched receipts.
OUTPUTS = {
    status: Output(status, _REPORT_SCHEMA)
    for status in (payments.MATCHED, *_UNMATCHED_STATUSES)
}


def pair_payments(
    spark: SparkSession, config: StreamConfig, tolerance: str = payments.TOLERANCE
) -> StreamJob:
    """Match payments and receipts one-to-one, and report unmatched rows from both sides."""

    def process_interval(interval: EventTimeInterval) -> None:
        entries = interval.with_carried("waiting", interval.events)
        paired = interval.cache(payments.pair_adjacent_entries(entries, tolerance))
        # Only the latest row per transaction ID can still be matched.
        can_match = col("partner").isNull() & col("is_last")
        is_pending = can_match & (
            _event_age_us(interval.end) < duration_to_us(tolerance)
        )
        interval.carry("waiting", paired.filter(is_pending).select(*entries.columns))
        report = payments.to_reconciliation_report(paired.filter(~is_pending))
        for status, df in split_outputs(report, "status", list(OUTPUTS)).items():
            interval.emit(OUTPUTS[status], df)

    return _run_ledger_stream(StreamJob(spark, config), process_interval)


def match_payments(
    spark: SparkSession, config: StreamConfig, tolerance: str = payments.TOLERANCE
) -> StreamJob:
    """Report every payment-receipt match within ``tolerance`` (many-to-many), and every unmatched row."""
    tolerance_us = duration_to_us(tolerance)

    def process_interval(interval: EventTimeInterval) -> None:
        entries = interval.with_carried("recent", interval.events)
        pairs = payments.matched_pairs(
            entries, tolerance, completed_after=interval.start
        )
        interval.emit(
            OUTPUTS[payments.MATCHED], pairs.withColumn("status", lit(payments.MATCHED))
        )

        just_expired = (_event_age_us(interval.start) < tolerance_us) & (
            _event_age_us(interval.end) >= tolerance_us
        )
        unmatched = payments.with_nearest_match_distance(entries).filter(
            just_expired & ~payments.has_match(tolerance)
        )
        report = interval.cache(payments.to_unmatched_report(unmatched))
        for status, df in split_outputs(report, "status", _UNMATCHED_STATUSES).items():
            interval.emit(OUTPUTS[status], df)
        # Retain rows for twice the tolerance: an expired row may be the match for one still pending.
        interval.carry(
            "recent", entries.filter(_event_age_us(interval.end) < 2 * tolerance_us)
        )

    return _run_ledger_stream(StreamJob(spark, config), process_interval)


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the matched and unmatched rows written by either reconciliation job."""
    return reduce(
        DataFrame.unionByName,
        (output.read(spark, output_dir) for output in OUTPUTS.values()),
    )


def _event_age_us(as_of: Column) -> Column:
    return elapsed_us(EVENT_TIME, as_of)


def _run_ledger_stream(
    job: StreamJob, process_interval: Callable[[EventTimeInterval], None]
) -> StreamJob:
    """Process both logs in event-time order, using the slower log's watermark so neither runs ahead.

    Spark checkpoints only the global watermark, so after a restart it does not advance
    until each log has delivered a row.
    """
    if not job.config.second_source:
        raise ValueError("reconciliation needs the receipts as its second source")
    order_events = job.read(ORDER_LINES, with_invalid=True)
    receipts = job.read(RECEIPT_LINES, job.config.second_source, with_invalid=True)
    ordered_entries = emit_in_event_time_order(
        watermark_source(order_events, when(is_pay(), payments.pay_entry()), job.delay),
        watermark_source(
            receipts, when(all_not_null("seq"), payments.receipt_entry()), job.delay
        ),
    )
    for_each_interval(job, ordered_entries, process_interval)
    return job.run()
