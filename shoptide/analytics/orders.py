"""Order payment analytics: timeouts, backlog, anomalies and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    when,
)

from shoptide.functions.events import (
    EVENT_ORDER,
    has_text,
    is_create,
    is_pay,
    all_not_null,
)
from shoptide.functions.time import (
    elapsed_ms,
    epoch_ms,
    epoch_us,
    floor_div,
    floor_to_multiple,
    local_day,
    duration_to_us,
)
from shoptide.operators.sequences import followed_by
from shoptide.operators.skew import skew_join
from shoptide.operators.timeline import KeyedTimeline, after, before, greatest, least

PAYMENT_TIMEOUT = "15 minutes"

# The result messages that consumers of the order report expect.
SUCCEEDED = "succeed"
TIMED_OUT_SUFFIX = "timeOut"


def creates_with_pay(
    order_events: DataFrame, within: str = PAYMENT_TIMEOUT, details: Sequence[str] = ()
) -> DataFrame:
    """Return each create event with its ``deadline`` and its on-time payment, if any, as ``follower``."""
    events = _filter_valid_order_events(order_events)
    return followed_by(
        events, ["order_id"], is_create(), is_pay(), within, details=details
    )


def is_paid() -> Column:
    """Check whether a `creates_with_pay` row was paid on time."""
    return col("follower").isNotNull()


def result_message() -> Column:
    """Build the result message for a `creates_with_pay` row. Timeout messages include the deadline."""
    timeout_message = concat(epoch_ms("deadline").cast("string"), lit(TIMED_OUT_SUFFIX))
    return when(is_paid(), SUCCEEDED).otherwise(timeout_message).alias("result_msg")


def order_results(order_events: DataFrame, within: str = PAYMENT_TIMEOUT) -> DataFrame:
    """Return the payment result for each create event: ``order_id, result_msg``."""
    return creates_with_pay(order_events, within).select("order_id", result_message())


def orders_paid(order_events: DataFrame, within: str = PAYMENT_TIMEOUT) -> DataFrame:
    """Return create events that were paid on time, with their creation and payment times."""
    paid_orders = creates_with_pay(order_events, within).filter(is_paid())
    return paid_orders.select(
        col("seq").alias("create_seq"),
        "order_id",
        epoch_ms().alias("create_ms"),
        epoch_ms("follower.event_time").alias("pay_ms"),
    )


def orders_timed_out(
    order_events: DataFrame, within: str = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return create events that were paid late or never paid, with the missed deadline."""
    timed_out_orders = creates_with_pay(order_events, within).filter(~is_paid())
    return timed_out_orders.select(
        col("seq").alias("create_seq"),
        "order_id",
        epoch_ms("deadline").alias("deadline_ms"),
    )


def open_order_backlog(
    order_events: DataFrame, within: str = PAYMENT_TIMEOUT
) -> DataFrame:
    """Count create events awaiting payment at the start of each minute, with the longest wait."""
    minute_us = duration_to_us("1 minute")
    wait_end_us = epoch_us(coalesce("follower.event_time", "deadline"))
    return (
        creates_with_pay(order_events, within)
        .groupBy(
            floor_to_multiple(epoch_us() + minute_us - 1, minute_us).alias("first"),
            floor_to_multiple(wait_end_us - 1, minute_us).alias("last"),
        )
        .agg(count(lit(1)).alias("creates"), F.min(epoch_us()).alias("since"))
        .filter(col("first") <= col("last"))
        .withColumn("at", explode(sequence("first", "last", lit(minute_us))))
        .groupBy(floor_div(col("at"), 1_000).alias("minute_ms"))
        .agg(
            F.sum("creates").alias("waiting"),
            floor_div(F.max(col("at") - col("since")), 1_000).alias("oldest_wait_ms"),
        )
    )


def payment_anomalies(order_events: DataFrame) -> DataFrame:
    """Find payments with no prior create event, double charges, and transactions shared across orders."""
    events = _filter_valid_order_events(order_events).filter(is_create() | is_pay())
    events = events.withColumn(
        "charge", when(is_pay() & has_text("tx_id"), col("tx_id"))
    )
    charge = col("charge")
    shared_transactions = (
        events.filter(charge.isNotNull())
        .groupBy("charge")
        .agg((F.min("order_id") != F.max("order_id")).alias("shared_tx"))
        .filter("shared_tx")
    )
    # Some earlier transaction id differs from this one if and only if their min or max does.
    payments = (
        KeyedTimeline.of(events, ["order_id"], EVENT_ORDER)
        .add(
            created=before(greatest(is_create())),
            low=before(least(charge)),
            high=before(greatest(charge)),
        )
        .rows.filter(is_pay())
        .withColumn("no_create", ~coalesce("created", lit(False)))
        .withColumn("second_charge", (col("low") != charge) | (col("high") != charge))
    )
    flag_cols = ["no_create", "second_charge", "shared_tx"]
    return (
        skew_join(
            payments,
            shared_transactions,
            ["charge"],
            "left",
            sample_from=events.filter(is_pay()),
        )
        .fillna(False, flag_cols)
        .filter(F.greatest(*flag_cols))
        .select("seq", "order_id", "tx_id", *flag_cols)
    )


def pay_latency_percentiles(
    order_events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute the p50, p90 and p99 latency from order creation to payment per local day.

    Each order is counted once, from its first create event to the next payment, regardless of the
    timeout. Percentiles have a relative rank error of at most ``1 / accuracy``.
    """
    events = (
        _filter_valid_order_events(order_events)
        .filter(is_create() | is_pay())
        .withColumn("is_pay", is_pay())
    )
    paid_orders = (
        KeyedTimeline.of(events, ["order_id"], ["event_time", "is_pay", "seq"])
        .add(paid=after(least(when(is_pay(), col("event_time")))))
        .rows.filter(is_create() & all_not_null("paid"))
        .groupBy("order_id")
        .agg(F.min("event_time").alias("created"), F.min("paid").alias("paid"))
    )
    percentiles = percentile_approx(
        elapsed_ms("created", "paid"), [0.5, 0.9, 0.99], accuracy
    )
    return paid_orders.groupBy(local_day("created").alias("day")).agg(
        count(lit(1)).alias("paid_orders"),
        *(
            percentiles[i].alias(name)
            for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
        ),
    )


def _filter_valid_order_events(order_events: DataFrame) -> DataFrame:
    return order_events.filter(all_not_null("order_id", "event_time"))
