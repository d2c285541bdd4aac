"""Reconciliation of the shop's payments against payment provider receipts.

A payment and a receipt match if they have the same non-empty transaction id and their event
times differ by at most the tolerance, in either direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from shoptide.analytics import orders
from shoptide.functions.events import has_text, all_not_null
from shoptide.functions.time import (
    elapsed_us,
    epoch_ms,
    epoch_us,
    floor_div,
    duration_to_us,
)
from shoptide.operators.filters import filter_pay_events
from shoptide.operators.skew import HotKeys, skew_join
from shoptide.operators.timeline import (
    KeyedTimeline,
    after,
    before,
    greatest,
    least,
    nearest,
)
from shoptide.sources.scratch import materialize

TOLERANCE = "15 seconds"

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"

_LEDGER_ORDER = ("event_time", "is_receipt", "seq")


def pay_entry() -> Column:
    """Build a ledger entry struct from an order event."""
    return _build_ledger_entry(False, col("order_id"), lit(None))


def receipt_entry() -> Column:
    """Build a ledger entry struct from a receipt."""
    return _build_ledger_entry(True, lit(None), col("pay_channel"))


def build_ledger(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into one ledger with an ``is_receipt`` flag.

    The functions below operate on the ledger so that both sides share one shuffle.
    """
    payments = _to_ledger_entries(filter_pay_events(order_events), pay_entry())
    return payments.unionByName(_to_ledger_entries(receipts, receipt_entry()))


def matched_pairs(
    ledger: DataFrame, tolerance: str = TOLERANCE, completed_after: Column | None = None
) -> DataFrame:
    """Return all matching payment-receipt pairs.

    If ``completed_after`` is set, keep only pairs whose later event is after that time.

    The join key includes a time bucket, so rows with a hot transaction id are compared only with
    rows close in time. The ledger is sampled once and scanned once, with or without skew.
    """
    tolerance_us = duration_to_us(tolerance)
    bucket_us = max(4 * tolerance_us, 1)
    margin_us = when(col("is_receipt"), tolerance_us).otherwise(0)
    buckets = sequence(
        floor_div(epoch_us() - margin_us, bucket_us),
        floor_div(epoch_us() + margin_us, bucket_us),
    )
    bucketed = ledger.filter(has_text("tx_id")).withColumn("bucket", explode(buckets))
    join_keys = ["tx_id", "bucket"]
    in_tolerance = F.abs(elapsed_us("paid", "received")) <= tolerance_us
    if HotKeys.find(bucketed, join_keys):
        payments, receipts = _split_ledger(materialize(bucketed), join_keys)
        # A hot bucket is mostly duplicates, so compare each receipt once per distinct payment time.
        pay_times = payments.select(*join_keys, "paid").distinct()
        pairs = skew_join(
            payments,
            skew_join(receipts, pay_times, join_keys).filter(in_tolerance),
            [*join_keys, "paid"],
        )
    else:
        payments, receipts = _split_ledger(bucketed, join_keys)
        pairs = receipts.join(payments, join_keys).filter(in_tolerance)
    if completed_after is not None:
        pairs = pairs.filter(F.greatest("paid", "received") > completed_after)
    return pairs.select(
        "pay_seq",
        "receipt_seq",
        "tx_id",
        "order_id",
        epoch_ms("paid").alias("pay_ms"),
        "pay_channel",
        epoch_ms("received").alias("receipt_ms"),
    )


def with_nearest_match_distance(ledger: DataFrame) -> DataFrame:
    """Add ``distance_us``, the time to the nearest opposite-side entry with the same id, if any."""
    event_time = col("event_time")
    is_receipt = col("is_receipt")
    pay_time = when(~is_receipt, event_time)
    receipt_time = when(is_receipt, event_time)
    prev_time = when(is_receipt, col("_last_pay")).otherwise(col("_last_receipt"))
    next_time = when(is_receipt, col("_next_pay")).otherwise(col("_next_receipt"))
    distance = when(
        has_text("tx_id"),
        F.least(elapsed_us(prev_time, event_time), elapsed_us(event_time, next_time)),
    )
    return (
        KeyedTimeline.of(ledger, ["tx_id"], _LEDGER_ORDER)
        .add(
            _last_pay=before(greatest(pay_time)),
            _last_receipt=before(greatest(receipt_time)),
            _next_pay=after(least(pay_time)),
            _next_receipt=after(least(receipt_time)),
        )
        .rows.select(*ledger.columns, distance.alias("distance_us"))
    )


def has_match(tolerance: str = TOLERANCE) -> Column:
    """True if a row from `with_nearest_match_distance` has a match within ``tolerance``."""
    return coalesce(col("distance_us") <= duration_to_us(tolerance), lit(False))


def unmatched_pays(ledger: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Return payments with no matching receipt."""
    unmatched = with_nearest_match_distance(ledger).filter(
        ~col("is_receipt") & ~has_match(tolerance)
    )
    return unmatched.select(
        col("seq").alias("pay_seq"), "tx_id", "order_id", epoch_ms().alias("pay_ms")
    )


def unmatched_receipts(ledger: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Return receipts with no matching payment."""
    unmatched = with_nearest_match_distance(ledger).filter(
        col("is_receipt") & ~has_match(tolerance)
    )
    return unmatched.select(
        col("seq").alias("receipt_seq"),
        "tx_id",
        "pay_channel",
        epoch_ms().alias("receipt_ms"),
    )


def tolerance_sweep(
    ledger: DataFrame, tolerances_s: Sequence[int] = (5, 15, 60, 300, 3600)
) -> DataFrame:
    """Compute the receipt match rate for each payment channel and tolerance."""
    tolerance_stats = [
        struct(
            lit(seconds).cast("bigint").alias("tolerance_s"),
            count(lit(1)).alias("receipt_count"),
            count_if(has_match(f"{seconds} seconds")).alias("matched"),
        )
        for seconds in tolerances_s
    ]
    return (
        with_nearest_match_distance(ledger)
        .filter(col("is_receipt") & all_not_null("pay_channel"))
        .groupBy("pay_channel")
        .agg(array(*tolerance_stats).alias("outcomes"))
        .select("pay_channel", inline("outcomes"))
        .withColumn("match_rate", col("matched") / col("receipt_count"))
    )


def pair_adjacent_entries(ledger: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Pair each entry one-to-one with the previous entry, if it matches and is still unpaired.

    Returns the later row of each pair, with the earlier row as ``partner``, and every unpaired
    row with a null partner. ``is_last`` marks the latest row for each transaction id.

    No iteration is needed. Adjacent matching entries form chains of alternating payments and
    receipts, and each chain is paired from its start. A row therefore completes a pair if and
    only if its side differs from that of its chain's first row.
    """
    is_receipt = col("is_receipt")
    prev_entry = col("_previous")
    next_entry = col("_following")

    def matches(other: Column) -> Column:
        in_tolerance = F.abs(
            elapsed_us(other["event_time"], "event_time")
        ) <= duration_to_us(tolerance)
        return coalesce(
            has_text("tx_id") & in_tolerance & (other["is_receipt"] != is_receipt),
            lit(False),
        )

    completes_pair = matches(prev_entry) & (col("_opening_side") != is_receipt)
    return (
        KeyedTimeline.of(ledger, ["tx_id"], _LEDGER_ORDER)
        .add(
            _following=after(nearest(struct("event_time", "is_receipt"))),
            _previous=before(
                nearest(struct("event_time", "is_receipt", "order_id", "pay_channel"))
            ),
        )
        .add(_opening_side=before(nearest(when(~matches(prev_entry), is_receipt))))
        .rows.filter(completes_pair | ~matches(next_entry))
        .select(
            *ledger.columns,
            when(completes_pair, prev_entry).alias("partner"),
            next_entry.isNull().alias("is_last"),
        )
    )


def to_unmatched_report(ledger: DataFrame) -> DataFrame:
    """Format ledger entries as unmatched rows of the reconciliation report."""
    return _build_report(ledger, lit(None), lit(None), lit(None).cast("timestamp"))


def to_reconciliation_report(paired: DataFrame) -> DataFrame:
    """Format the output of `pair_adjacent_entries` with both sides' columns and a ``status``."""
    partner = col("partner")
    return _build_report(
        paired, partner["order_id"], partner["pay_channel"], partner["event_time"]
    )


def reconcile_one_to_one(ledger: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Build the one-to-one reconciliation report, in which each payment and receipt appears once."""
    return to_reconciliation_report(pair_adjacent_entries(ledger, tolerance))


def order_settlement(
    order_events: DataFrame,
    receipts: DataFrame,
    within: str = orders.PAYMENT_TIMEOUT,
    tolerance: str = TOLERANCE,
) -> DataFrame:
    """Return each create event's status, on-time payment and that payment's nearest receipt."""
    # Each create event enters the ledger with its payment's transaction id and time, if paid.
    creates = orders.creates_with_pay(order_events, within, details=["tx_id"]).select(
        "seq",
        "order_id",
        col("follower.tx_id").alias("tx_id"),
        col("follower.event_time").alias("paid"),
        coalesce("follower.event_time", "event_time").alias("event_time"),
        lit(False).alias("is_receipt"),
    )
    # Rows without a transaction id never match, so they can be salted into separate groups.
    missing_id_salt = when(~has_text("tx_id"), col("seq"))
    ledger = materialize(creates).unionByName(
        _to_ledger_entries(receipts, receipt_entry()), allowMissingColumns=True
    )
    timeline = KeyedTimeline.of(
        ledger.withColumn("apart", missing_id_salt), ["tx_id", "apart"], _LEDGER_ORDER
    )
    receipt = col("receipt")
    status = when(col("paid").isNull(), "timed_out").when(
        receipt.isNull(), "unconfirmed"
    )
    return (
        _with_nearest_receipt(timeline, tolerance)
        .filter(~col("is_receipt"))
        .select(
            col("seq").alias("create_seq"),
            "order_id",
            status.otherwise("settled").alias("status"),
            "tx_id",
            epoch_ms("paid").alias("pay_ms"),
            receipt["pay_channel"].alias("pay_channel"),
            epoch_ms(receipt["event_time"]).alias("receipt_ms"),
        )
    )


def _split_ledger(
    ledger: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into payments and receipts that share only the ``join_keys`` columns."""
    seq, time = col("seq"), col("event_time")
    return (
        ledger.filter(~col("is_receipt")).select(
            *join_keys, seq.alias("pay_seq"), "order_id", time.alias("paid")
        ),
        ledger.filter("is_receipt").select(
            *join_keys, seq.alias("receipt_seq"), "pay_channel", time.alias("received")
        ),
    )


def _with_nearest_receipt(timeline: KeyedTimeline, tolerance: str) -> DataFrame:
    """Add the nearest matching ``receipt``, breaking ties by earliest arrival."""

    def build_candidate(tiebreaker: Column) -> Column:
        fields = struct(
            "event_time", tiebreaker.alias("preference"), "seq", "pay_channel"
        )
        return when(col("is_receipt") & has_text("tx_id"), fields)

    def score_candidate(column: str) -> Column:
        gap_us = F.abs(elapsed_us("event_time", f"{column}.event_time"))
        fields = (f"{column}.{field}" for field in ("seq", "event_time", "pay_channel"))
        return when(
            gap_us <= duration_to_us(tolerance), struct(gap_us.alias("gap"), *fields)
        )

    with_candidates = timeline.add(
        earlier=before(greatest(build_candidate(bitwise_not("seq")))),
        later=after(least(build_candidate(col("seq")))),
    )
    return with_candidates.rows.withColumn(
        "receipt", F.least(score_candidate("earlier"), score_candidate("later"))
    )


def _build_ledger_entry(
    is_receipt: bool, order_id: Column, pay_channel: Column
) -> Column:
    return struct(
        "seq",
        "tx_id",
        "event_time",
        lit(is_receipt).alias("is_receipt"),
        order_id.cast("bigint").alias("order_id"),
        pay_channel.cast("string").alias("pay_channel"),
    )


def _to_ledger_entries(df: DataFrame, entry: Column) -> DataFrame:
    return (
        df.filter(all_not_null("event_time"))
        .select(entry.alias("entry"))
        .select("entry.*")
    )


def _build_report(
    ledger: DataFrame,
    partner_order_id: Column,
    partner_channel: Column,
    partner_time: Column,
) -> DataFrame:
    """Build report rows from ledger entries and the columns of their paired entries."""
    is_receipt = col("is_receipt")
    event_time = col("event_time")
    status = when(partner_time.isNotNull(), MATCHED).when(is_receipt, UNMATCHED_RECEIPT)
    return ledger.select(
        "tx_id",
        coalesce("order_id", partner_order_id).alias("order_id"),
        epoch_ms(when(is_receipt, partner_time).otherwise(event_time)).alias("pay_ms"),
        coalesce("pay_channel", partner_channel).alias("pay_channel"),
        epoch_ms(when(is_receipt, event_time).otherwise(partner_time)).alias(
            "receipt_ms"
        ),
        status.otherwise(UNMATCHED_PAY).alias("status"),
    )
