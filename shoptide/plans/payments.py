"""Queries that reconcile payments with receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, window

from shoptide.analytics import payments
from shoptide.jobs import counts
from shoptide.jobs import payments as jobs
from shoptide.operators import windows
from shoptide.plans import sql
from shoptide.sources.feeds import ORDER_EVENTS, RECEIPTS
from shoptide.sources.logs import ORDER_LINES, RECEIPT_LINES
from shoptide.streaming.replay import replay

_PAYS = (
    "(SELECT * FROM order_events WHERE event_type = 'pay' AND event_time IS NOT NULL) p"
)
_RECEIPTS = "(SELECT * FROM receipts WHERE event_time IS NOT NULL) r"
_APART = "abs(epoch_us(p.event_time) - epoch_us(r.event_time))"
_FIT = f"p.tx_id = r.tx_id AND p.tx_id <> '' AND {_APART} <= 15000000"


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.build_ledger(
        ORDER_EVENTS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)
    )


def _one_to_one_sql(order_events: str, receipts: str) -> str:
    """Build recursive SQL that matches payments to receipts one-to-one.

    The query scans each transaction ID's rows in order, tracking whether the previous row was matched.
    """
    return f"""
    WITH RECURSIVE entries AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY tx_id) AS tx,
               row_number() OVER (PARTITION BY tx_id ORDER BY t, side, seq) AS place
        FROM (
            SELECT seq, tx_id, epoch_us(event_time) AS t, 'pay' AS side, order_id,
                   t // 1000 AS pay_ms
            FROM {order_events} WHERE event_type = 'pay'
            UNION ALL BY NAME
            SELECT seq, tx_id, epoch_us(event_time) AS t, 'receipt' AS side, pay_channel,
                   t // 1000 AS receipt_ms
            FROM {receipts}
        )
        WHERE t IS NOT NULL
    ),
    walk(tx, place, t, side, pairs) AS (
        SELECT tx, place, t, side, false FROM entries WHERE place = 1
        UNION ALL
        SELECT e.tx, e.place, e.t, e.side,
               coalesce(e.tx_id, '') <> '' AND NOT w.pairs AND e.side <> w.side
               AND e.t - w.t <= 15000000
        FROM walk w JOIN entries e ON e.tx = w.tx AND e.place = w.place + 1
    )
    SELECT tx_id, max(order_id) AS order_id, max(pay_ms) AS pay_ms, max(pay_channel) AS pay_channel,
           max(receipt_ms) AS receipt_ms,
           IF(count(*) = 2, 'matched', 'unmatched_' || max(walk.side)) AS status
    FROM entries JOIN walk USING (tx, place)
    GROUP BY tx_id, place - pairs::INT
    """


def tx_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment-receipt pairs that share a transaction ID and are at most 15 seconds apart."""
    return payments.matched_pairs(_load_ledger(spark, data_dir))


TX_MATCHED_SQL = f"""
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, order_id,
       {sql.epoch_ms("p.event_time")} AS pay_ms, pay_channel, {sql.epoch_ms("r.event_time")} AS receipt_ms
FROM {_PAYS} JOIN {_RECEIPTS} ON {_FIT}
"""


def tx_unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching receipt within 15 seconds."""
    return payments.unmatched_pays(_load_ledger(spark, data_dir))


TX_UNMATCHED_PAYS_SQL = f"""
SELECT seq AS pay_seq, tx_id, order_id, {sql.epoch_ms()} AS pay_ms
FROM {_PAYS} WHERE seq NOT IN (SELECT pay_seq FROM ({TX_MATCHED_SQL}))
"""


def tx_unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching payment within 15 seconds."""
    return payments.unmatched_receipts(_load_ledger(spark, data_dir))


TX_UNMATCHED_RECEIPTS_SQL = f"""
SELECT seq AS receipt_seq, tx_id, pay_channel, {sql.epoch_ms()} AS receipt_ms
FROM {_RECEIPTS} WHERE seq NOT IN (SELECT receipt_seq FROM ({TX_MATCHED_SQL}))
"""


def tx_pair_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments and receipts one-to-one, assigning each exactly one status."""
    return payments.reconcile_one_to_one(_load_ledger(spark, data_dir))


TX_PAIR_ONCE_SQL = _one_to_one_sql("order_events", "receipts")


def tx_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the receipt match rate per payment channel at several time tolerances."""
    return payments.tolerance_sweep(_load_ledger(spark, data_dir))


TX_TOLERANCE_SWEEP_SQL = f"""
WITH nearest AS (
    SELECT r.seq, pay_channel, min({_APART}) AS apart
    FROM {_RECEIPTS} LEFT JOIN {_PAYS} ON p.tx_id = r.tx_id AND p.tx_id <> ''
    WHERE pay_channel IS NOT NULL GROUP BY ALL
)
SELECT pay_channel, tolerance_s, count(*) AS receipt_count,
       count(*) FILTER (apart <= tolerance_s * 1000000) AS "matched",
       "matched" / receipt_count AS match_rate
FROM (SELECT *, unnest([5, 15, 60, 300, 3600]::BIGINT[]) AS tolerance_s FROM nearest)
GROUP BY 1, 2
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's settlement status with its payment and provider receipt."""
    return payments.order_settlement(
        ORDER_EVENTS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)
    )


ORDER_SETTLEMENT_SQL = f"""
SELECT p.seq AS create_seq, order_id,
       CASE WHEN p.event_time IS NULL THEN 'timed_out' WHEN r.seq IS NULL THEN 'unconfirmed'
            ELSE 'settled' END AS status,
       p.tx_id, {sql.epoch_ms("p.event_time")} AS pay_ms, pay_channel,
       {sql.epoch_ms("r.event_time")} AS receipt_ms
FROM (SELECT seq, order_id, paid_at AS event_time, paid_tx AS tx_id FROM {sql.order_creations()}) p
LEFT JOIN {_RECEIPTS} ON {_FIT}
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY {_APART}, r.seq) = 1
"""


def with_window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per payment channel and hourly window, keyed by window end."""
    receipts_df = RECEIPTS.load(spark, data_dir).dropna(subset=["pay_channel"])
    hourly_groups = receipts_df.groupBy(window("event_time", "1 hour"), "pay_channel")
    return windows.with_window_end(hourly_groups.agg(count(lit(1)).alias("cnt")))


WITH_WINDOW_END_SQL = f"""
SELECT {sql.tumbling(sql.HOUR)}, pay_channel, count(*) AS cnt
FROM {_RECEIPTS} WHERE pay_channel IS NOT NULL GROUP BY ALL
"""


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per payment channel and hour.

    Receipts are streamed in event-time order with no watermark delay.
    """
    output = replay(spark, counts.channel_receipts, data_dir, RECEIPTS, deliveries=2)
    return counts.channel_receipts.output.read(spark, output)


WATERMARK_ASCENDING_SQL = WITH_WINDOW_END_SQL


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw logs and reconcile payments and receipts one-to-one, keeping unmatched rows."""
    output = replay(spark, jobs.pair_payments, data_dir, ORDER_LINES, RECEIPT_LINES)
    return jobs.read_report(spark, output)


TX_RECONCILE_JOB_SQL = _one_to_one_sql(
    sql.valid_events("order_lines"), sql.valid_events("receipt_lines")
)


def stream_tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments and receipts and return all matches within 15 seconds, plus unmatched rows."""
    output = replay(spark, jobs.match_payments, data_dir, ORDER_EVENTS, RECEIPTS)
    return jobs.read_report(spark, output)


STREAM_TX_RECONCILE_SQL = f"""
SELECT tx_id, order_id, pay_ms, pay_channel, receipt_ms, status FROM (
    SELECT *, 'matched' AS status FROM ({TX_MATCHED_SQL})
    UNION ALL BY NAME SELECT *, 'unmatched_pay' AS status FROM ({TX_UNMATCHED_PAYS_SQL})
    UNION ALL BY NAME SELECT *, 'unmatched_receipt' AS status FROM ({TX_UNMATCHED_RECEIPTS_SQL})
)
"""
