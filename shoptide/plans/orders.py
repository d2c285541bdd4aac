"""Queries for order payment status and timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptide.analytics import orders
from shoptide.jobs import repairs, timeouts
from shoptide.operators import filters
from shoptide.plans import sql
from shoptide.sources.feeds import ORDER_EVENTS
from shoptide.sources.logs import ORDER_LINES
from shoptide.sources.scratch import new_workspace
from shoptide.sources.sinks import write_split
from shoptide.streaming.replay import replay


def _results_sql(events: str) -> str:
    return f"""
    SELECT order_id,
           IF(paid_at IS NULL, ({sql.epoch_ms()} + 900000)::VARCHAR || 'timeOut', 'succeed') AS result_msg
    FROM {sql.order_creations(events)}
    """


def filter_pay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order events to payments."""
    return filters.filter_pay_events(ORDER_EVENTS.load(spark, data_dir))


FILTER_PAY_EVENTS_SQL = "SELECT * FROM order_events WHERE event_type = 'pay'"


def orders_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order create events followed by a payment within 15 minutes."""
    return orders.orders_paid(ORDER_EVENTS.load(spark, data_dir))


ORDERS_PAID_SQL = f"""
SELECT seq AS create_seq, order_id, {sql.epoch_ms()} AS create_ms, {sql.epoch_ms("paid_at")} AS pay_ms
FROM {sql.order_creations()} WHERE paid_at IS NOT NULL
"""


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order create events with no payment within 15 minutes."""
    return orders.orders_timed_out(ORDER_EVENTS.load(spark, data_dir))


ORDERS_TIMED_OUT_SQL = f"""
SELECT seq AS create_seq, order_id, {sql.epoch_ms()} + 900000 AS deadline_ms
FROM {sql.order_creations()} WHERE paid_at IS NULL
"""


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result message per create event: success, or a timeout with its deadline."""
    return orders.order_results(ORDER_EVENTS.load(spark, data_dir))


ORDER_RESULTS_SQL = _results_sql("order_events")


def split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route order results to the ``paid`` and ``timed_out`` outputs in a single pass."""
    output_col = when(col("result_msg") == orders.SUCCEEDED, "paid").otherwise(
        "timed_out"
    )
    routed_df = order_results(spark, data_dir).withColumn("output", output_col)
    return write_split(
        routed_df, "output", (new_workspace(spark, "routed") / "orders").path
    )


SPLIT_OUTPUTS_SQL = f"""
SELECT *, IF(result_msg = 'succeed', 'paid', 'timed_out') AS output FROM ({ORDER_RESULTS_SQL})
"""


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no prior create event, duplicate charges and transaction IDs shared by orders."""
    return orders.payment_anomalies(ORDER_EVENTS.load(spark, data_dir))


PAYMENT_ANOMALIES_SQL = """
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) AS place
    FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL
),
pays AS (SELECT * FROM events WHERE event_type = 'pay'),
flagged AS (
    SELECT seq, order_id, tx_id,
           NOT EXISTS (FROM events e WHERE e.order_id = p.order_id AND e.place < p.place
                                       AND e.event_type = 'create') AS no_create,
           EXISTS (FROM pays e WHERE e.order_id = p.order_id AND e.place < p.place
                                 AND e.tx_id NOT IN ('', p.tx_id) AND p.tx_id <> '') AS second_charge,
           EXISTS (FROM pays e WHERE e.tx_id = p.tx_id AND e.tx_id <> ''
                                 AND e.order_id <> p.order_id) AS shared_tx
    FROM pays p
)
SELECT * FROM flagged WHERE no_create OR second_charge OR shared_tx
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return orders.open_order_backlog(ORDER_EVENTS.load(spark, data_dir))


OPEN_ORDER_BACKLOG_SQL = f"""
SELECT minute_us // 1000 AS minute_ms, count(*) AS waiting,
       max(minute_us - since) // 1000 AS oldest_wait_ms
FROM (
    SELECT *, (since // 60000000 + unnest(range(16))) * 60000000 AS minute_us
    FROM (SELECT epoch_us(event_time) AS since, epoch_us(paid_at) AS paid FROM {sql.order_creations()})
)
WHERE minute_us >= since AND minute_us < coalesce(paid, since + 900000000)
GROUP BY minute_us
"""


def approx_pay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the latency from order creation to payment."""
    return orders.pay_latency_percentiles(ORDER_EVENTS.load(spark, data_dir))


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order log and classify orders as paid within 15 minutes or timed out."""
    return timeouts.read_results(
        spark, replay(spark, timeouts.order_timeouts, data_dir, ORDER_LINES)
    )


ORDER_TIMEOUT_JOB_SQL = _results_sql(sql.valid_events("order_lines"))


def stream_order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed events and classify orders as paid within 15 minutes or timed out."""
    output = replay(spark, timeouts.order_timeouts, data_dir, ORDER_EVENTS)
    return timeouts.read_results(spark, output)


STREAM_ORDER_RESULTS_SQL = ORDER_RESULTS_SQL


def stream_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order events and compute the timeout rate per 10-minute window to detect outages."""
    output = replay(spark, timeouts.timeout_rate, data_dir, ORDER_EVENTS)
    return timeouts.TIMEOUT_RATE.read(spark, output)


STREAM_TIMEOUT_RATE_SQL = f"""
SELECT {sql.tumbling(10 * sql.MINUTE)}, count(*) AS creates,
       count(*) FILTER (paid_at IS NULL) AS timeouts, timeouts / creates AS timeout_rate
FROM {sql.order_creations()} GROUP BY 1
"""


def late_order_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status before and after applying late events.

    Events are streamed in arrival order with no watermark delay.
    """
    output = replay(
        spark,
        repairs.order_outcomes,
        data_dir,
        ORDER_EVENTS,
        deliveries=3,
        as_arrived=True,
    )
    return repairs.read_outcomes(spark, output)


LATE_ORDER_REPAIR_JOB_SQL = """
WITH events AS (
    SELECT *, event_time < max(event_time) OVER (ORDER BY seq) AS late
    FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL),
lateness AS (
    SELECT order_id, count(*) FILTER (late AND event_type IN ('create', 'pay')) AS late_events
    FROM events GROUP BY order_id)
SELECT c.seq AS create_seq, c.order_id,
    CASE WHEN c.late THEN 'missed' WHEN bool_or(NOT p.late) THEN 'paid' ELSE 'timed_out' END AS live_status,
    if(count(p.seq) > 0, 'paid', 'timed_out') AS final_status, late_events
FROM events c JOIN lateness USING (order_id)
LEFT JOIN (FROM events WHERE event_type = 'pay') p ON p.order_id = c.order_id
    AND (p.event_time, p.seq) > (c.event_time, c.seq) AND p.event_time < c.event_time + INTERVAL 900 SECONDS
WHERE c.event_type = 'create' GROUP BY c.seq, c.order_id, c.late, late_events
"""
