"""Queries that load, validate and maintain warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import quality
from shoptide.jobs import ingest, traffic, warehouse
from shoptide.plans import sql
from shoptide.sources import feeds, logs
from shoptide.sources.loads import split_by_arrival_order
from shoptide.sources.scratch import new_workspace
from shoptide.streaming.replay import replay

_BACKFILL_LOADS = 3


def _ingest(spark: SparkSession, data_dir: str, log: logs.LogFormat) -> DataFrame:
    return ingest.ingest(
        spark, log, log.lines.path(data_dir), new_workspace(spark, "ingest").path
    )


def _backfill(rows: DataFrame, merge_fn: Callable[[DataFrame, str, str], None]) -> str:
    """Backfill a table from ``rows`` in incremental loads and return its path."""
    path = new_workspace(rows.sparkSession, "table").path
    for load_index, load_df in enumerate(split_by_arrival_order(rows, _BACKFILL_LOADS)):
        merge_fn(load_df, path, f"backfill-{load_index}")
    return path


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw behaviour log into a typed table, quarantining malformed lines."""
    return _ingest(spark, data_dir, logs.BEHAVIOR_LINES)


INGEST_USER_BEHAVIOR_SQL = f"SELECT * FROM {sql.valid_events('behavior_lines')}"


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw access log into a typed table, quarantining malformed lines."""
    return _ingest(spark, data_dir, logs.ACCESS_LINES)


INGEST_ACCESS_LOG_SQL = f"SELECT * FROM {sql.valid_events('access_lines')}"


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw ad click log into a typed table, quarantining malformed lines."""
    return _ingest(spark, data_dir, logs.AD_CLICK_LINES)


INGEST_AD_CLICKS_SQL = f"SELECT * FROM {sql.valid_events('ad_click_lines')}"


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw order log into a typed table, quarantining malformed lines."""
    return _ingest(spark, data_dir, logs.ORDER_LINES)


INGEST_ORDER_EVENTS_SQL = f"SELECT * FROM {sql.valid_events('order_lines')}"


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw receipt log into a typed table, quarantining malformed lines."""
    return _ingest(spark, data_dir, logs.RECEIPT_LINES)


INGEST_RECEIPTS_SQL = f"SELECT * FROM {sql.valid_events('receipt_lines')}"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all five raw logs and return them with their rejection reasons."""
    output_path = new_workspace(spark, "quarantine").path
    quarantined_dfs = [
        ingest.quarantine_bad_lines(log, log.lines.load(spark, data_dir), output_path)
        for log in logs.LOGS
    ]
    return reduce(DataFrame.unionByName, quarantined_dfs)


QUARANTINE_BAD_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, seq, line, reason FROM ({parsed_sql}) WHERE reason IS NOT NULL"
    for feed, parsed_sql in sql.PARSED_LOGS.items()
)


def stream_dedupe_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the behaviour stream, whose events may be logged or delivered more than once."""
    output_path = replay(spark, traffic.dedupe_behavior, data_dir, feeds.USER_BEHAVIOR)
    return traffic.CLEAN_BEHAVIOR.read(spark, output_path)


STREAM_DEDUPE_BEHAVIOR_SQL = """
SELECT DISTINCT * EXCLUDE (seq) FROM user_behavior WHERE event_time IS NOT NULL
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, duplicate events and time coverage for the six event tables."""
    return quality.feed_quality_report(
        {feed.name: feed.load(spark, data_dir) for feed in feeds.FEEDS}
    )


FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, count(*) AS row_count, count(*) - count(event_time) AS untimed_rows,
           count(*) - (SELECT count(*) FROM {feed.name} WHERE COLUMNS(*) IS NOT NULL)
               AS incomplete_rows,
           count(*) - (SELECT count(*) FROM (
               SELECT DISTINCT COLUMNS(lambda name: name <> 'seq') FROM {feed.name}
           )) AS repeated_rows,
           min({sql.epoch_ms()}) AS first_ms, max({sql.epoch_ms()}) AS last_ms
    FROM {feed.name}
    """ for feed in feeds.FEEDS)

_SEQUENCED = [feed for feed in feeds.FEEDS if feed is not feeds.MARKET_EVENTS]


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness in each log to help choose watermark delays for its streaming jobs."""
    return quality.feed_lateness_profile(
        {feed.name: feed.load(spark, data_dir) for feed in _SEQUENCED}
    )


FEED_LATENESS_PROFILE_SQL = " UNION ALL ".join(f"""
    (WITH lateness AS (
        SELECT max(epoch_us(event_time)) OVER (ORDER BY seq) - epoch_us(event_time) AS late_us
        FROM {feed.name} WHERE event_time IS NOT NULL
    )
    SELECT '{feed.name}' AS feed, delay_ms, (SELECT count(*) FROM lateness) AS timed_rows,
           (SELECT count(*) FROM lateness WHERE late_us > delay_ms * 1000) AS late_rows,
           (SELECT coalesce(max(late_us), 0) // 1000 FROM lateness) AS max_late_ms
    FROM (SELECT unnest([0, 100, 10000, 60000, 600000, 3600000]::BIGINT[]) AS delay_ms))
    """ for feed in _SEQUENCED)


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each order's current status by upserting incremental loads."""
    path = _backfill(
        feeds.ORDER_EVENTS.load(spark, data_dir), warehouse.merge_order_events
    )
    return warehouse.read_order_status(spark, path)


ORDER_STATUS_UPSERT_SQL = f"""
SELECT order_id, min({sql.epoch_ms()}) FILTER (event_type = 'create') AS create_ms,
       min({sql.epoch_ms()}) FILTER (event_type = 'pay') AS pay_ms,
       first(tx_id ORDER BY event_time, seq) FILTER (event_type = 'pay') AS tx_id,
       last(event_type ORDER BY event_time, seq) AS last_type, count(*) AS event_count,
       CASE WHEN create_ms IS NULL THEN 'no_create' WHEN pay_ms IS NULL THEN 'unpaid'
            WHEN pay_ms - create_ms < 900000 THEN 'paid' ELSE 'paid_late' END AS status
FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL GROUP BY order_id
"""


def item_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of hourly view, cart and buy counts per item by merging incremental loads."""
    path = _backfill(
        feeds.USER_BEHAVIOR.load(spark, data_dir), warehouse.merge_item_counts
    )
    return warehouse.item_counts_table(spark, path).read()


ITEM_COUNTS_MERGE_SQL = f"""
SELECT {sql.tumbling(sql.HOUR)}, item_id,
       count(DISTINCT seq) FILTER (behavior = 'pv') AS views,
       count(DISTINCT seq) FILTER (behavior = 'cart') AS carts,
       count(DISTINCT seq) FILTER (behavior = 'buy') AS buys
FROM user_behavior
WHERE behavior IN ('pv', 'cart', 'buy') AND item_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""


def hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly table of traffic, capped ad clicks, installs, order timeouts and receipts."""
    path = new_workspace(spark, "dashboard").path
    input_dfs = {
        feed.name: feed.load(spark, data_dir) for feed in warehouse.DASHBOARD_FEEDS
    }
    warehouse.refresh_dashboard(path=path, **input_dfs)
    return warehouse.dashboard_table(spark, path).read()


HOURLY_DASHBOARD_SQL = f"""
SELECT {sql.tumbling(sql.HOUR)}, count(*) FILTER (kind = 'view') AS page_views,
       count(DISTINCT user_id) AS visitors, count(*) FILTER (kind = 'click') AS passed_clicks,
       count(*) FILTER (kind = 'install') AS installs,
       count(*) FILTER (kind IN ('paid', 'timeout')) AS creates,
       count(*) FILTER (kind = 'timeout') AS timeouts,
       count(*) FILTER (kind = 'receipt') AS receipt_count
FROM (
    SELECT event_time, 'view' AS kind, user_id FROM {sql.views()}
    UNION ALL SELECT event_time, 'click', NULL FROM {sql.numbered_clicks()} WHERE click_no <= 100
    UNION ALL SELECT event_time, 'install', NULL FROM market_events WHERE behavior = 'install'
    UNION ALL SELECT event_time, IF(paid_at IS NULL, 'timeout', 'paid'), NULL FROM {sql.order_creations()}
    UNION ALL SELECT event_time, 'receipt', NULL FROM receipts
)
WHERE event_time IS NOT NULL GROUP BY 1
"""
