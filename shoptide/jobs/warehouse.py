"""Incrementally maintained warehouse tables.

Each load is identified by a load ID. If none is given, it defaults to a fingerprint of the load's
rows, so reapplying a load is idempotent in both cases.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, zeroifnull

from shoptide.analytics import ads, orders, traffic
from shoptide.functions.events import (
    BUY,
    CART,
    VIEW,
    has_behavior,
    is_create,
    is_pay,
    all_not_null,
)
from shoptide.functions.time import (
    DAY_MS,
    epoch_ms,
    floor_div,
    duration_to_ms,
    tumbling_window_end,
)
from shoptide.sources.feeds import (
    AD_CLICKS,
    MARKET_EVENTS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from shoptide.sources.loads import content_fingerprint, drop_already_loaded
from shoptide.sources.tables import SummaryTable, VersionedTable

DASHBOARD_FEEDS = (USER_BEHAVIOR, AD_CLICKS, MARKET_EVENTS, ORDER_EVENTS, RECEIPTS)

_HOUR = "1 hour"
_ITEM_COUNTERS = {"views": VIEW, "carts": CART, "buys": BUY}


def window_day_partition() -> Column:
    """Return the partition expression for windowed tables: the UTC day of ``window_end``."""
    return floor_div(col("window_end"), DAY_MS)


def merge_order_events(
    order_events: DataFrame, path: str, load: str | None = None
) -> None:
    """Merge a load into the order state table. Loads may overlap or arrive out of order."""
    table = _order_table(order_events.sparkSession, path)
    load = load or content_fingerprint(order_events)
    if table.has(load):
        return
    events = drop_already_loaded(order_events, path, load, table.loads())
    events = events.filter(all_not_null("order_id", "event_time")).select(
        "order_id",
        when(is_create(), col("event_time")).alias("first_create"),
        when(is_pay(), struct("event_time", "seq", "tx_id")).alias("first_pay"),
        struct("event_time", "seq", "event_type").alias("last_event"),
        lit(1).alias("event_count"),
    )
    table.add(_summarise_orders(events), load)


def read_order_status(
    spark: SparkSession, path: str, within: str = orders.PAYMENT_TIMEOUT
) -> DataFrame:
    """Read each order's current status from the table maintained by `merge_order_events`."""
    create_ms = epoch_ms("first_create")
    pay_ms = epoch_ms("first_pay.event_time")
    status = (
        when(create_ms.isNull(), "no_create")
        .when(pay_ms.isNull(), "unpaid")
        .when(pay_ms - create_ms < duration_to_ms(within), "paid")
        .otherwise("paid_late")
    )
    state_df = _order_table(spark, path).read()
    return state_df.select(
        "order_id",
        create_ms.alias("create_ms"),
        pay_ms.alias("pay_ms"),
        col("first_pay.tx_id").alias("tx_id"),
        col("last_event.event_type").alias("last_type"),
        "event_count",
        status.alias("status"),
    )


def item_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by `merge_item_counts`."""
    schema = (
        "window_end bigint, item_id bigint, views bigint, carts bigint, buys bigint"
    )
    return VersionedTable(spark, path, schema, window_day_partition())


def merge_item_counts(
    user_behavior: DataFrame, path: str, load: str | None = None
) -> None:
    """Merge a load into the hourly per-item counts, updating past hours with late-arriving rows.

    Rows are deduplicated by ``seq`` across all loads.
    """
    table = item_counts_table(user_behavior.sparkSession, path)
    load = load or content_fingerprint(user_behavior)
    if table.has(load):
        return
    keys = ["window_end", "item_id"]
    counts_df = (
        drop_already_loaded(user_behavior, path, load, table.loads())
        .filter(col("behavior").isin(*_ITEM_COUNTERS.values()))
        .filter(all_not_null("item_id", "event_time"))
        .select("seq", tumbling_window_end(_HOUR), "item_id", "behavior")
        .distinct()
        .groupBy(*keys)
        .agg(
            *(
                count_if(has_behavior(behavior)).alias(name)
                for name, behavior in _ITEM_COUNTERS.items()
            )
        )
    )

    def sum_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _ITEM_COUNTERS)
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*totals)

    table.merge(counts_df, load, sum_counts)


def dashboard_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by `refresh_dashboard`."""
    schema = (
        "window_end bigint, page_views bigint, visitors bigint, passed_clicks bigint,"
        " installs bigint, creates bigint, timeouts bigint, receipt_count bigint"
    )
    return VersionedTable(spark, path, schema, window_day_partition())


def refresh_dashboard(
    user_behavior: DataFrame,
    ad_clicks: DataFrame,
    market_events: DataFrame,
    order_events: DataFrame,
    receipts: DataFrame,
    path: str,
) -> None:
    """Aggregate the key metrics of all feeds into one row per hour and upsert on ``window_end``."""

    def aggregate_hourly(rows: DataFrame, **metrics: Column) -> DataFrame:
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return (
            rows.filter(all_not_null("event_time"))
            .groupBy(tumbling_window_end(_HOUR))
            .agg(*agg_exprs)
        )

    count = F.count(lit(1))
    metric_dfs = [
        traffic.traffic_summary(user_behavior, _HOUR).withColumnRenamed(
            "unique_visitors", "visitors"
        ),
        aggregate_hourly(ads.cap_clicks_daily(ad_clicks), passed_clicks=count),
        aggregate_hourly(market_events.filter(has_behavior("install")), installs=count),
        aggregate_hourly(
            orders.creates_with_pay(order_events),
            creates=count,
            timeouts=count_if(~orders.is_paid()),
        ),
        aggregate_hourly(receipts, receipt_count=count),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.drop("window_end").columns
    )
    dashboard_table(user_behavior.sparkSession, path).upsert(
        combined_df.groupBy("window_end").agg(*totals), ["window_end"], uuid.uuid4().hex
    )


def _summarise_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.min("first_create").alias("first_create"),
        F.min("first_pay").alias("first_pay"),
        F.max("last_event").alias("last_event"),
        F.sum("event_count").alias("event_count"),
    )


def _order_table(spark: SparkSession, path: str) -> SummaryTable:
    schema = (
        "order_id bigint, first_create timestamp,"
        " first_pay struct<event_time:timestamp,seq:bigint,tx_id:string>,"
        " last_event struct<event_time:timestamp,seq:bigint,event_type:string>, event_count bigint"
    )
    return SummaryTable(spark, path, schema, _summarise_orders)
