"""Common input filters for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptide.functions.events import (
    VIEW,
    has_behavior,
    channel_behavior,
    is_get,
    is_pay,
    all_not_null,
)


def filter_page_views(user_behavior: DataFrame, *required_cols: str) -> DataFrame:
    """Return item views with no nulls in ``required_cols``."""
    return user_behavior.filter(has_behavior(VIEW) & all_not_null(*required_cols))


def filter_get_requests(access_log: DataFrame, *required_cols: str) -> DataFrame:
    """Return GET requests, including those for static files, with no nulls in ``required_cols``."""
    return access_log.filter(is_get() & all_not_null(*required_cols))


def filter_pay_events(order_events: DataFrame, *required_cols: str) -> DataFrame:
    """Return payment events with no nulls in ``required_cols``."""
    return order_events.filter(is_pay() & all_not_null(*required_cols))


def channel_behavior_key(market_events: DataFrame) -> DataFrame:
    """Add ``channel_behavior``, the grouping key for marketing event counts."""
    return market_events.withColumn("channel_behavior", channel_behavior())
