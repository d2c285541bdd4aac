"""Queries and models for individual shopper behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import baskets, shoppers
from shoptide.jobs import profiles, timeouts
from shoptide.models import forecast, propensity, recommendations, segments
from shoptide.plans import sql
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.logs import BEHAVIOR_LINES
from shoptide.streaming.replay import replay

_BASKETS = f"""
SELECT DISTINCT user_id, {sql.day()} AS day, item_id FROM user_behavior
WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shopper's events, splitting on inactivity gaps of more than 30 minutes."""
    return shoppers.user_sessions(USER_BEHAVIOR.load(spark, data_dir))


USER_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(event_time) AS t, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap
    FROM user_behavior WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY t) AS visit
    FROM gaps
)
SELECT user_id, min(t) // 1000 AS start_ms, max(t) // 1000 AS end_ms, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS item_count
FROM visits GROUP BY user_id, visit
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shoppers per item at each funnel stage: view, then add to cart, then purchase."""
    return shoppers.conversion_funnel(USER_BEHAVIOR.load(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
       count(DISTINCT b.user_id) AS buyers, buyers / viewers AS "conversion"
FROM (SELECT user_id, item_id, min(event_time) AS event_time FROM {sql.views()} GROUP BY ALL) v
LEFT JOIN (FROM user_behavior WHERE behavior = 'cart') c
       ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.event_time >= v.event_time
LEFT JOIN (FROM user_behavior WHERE behavior = 'buy') b
       ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.event_time >= c.event_time
WHERE v.user_id IS NOT NULL AND v.item_id IS NOT NULL
GROUP BY v.item_id
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first-seen date."""
    return shoppers.retention_cohorts(USER_BEHAVIOR.load(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH days AS (
    SELECT user_id, {sql.day()} AS day, min(day) OVER (PARTITION BY user_id) AS cohort_day
    FROM {sql.views()} WHERE user_id IS NOT NULL
)
SELECT cohort_day, (day - cohort_day)::INT AS day_offset, count(DISTINCT user_id) AS users,
       cohort_size, users / cohort_size AS retention
FROM days
JOIN (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM days GROUP BY 1) USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten co-purchased items (same shopper, same day)."""
    return baskets.items_bought_together(USER_BEHAVIOR.load(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS ({_BASKETS})
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS row_num
FROM bought a JOIN bought b USING (user_id, day)
WHERE a.item_id <> b.item_id GROUP BY 1, 2 QUALIFY row_num <= 10
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more items in shoppers' daily baskets."""
    return baskets.frequent_baskets(USER_BEHAVIOR.load(spark, data_dir))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE bought AS (
    SELECT *, count(DISTINCT (user_id, day)) OVER () AS total FROM ({_BASKETS})
),
held(item_ids, user_id, day, total) AS (
    SELECT [item_id], user_id, day, total FROM bought
    UNION ALL
    SELECT list_append(item_ids, item_id), user_id, day, total
    FROM held JOIN bought USING (user_id, day, total)
    WHERE item_id > item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= greatest(3, total / 10000)
)
SELECT item_ids, count(*) AS baskets, count(*) / total AS support
FROM held WHERE len(item_ids) > 1 GROUP BY item_ids, total
"""


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour events and detect cart additions with no purchase within 15 minutes."""
    output = replay(spark, timeouts.cart_abandonment, data_dir, USER_BEHAVIOR)
    return timeouts.ABANDONED_CARTS.read(spark, output)


STREAM_CART_ABANDONMENT_SQL = f"""
SELECT DISTINCT seq, user_id, item_id, {sql.epoch_ms()} + 900000 AS deadline_ms
FROM user_behavior c
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      FROM user_behavior b
      WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
        AND epoch_us(b.event_time) - epoch_us(c.event_time) BETWEEN 0 AND 899999999
  )
"""


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per shopper, training on all but the last day."""
    history_df = recommendations.before_last_day(USER_BEHAVIOR.load(spark, data_dir))
    return recommendations.recommend(history_df)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shopper's purchase probability for the last day, training on earlier days."""
    return propensity.purchase_propensity(USER_BEHAVIOR.load(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by view, favourite, cart and purchase activity."""
    return segments.shopper_segments(USER_BEHAVIOR.load(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly page views per category from earlier days."""
    return forecast.traffic_forecast(USER_BEHAVIOR.load(spark, data_dir))


def shopper_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap shopper profiles from historical events, then apply streaming updates from the raw log."""
    job = partial(profiles.shopper_profiles, history=USER_BEHAVIOR.path(data_dir))
    return profiles.read_profiles(spark, replay(spark, job, data_dir, BEHAVIOR_LINES))


SHOPPER_PROFILE_JOB_SQL = f"""
WITH events AS (
    SELECT DISTINCT * FROM user_behavior WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    UNION ALL BY NAME FROM {sql.valid_events(BEHAVIOR_LINES.name)}),
favourites AS (
    SELECT user_id, category_id AS top_category_id FROM events
    WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1)
SELECT user_id, min({sql.epoch_ms()}) AS first_ms, max({sql.epoch_ms()}) AS last_ms, count(DISTINCT {sql.day()}) AS active_days,
    count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys, top_category_id
FROM events LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_category_id
"""
