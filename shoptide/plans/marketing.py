"""Queries for ad clicks and app marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import ads, channels, communities
from shoptide.jobs import counts
from shoptide.jobs import marketing as jobs
from shoptide.models import click_risk
from shoptide.operators import filters
from shoptide.plans import sql
from shoptide.sources.feeds import AD_CLICKS, MARKET_EVENTS, USER_BEHAVIOR
from shoptide.sources.logs import AD_CLICK_LINES
from shoptide.sources.scratch import new_workspace
from shoptide.sources.sinks import write_split
from shoptide.streaming.replay import replay


def _per_province_sql(clicks: str) -> str:
    return f"""
    SELECT {sql.tumbling(10 * sql.MINUTE)}, province, count(*) AS cnt
    FROM {clicks} WHERE province IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """


def _capped_clicks_sql(clicks: str = "ad_clicks") -> str:
    return f"(SELECT * FROM {sql.numbered_clicks(clicks)} WHERE click_no <= 100)"


def cap_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first 100 ad clicks across the entire log."""
    return ads.cap_clicks(AD_CLICKS.load(spark, data_dir))


CAP_CLICKS_SQL = f"""
SELECT * EXCLUDE (day, click_no, total)
FROM {sql.numbered_clicks(per="user_id")} WHERE click_no <= 100
"""


def cap_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily cap of 100 and route each click to the passed, warning or dropped output."""
    tagged_df = ads.tag_clicks_daily(AD_CLICKS.load(spark, data_dir))
    return write_split(
        tagged_df, "tag", (new_workspace(spark, "capped") / "clicks").path
    )


CAP_CLICKS_DAILY_SQL = f"""
SELECT * EXCLUDE (total),
       CASE WHEN click_no <= 100 THEN 'passed' WHEN click_no = 101 THEN 'warning'
            ELSE 'dropped' END AS tag
FROM {sql.numbered_clicks()}
"""


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning for each user and day with more than 100 ad clicks."""
    return ads.blacklist_warnings(AD_CLICKS.load(spark, data_dir))


BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, day, ad_id, seq AS warned_seq, event_time AS warned_at, 'warning' AS msg,
       total AS click_count
FROM {sql.numbered_clicks()} WHERE click_no = 101
"""


def blacklist_warnings_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning for each user, ad and day with more than 100 clicks."""
    return ads.blacklist_warnings(
        AD_CLICKS.load(spark, data_dir), keys=["user_id", "ad_id"]
    )


BLACKLIST_WARNINGS_PER_AD_SQL = f"""
SELECT user_id, ad_id, day, seq AS warned_seq, event_time AS warned_at, 'warning' AS msg,
       total AS click_count
FROM {sql.numbered_clicks(per="user_id, ad_id, day")} WHERE click_no = 101 AND ad_id IS NOT NULL
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province and ten-minute window, capping each user at 100 across the entire log."""
    return ads.ad_clicks_by_province(cap_clicks(spark, data_dir))


AD_CLICKS_BY_PROVINCE_SQL = _per_province_sql(f"({CAP_CLICKS_SQL})")


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks blocked by the cap and clicks from blacklisted users, per ad and day."""
    return ads.ad_fraud_impact(AD_CLICKS.load(spark, data_dir))


AD_FRAUD_IMPACT_SQL = f"""
SELECT ad_id, day, count(*) AS click_count, count(*) FILTER (click_no > 100) AS blocked,
       count(*) FILTER (total > 100) AS suspect,
       count(DISTINCT user_id) FILTER (total > 100) AS blacklisted_users,
       blocked / click_count AS blocked_share
FROM {sql.numbered_clicks()} WHERE ad_id IS NOT NULL GROUP BY ad_id, day
"""


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily capped ad clicks and exact distinct users by city, by province and overall."""
    return ads.ad_geo_rollup(AD_CLICKS.load(spark, data_dir))


AD_GEO_ROLLUP_SQL = f"""
SELECT day, CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
            ELSE 'all' END AS level,
       province, city, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM (
    SELECT day, user_id, coalesce(province, '') AS province, coalesce(city, '') AS city
    FROM {_capped_clicks_sql()}
)
GROUP BY day, ROLLUP (province, city)
"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last legitimate ad click in the preceding 24 hours."""
    return ads.ad_purchase_attribution(
        USER_BEHAVIOR.load(spark, data_dir), AD_CLICKS.load(spark, data_dir)
    )


AD_PURCHASE_ATTRIBUTION_SQL = f"""
SELECT b.seq, b.user_id, b.item_id, c.seq AS click_seq, c.ad_id,
       (epoch_us(b.event_time) - epoch_us(c.event_time)) // 1000 AS lag_ms
FROM user_behavior b LEFT JOIN {_capped_clicks_sql()} c ON c.user_id = b.user_id
 AND epoch_us(b.event_time) - epoch_us(c.event_time) BETWEEN 0 AND 86399999999
WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL AND b.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.event_time DESC, c.seq DESC) = 1
"""


def click_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that repeatedly click the same ad in the same second."""
    return communities.click_fraud_rings(AD_CLICKS.load(spark, data_dir))


CLICK_FRAUD_RINGS_SQL = """
WITH RECURSIVE slots AS (
    SELECT DISTINCT user_id, ad_id, epoch_us(event_time) // 1000000 AS at_second FROM ad_clicks
),
linked AS (
    SELECT a.user_id, b.user_id AS other
    FROM slots a JOIN slots b USING (ad_id, at_second)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3
),
reaches(user_id, other) AS (
    SELECT user_id, user_id FROM linked
    UNION
    SELECT r.user_id, l.other FROM reaches r JOIN linked l ON l.user_id = r.other
)
SELECT user_id, ring_id, ring_size, links
FROM (SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reaches GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS links FROM linked GROUP BY user_id) USING (user_id)
"""


def early_blacklist_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a user's probability of exceeding the cap from their first ten ad clicks of the day."""
    return click_risk.early_blacklist_risk(AD_CLICKS.load(spark, data_dir))


def click_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each user's ad clicks are relative to their shopping activity."""
    return click_risk.click_anomaly_scores(
        AD_CLICKS.load(spark, data_dir), USER_BEHAVIOR.load(spark, data_dir)
    )


def ad_click_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw click log and count clicks within the daily cap per province and ten-minute window."""
    return jobs.PROVINCE_COUNTS.read(
        spark, replay(spark, jobs.ad_clicks, data_dir, AD_CLICK_LINES)
    )


AD_CLICK_JOB_SQL = _per_province_sql(
    _capped_clicks_sql(sql.valid_events("ad_click_lines"))
)


def stream_blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ad clicks and emit a warning when a user exceeds 100 in a local day."""
    return jobs.WARNINGS.read(
        spark, replay(spark, jobs.blacklist_warnings, data_dir, AD_CLICKS)
    )


STREAM_BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, day, ad_id, warned_at, msg FROM ({BLACKLIST_WARNINGS_SQL})
"""


def stream_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uncapped ad click counts per province and ten-minute window, to compare with capped counts."""
    output = replay(spark, counts.uncapped_province_clicks, data_dir, AD_CLICKS)
    return counts.uncapped_province_clicks.output.read(spark, output)


STREAM_TUMBLING_COUNTS_SQL = _per_province_sql("ad_clicks")


def stream_approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream click counts and approximate distinct users per ad and local day."""
    return jobs.AD_REACH.read(spark, replay(spark, jobs.ad_reach, data_dir, AD_CLICKS))


def channel_behavior_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the composite channel and behaviour grouping key to the marketing events."""
    return filters.channel_behavior_key(MARKET_EVENTS.load(spark, data_dir))


CHANNEL_BEHAVIOR_KEY_SQL = """
SELECT *, channel || '_' || behavior AS channel_behavior FROM market_events
"""


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behaviour over a ten-minute window sliding every ten seconds."""
    return channels.channel_behavior_counts(MARKET_EVENTS.load(spark, data_dir))


CHANNEL_BEHAVIOR_COUNTS_SQL = f"""
WITH keyed AS ({CHANNEL_BEHAVIOR_KEY_SQL})
SELECT channel_behavior, cnt, window_end
FROM ({sql.sliding_counts("keyed", "channel_behavior", 10 * sql.MINUTE, 10 * sql.SECOND)})
"""


def channel_marketing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event counts per marketing channel and behaviour for the last ten minutes, every ten seconds."""
    output = replay(spark, jobs.channel_counts, data_dir, MARKET_EVENTS)
    return jobs.CHANNEL_COUNTS.read(spark, output)


CHANNEL_MARKETING_JOB_SQL = CHANNEL_BEHAVIOR_COUNTS_SQL


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct devices that view, download, install and uninstall, per day and channel."""
    return channels.channel_funnel(MARKET_EVENTS.load(spark, data_dir))


CHANNEL_FUNNEL_SQL = f"""
SELECT {sql.day()} AS day, channel,
       count(DISTINCT user_id) FILTER (behavior = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (behavior = 'download') AS downloaders,
       count(DISTINCT user_id) FILTER (behavior = 'install') AS installers,
       count(DISTINCT user_id) FILTER (behavior = 'uninstall') AS uninstallers,
       installers / nullif(viewers, 0) AS install_rate
FROM market_events WHERE user_id <> '' AND channel IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-touch and last-touch channels for each device's install, and its uninstall time."""
    return channels.install_attribution(MARKET_EVENTS.load(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
WITH events AS (
    SELECT *, min(event_time) FILTER (behavior = 'install') OVER (PARTITION BY user_id) AS installed,
           behavior = 'view' AND channel IS NOT NULL AND event_time <= installed AS touch
    FROM (SELECT DISTINCT * FROM market_events WHERE user_id <> '' AND event_time IS NOT NULL)
)
SELECT user_id, min({sql.epoch_ms("installed")}) AS install_ms, count(*) FILTER (touch) AS touches,
       first(channel ORDER BY event_time, channel) FILTER (touch) AS first_channel,
       last(channel ORDER BY event_time, channel) FILTER (touch) AS last_channel,
       min({sql.epoch_ms()}) FILTER (behavior = 'uninstall' AND event_time >= installed) AS uninstall_ms
FROM events WHERE installed IS NOT NULL GROUP BY user_id
"""


def install_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate install survival per channel, right-censoring devices still installed when the log ends."""
    return channels.install_survival(MARKET_EVENTS.load(spark, data_dir))


INSTALL_SURVIVAL_SQL = """
WITH used AS (FROM market_events WHERE user_id <> '' AND event_time IS NOT NULL),
starts AS (
    SELECT user_id, channel, event_time AS began FROM used WHERE behavior = 'install' AND channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, channel) = 1),
lives AS (
    SELECT channel, began, (
        SELECT min(event_time) FROM used
        WHERE user_id = starts.user_id AND behavior = 'uninstall' AND event_time >= began) AS ended
    FROM starts),
ages AS (
    SELECT channel,
        (epoch_us(coalesce(ended, (SELECT max(event_time) FROM used))) - epoch_us(began)) // 3600000000 AS age_hours,
        count(ended) AS uninstalled, count(*) - count(ended) AS censored
    FROM lives GROUP BY 1, 2),
risks AS (
    SELECT channel, age_hours,
        (sum(uninstalled + censored) OVER (PARTITION BY channel ORDER BY age_hours DESC))::BIGINT AS at_risk,
        uninstalled, censored
    FROM ages)
SELECT *, product(1 - uninstalled / at_risk) OVER (PARTITION BY channel ORDER BY age_hours) AS survival FROM risks
"""


def ad_click_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw click log in arrival order and keep the clicks within each user's daily cap."""
    output = replay(
        spark, jobs.click_gate, data_dir, AD_CLICK_LINES, deliveries=3, as_arrived=True
    )
    return jobs.PASSED_CLICKS.read(spark, output)


AD_CLICK_GATE_JOB_SQL = f"""
SELECT seq, user_id, ad_id, province, city, event_time FROM {sql.valid_events(AD_CLICK_LINES.name)}
QUALIFY row_number() OVER (PARTITION BY user_id, {sql.day()} ORDER BY seq) <= 100
"""
