"""Queries for item view counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import items, items_sql
from shoptide.jobs import counts, rankings
from shoptide.operators import ranking
from shoptide.plans import pages, sql
from shoptide.sources import sinks
from shoptide.sources.feeds import ACCESS_LOG, AD_CLICKS, USER_BEHAVIOR, read_parquet
from shoptide.sources.logs import BEHAVIOR_LINES
from shoptide.sources.scratch import new_workspace
from shoptide.streaming.replay import replay


def _counts_sql(behavior: str = "user_behavior") -> str:
    return sql.sliding_counts(sql.views(behavior), "item_id", sql.HOUR, 5 * sql.MINUTE)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item over a one-hour window sliding every five minutes."""
    return items.item_view_counts(USER_BEHAVIOR.load(spark, data_dir))


ITEM_VIEW_COUNTS_SQL = _counts_sql()


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by views over a one-hour window sliding every five minutes."""
    return items.hot_items(USER_BEHAVIOR.load(spark, data_dir))


HOT_ITEMS_SQL = sql.ranking(ITEM_VIEW_COUNTS_SQL, "item_id", 10)


def leaderboard(
    spark: SparkSession, data_dir: str, label: str = "hot_items"
) -> DataFrame:
    """Write the top ten items per one-hour sliding window as a ranked array, under the given label."""
    leaderboard_df = ranking.leaderboard(hot_items(spark, data_dir), "item_id")
    output_dir = new_workspace(spark, "leaderboard").path
    sinks.write_labelled(leaderboard_df, label, output_dir)
    return read_parquet(
        spark, leaderboard_df.schema, sinks.labelled_path(output_dir, label)
    )


LEADERBOARD_SQL = f"""
SELECT window_end, list(struct_pack(row_num, item_id, cnt) ORDER BY row_num) AS top
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""


def register_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a SQL view of the behaviour log with item, behaviour and event time."""
    return spark.table(
        items_sql.register_event_view(USER_BEHAVIOR.load(spark, data_dir))
    )


REGISTER_EVENT_VIEW_SQL = "SELECT item_id, behavior, event_time FROM user_behavior"


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by views per one-hour sliding window, using Spark SQL."""
    view_name = items_sql.register_event_view(USER_BEHAVIOR.load(spark, data_dir))
    return items_sql.hot_items_sql(spark, view_name)


HOT_ITEMS_SQL_SQL = f"""
SELECT item_id, window_end, cnt, row_num FROM ({sql.ranking(ITEM_VIEW_COUNTS_SQL, "item_id", 5)})
"""


def topn_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of top-five item inserts and retractions between consecutive windows."""
    top_five_df = items.hot_items(USER_BEHAVIOR.load(spark, data_dir), n=5)
    return ranking.window_changelog(top_five_df, items.WINDOW_SLIDE)


TOPN_CHANGELOG_SQL = f"""
WITH newer AS ({HOT_ITEMS_SQL_SQL}),
older AS (SELECT * REPLACE (window_end + 300000 AS window_end) FROM newer)
SELECT window_end, true AS is_add, item_id, cnt, row_num FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT window_end, false, item_id, cnt, row_num FROM (FROM older EXCEPT FROM newer)
"""


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by views per category and hour, with their share of category views."""
    return items.hot_items_per_category(USER_BEHAVIOR.load(spark, data_dir))


HOT_ITEMS_PER_CATEGORY_SQL = f"""
SELECT *, row_number() OVER (category ORDER BY cnt DESC, item_id) AS row_num,
       cnt / sum(cnt) OVER category AS share
FROM (
    SELECT {sql.tumbling(sql.HOUR)}, category_id, item_id, count(*) AS cnt
    FROM {sql.views()} WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
)
WINDOW category AS (PARTITION BY window_end, category_id)
QUALIFY row_num <= 10
"""


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by hour-over-hour increase in views, every five minutes."""
    return items.trending_items(USER_BEHAVIOR.load(spark, data_dir))


TRENDING_ITEMS_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL}),
gains AS (
    SELECT c.window_end, c.item_id, c.cnt, coalesce(p.cnt, 0) AS previous_cnt,
           c.cnt - previous_cnt AS gain
    FROM counts c
    LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - 3600000
)
SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS row_num
FROM gains WHERE gain > 0 QUALIFY row_num <= 10
"""


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks in the top ten, with their start, length and best rank."""
    return items.hot_item_streaks(USER_BEHAVIOR.load(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(row_num) AS best_rank, max(cnt) AS peak_cnt
FROM (
    SELECT *, window_end // 300000 - rank() OVER (PARTITION BY item_id ORDER BY window_end) AS run
    FROM ({HOT_ITEMS_SQL})
)
GROUP BY item_id, run
"""


def hot_items_without_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by views per one-hour sliding window, excluding users blacklisted that day."""
    return items.hot_items_without_blacklisted(
        USER_BEHAVIOR.load(spark, data_dir), AD_CLICKS.load(spark, data_dir)
    )


HOT_ITEMS_WITHOUT_BLACKLISTED_SQL = f"""
WITH marked AS (
    SELECT v.item_id, v.event_time, b.user_id IS NOT NULL AS listed
    FROM {sql.views()} v LEFT JOIN (FROM {sql.numbered_clicks()} WHERE click_no = 101) b
      ON b.user_id = v.user_id AND b.day = {sql.day("v.event_time")}
    WHERE v.item_id IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
FROM (
    SELECT window_end, item_id, count(*) FILTER (NOT listed) AS cnt,
           count(*) FILTER (listed) AS removed
    FROM {sql.sliding("marked", sql.HOUR, 5 * sql.MINUTE)} GROUP BY ALL
)
WHERE cnt > 0 QUALIFY row_num <= 10
"""


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour log and rank the top ten items of the last hour, every five minutes."""
    output = replay(spark, rankings.hot_items, data_dir, BEHAVIOR_LINES)
    return rankings.HOT_ITEMS.read(spark, output)


HOT_ITEMS_JOB_SQL = sql.ranking(
    _counts_sql(sql.valid_events("behavior_lines")), "item_id", 10
)


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour log through the SQL job and rebuild the top five from its changelog."""
    output = replay(spark, rankings.hot_items_changelog, data_dir, BEHAVIOR_LINES)
    return rankings.current_ranking(rankings.RANK_CHANGES.read(spark, output))


HOT_ITEMS_SQL_JOB_SQL = f"""
SELECT item_id, window_end, cnt, row_num FROM ({HOT_ITEMS_JOB_SQL}) WHERE row_num <= 5
"""


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream view counts per item over a one-hour window sliding every five minutes."""
    output = replay(spark, counts.item_views, data_dir, USER_BEHAVIOR)
    return counts.item_views.output.read(spark, output)


STREAM_SLIDING_COUNTS_SQL = (
    f"SELECT window_end, item_id, cnt FROM ({ITEM_VIEW_COUNTS_SQL})"
)


def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed events and rank the top ten items of the last hour, every five minutes."""
    output = replay(spark, rankings.hot_items, data_dir, USER_BEHAVIOR)
    return rankings.HOT_ITEMS.read(spark, output)


STREAM_TOP_N_SQL = HOT_ITEMS_SQL


def stream_rank_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all inserts and retractions for the top five items, sequenced by ``revision``."""
    output = replay(
        spark,
        rankings.hot_items_changelog,
        data_dir,
        USER_BEHAVIOR,
        deliveries=3,
        fixed_borders=True,
    )
    return rankings.RANK_CHANGES.read(spark, output)


def live_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the item and page leaderboards, each as one ranked array per window."""
    return rankings.read_leaderboards(
        spark, replay(spark, rankings.leaderboards, data_dir, USER_BEHAVIOR, ACCESS_LOG)
    )


LIVE_LEADERBOARDS_JOB_SQL = f"""
SELECT board, window_end, list(struct_pack(row_num, item_id, url, cnt) ORDER BY row_num) AS top
FROM (
    SELECT 'items' AS board, * FROM ({HOT_ITEMS_SQL})
    UNION ALL BY NAME SELECT 'pages' AS board, * FROM ({pages.HOT_PAGES_SQL}))
GROUP BY board, window_end
"""
