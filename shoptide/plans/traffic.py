"""Queries for exact and approximate page view and visitor counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import audience, traffic
from shoptide.jobs import audience as audience_jobs
from shoptide.jobs import counts
from shoptide.jobs import traffic as jobs
from shoptide.operators import filters
from shoptide.plans import sql
from shoptide.sources import sinks
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.logs import BEHAVIOR_LINES
from shoptide.sources.scratch import new_workspace
from shoptide.streaming.replay import replay

_RAW_VIEWS = sql.views(sql.valid_events("behavior_lines"))


def _per_hour_sql(count: str, views: str = sql.views()) -> str:
    return f"SELECT {sql.tumbling(sql.HOUR)}, {count} AS cnt FROM {views} GROUP BY 1 HAVING cnt > 0"


def _bitmap_count_sql(bits: int | str = 2**29) -> str:
    char_codes = (
        "[ascii(character)::BIGINT FOR character IN string_split(user_id::VARCHAR, '')]"
    )
    return f"count(DISTINCT list_reduce({char_codes}, lambda h, code: (61 * h + code) % {bits}))"


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter behaviour events to page views."""
    return filters.filter_page_views(USER_BEHAVIOR.load(spark, data_dir))


FILTER_PAGE_VIEWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide page views per hour."""
    return traffic.page_views(USER_BEHAVIOR.load(spark, data_dir))


PAGE_VIEWS_SQL = _per_hour_sql("count(*)")


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide page views per hour by summing salted partial counts."""
    return traffic.page_views_salted(USER_BEHAVIOR.load(spark, data_dir))


PAGE_VIEWS_SALTED_SQL = PAGE_VIEWS_SQL


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts per hour."""
    return traffic.unique_visitors(USER_BEHAVIOR.load(spark, data_dir))


UNIQUE_VISITORS_SQL = _per_hour_sql("count(DISTINCT user_id)")


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour by counting the set bits in a bitmap of hashed user IDs."""
    return traffic.unique_visitors_bitmap(USER_BEHAVIOR.load(spark, data_dir))


UNIQUE_VISITORS_BITMAP_SQL = _per_hour_sql(_bitmap_count_sql())


def write_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly page view and visitor counts to one output under separate labels."""
    output_path = new_workspace(spark, "labelled").path
    sinks.write_labelled(page_views(spark, data_dir), "views", output_path)
    sinks.write_labelled(unique_visitors(spark, data_dir), "visitors", output_path)
    return spark.read.parquet(output_path)


WRITE_LABELLED_SQL = f"""
SELECT *, 'views' AS label FROM ({PAGE_VIEWS_SQL})
UNION ALL SELECT *, 'visitors' FROM ({UNIQUE_VISITORS_SQL})
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views and exact unique visitor counts per hour."""
    return traffic.traffic_summary(USER_BEHAVIOR.load(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
SELECT {sql.tumbling(sql.HOUR)}, count(*) AS page_views, count(DISTINCT user_id) AS unique_visitors
FROM {sql.views()} GROUP BY 1
"""


def bitmap_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much bitmaps of several sizes undercount hourly unique visitors."""
    return traffic.bitmap_error_report(USER_BEHAVIOR.load(spark, data_dir))


BITMAP_ERROR_REPORT_SQL = f"""
SELECT {sql.tumbling(sql.HOUR)}, bits, {_bitmap_count_sql("bits")} AS bitmap_cnt,
       count(DISTINCT user_id) AS exact_cnt
FROM (SELECT *, unnest([256, 65536, 16777216, 536870912]::BIGINT[]) AS bits FROM {sql.views()})
WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts in 1-hour windows sliding every 5 minutes."""
    return traffic.sliding_unique_visitors(USER_BEHAVIOR.load(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
SELECT window_end, count(DISTINCT user_id) AS cnt
FROM {sql.sliding(sql.views(), sql.HOUR, 5 * sql.MINUTE)} WHERE user_id IS NOT NULL GROUP BY 1
"""


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour log and count site-wide page views per hour."""
    return jobs.PAGE_VIEWS.read(
        spark, replay(spark, jobs.page_views, data_dir, BEHAVIOR_LINES)
    )


PAGE_VIEWS_JOB_SQL = _per_hour_sql("count(*)", _RAW_VIEWS)


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour log and compute exact unique visitor counts per hour."""
    return jobs.VISITORS.read(
        spark, replay(spark, jobs.unique_visitors, data_dir, BEHAVIOR_LINES)
    )


UNIQUE_VISITORS_JOB_SQL = _per_hour_sql("count(DISTINCT user_id)", _RAW_VIEWS)


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour log and estimate hourly unique visitors, using a bitmap to bound memory."""
    output = replay(spark, jobs.unique_visitors_bitmap, data_dir, BEHAVIOR_LINES)
    return jobs.VISITORS.read(spark, output)


UNIQUE_VISITORS_BITMAP_JOB_SQL = _per_hour_sql(_bitmap_count_sql(), _RAW_VIEWS)


def stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed events and count page views per hour by summing salted partial counts."""
    output = replay(spark, partial(jobs.page_views, salts=32), data_dir, USER_BEHAVIOR)
    return jobs.PAGE_VIEWS.read(spark, output)


STREAM_PAGE_VIEWS_SQL = PAGE_VIEWS_SQL


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed events and compute exact unique visitor counts per hour."""
    return jobs.VISITORS.read(
        spark, replay(spark, jobs.unique_visitors, data_dir, USER_BEHAVIOR)
    )


STREAM_UNIQUE_VISITORS_SQL = UNIQUE_VISITORS_SQL


def stream_checkpoint_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category, behaviour and hour, restarting the stream from its checkpoint halfway."""
    output = replay(
        spark, counts.category_activity, data_dir, USER_BEHAVIOR, deliveries=2
    )
    return counts.category_activity.output.read(spark, output)


STREAM_CHECKPOINT_RECOVERY_SQL = f"""
SELECT {sql.tumbling(sql.HOUR)}, category_id, behavior, count(*) AS cnt
FROM user_behavior WHERE category_id IS NOT NULL AND behavior IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""


def stream_daily_visitors_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and upsert daily page views and exact visitor counts per category into a table."""
    output = replay(spark, jobs.daily_visitors, data_dir, USER_BEHAVIOR, deliveries=2)
    return jobs.daily_visitors_table(spark, output).read()


STREAM_DAILY_VISITORS_UPSERT_SQL = f"""
SELECT {sql.day()} AS day, category_id, count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM {sql.views()} WHERE category_id IS NOT NULL GROUP BY ALL
"""


def approx_category_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per category and day, with totals across both dimensions."""
    return audience.category_visitors(USER_BEHAVIOR.load(spark, data_dir))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 24-hour unique visitors for each hour from persisted hourly sketches."""
    path = new_workspace(spark, "sketches").path
    audience_jobs.merge_hourly_sketches(
        USER_BEHAVIOR.load(spark, data_dir), path, "backfill"
    )
    return audience.rolling_visitors(audience_jobs.sketch_table(spark, path).read())


def approx_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and estimate how many are new using a sketch of previously seen visitors."""
    path = new_workspace(spark, "visitor-memory").path
    return audience_jobs.count_new_visitors(USER_BEHAVIOR.load(spark, data_dir), path)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return audience.audience_overlap(USER_BEHAVIOR.load(spark, data_dir))
