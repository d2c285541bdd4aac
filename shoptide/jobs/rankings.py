"""Streaming top-N rankings of items and pages."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from shoptide.analytics import items, items_sql, pages
from shoptide.functions.events import VIEW, has_behavior, is_get
from shoptide.operators.ranking import changelog, leaderboard
from shoptide.operators.windows import sliding_top_n
from shoptide.sources.files import join
from shoptide.sources.logs import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    LogFormat,
    access_log_format,
)
from shoptide.sources.sinks import Output
from shoptide.streaming.job import IN_ORDER_DELAY, StreamConfig, StreamJob
from shoptide.streaming.ordered import (
    EventTimeInterval,
    for_each_interval,
    emit_with_bounded_delay,
)
from shoptide.streaming.panes import PaneStateStore, write_sliding_windows

_RANKED_ITEM_SCHEMA = "item_id bigint, window_end bigint, cnt bigint, row_num bigint"

HOT_ITEMS = Output(
    "hot_items", "window_end bigint, item_id bigint, cnt bigint, row_num bigint"
)
HOT_PAGES = Output(
    "hot_pages", "window_end bigint, url string, cnt bigint, row_num bigint"
)
RANK_CHANGES = Output(
    "rank_changes", f"revision bigint, is_add boolean, {_RANKED_ITEM_SCHEMA}"
)

_LEADERBOARD_KEYS = (("item_id", "bigint"), ("url", "string"))
_LEADERBOARD_SCHEMA = "board string, window_end bigint, top array<struct<row_num:bigint,item_id:bigint,url:string,cnt:bigint>>"
LEADERBOARDS = {name: Output(name, _LEADERBOARD_SCHEMA) for name in ("items", "pages")}


def hot_items(
    spark: SparkSession,
    config: StreamConfig,
    n: int = 10,
    size: str = items.WINDOW_SIZE,
    slide: str = items.WINDOW_SLIDE,
) -> StreamJob:
    """Emit the ``n`` most viewed items once per sliding window, when the window closes."""
    job = StreamJob(spark, config)
    events = job.read(BEHAVIOR_LINES, with_invalid=True)
    rank_items = partial(sliding_top_n, key="item_id", n=n, size=size, slide=slide)
    write_sliding_windows(
        job, HOT_ITEMS, events, has_behavior(VIEW), ["item_id"], size, slide, rank_items
    )
    return job.run()


def hot_pages(
    spark: SparkSession,
    config: StreamConfig,
    n: int = 5,
    size: str = pages.SIZE,
    slide: str = pages.SLIDE,
    time_zone: str = "UTC",
) -> StreamJob:
    """Emit the ``n`` most requested URLs once per sliding window, when the window closes."""
    job = StreamJob(spark, config, delay=pages.WATERMARK_DELAY)
    events = job.read(access_log_format(time_zone), with_invalid=True)
    rank_pages = partial(sliding_top_n, key="url", n=n, size=size, slide=slide)
    write_sliding_windows(
        job, HOT_PAGES, events, is_get(), ["url"], size, slide, rank_pages
    )
    return job.run()


def hot_items_changelog(
    spark: SparkSession,
    config: StreamConfig,
    n: int = 5,
    size: str = items.WINDOW_SIZE,
    slide: str = items.WINDOW_SLIDE,
    view: str = items_sql.EVENT_VIEW,
) -> StreamJob:
    """Rank items incrementally in SQL, and publish a changelog of additions and retractions.

    Consumers apply the changes in ascending ``revision`` order; a batch's retractions have a lower
    revision than its additions.
    """
    job = StreamJob(spark, config)
    events = spark.table(
        items_sql.register_event_view(job.read_events(BEHAVIOR_LINES), view)
    )
    pane_store = PaneStateStore(job, events.select("item_id"), size, slide)

    def update_ranking(interval: EventTimeInterval) -> None:
        new_panes = interval.cache(
            pane_store.open_at(
                items_sql.count_panes(interval.events, size, slide), interval.start_us
            )
        )
        prior_panes = interval.cache(
            interval.sharing_keys(
                pane_store.before(interval), new_panes.select("item_id")
            )
        )
        panes = new_panes.unionByName(prior_panes)
        counts = items_sql.aggregate_panes_to_windows(
            panes, slide, items_sql.estimate_window_partitions(panes, size, slide)
        )
        prior_ranking = interval.carried("ranking", _RANKED_ITEM_SCHEMA)
        # Counts only increase, so an unranked item whose count is unchanged cannot enter the top N.
        candidates = (
            items_sql.rank_counts(counts, n)
            .unionByName(prior_ranking)
            .groupBy("item_id", "window_end")
        )
        new_ranking = interval.cache(
            items_sql.rank_counts(candidates.agg(F.max("cnt").alias("cnt")), n)
        )
        revision = col("is_add").cast("bigint") + 2 * interval.number
        interval.emit(
            RANK_CHANGES,
            changelog(prior_ranking, new_ranking).withColumn("revision", revision),
        )
        interval.carry(
            "ranking",
            new_ranking.filter(
                col("window_end") > pane_store.last_closed(interval.end_us)
            ),
        )
        pane_store.add(interval, new_panes)

    for_each_interval(
        job, emit_with_bounded_delay(events, struct("*"), job.delay), update_ranking
    )
    return job.run()


def leaderboards(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Publish the hot items (``source``) and hot pages (``second_source``) as one ranked list per window.

    Each leaderboard has its own watermark, so an idle source does not block the other.
    """
    if not config.second_source:
        raise ValueError("the boards need the web log as their second source")

    def create_job(name: str, source: str, delay: str) -> StreamJob:
        return StreamJob(
            spark,
            replace(config, source=source, checkpoint=join(config.checkpoint, name)),
            delay,
        )

    def write_leaderboard(
        job: StreamJob,
        name: str,
        log_format: LogFormat,
        condition: Column,
        key: str,
        n: int,
        *window_args: str,
    ) -> None:
        def build_leaderboard(panes: DataFrame) -> DataFrame:
            key_cols = (
                (
                    col(col_name)
                    if col_name == key
                    else lit(None).cast(dtype).alias(col_name)
                )
                for col_name, dtype in _LEADERBOARD_KEYS
            )
            ranked = sliding_top_n(panes, key, n, *window_args).select(
                "window_end", "row_num", *key_cols, "cnt"
            )
            return leaderboard(ranked, *dict(_LEADERBOARD_KEYS)).withColumn(
                "board", lit(name)
            )

        write_sliding_windows(
            job,
            LEADERBOARDS[name],
            job.read(log_format, with_invalid=True),
            condition,
            [key],
            *window_args,
            build_leaderboard,
        )

    item_job = create_job("items", config.source, IN_ORDER_DELAY)
    page_job = create_job("pages", config.second_source, pages.WATERMARK_DELAY)
    write_leaderboard(
        item_job,
        "items",
        BEHAVIOR_LINES,
        has_behavior(VIEW),
        "item_id",
        10,
        items.WINDOW_SIZE,
        items.WINDOW_SLIDE,
    )
    write_leaderboard(
        page_job, "pages", ACCESS_LINES, is_get(), "url", 5, pages.SIZE, pages.SLIDE
    )
    item_job.run()
    try:
        item_job.queries += page_job.run().queries
    except Exception:
        item_job.stop()
        raise
    return item_job


def read_leaderboards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all item and page rankings written by `leaderboards`."""
    return (
        LEADERBOARDS["items"]
        .read(spark, output_dir)
        .unionByName(LEADERBOARDS["pages"].read(spark, output_dir))
    )


def current_ranking(changes: DataFrame) -> DataFrame:
    """Return the ranking that results from applying all `RANK_CHANGES` in revision order."""
    grouped_changes = changes.groupBy("item_id", "window_end", "cnt", "row_num")
    return (
        grouped_changes.agg(max_by("is_add", "revision").alias("held"))
        .filter("held")
        .drop("held")
    )
