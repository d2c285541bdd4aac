"""Streaming jobs for ad clicks and app promotion events."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from shoptide.analytics import ads, audience, channels
from shoptide.functions.events import EVENT_ORDER, all_not_null
from shoptide.functions.time import DAY_MS, HOUR_MS, SHOP_UTC_OFFSET_HOURS, epoch_ms
from shoptide.operators.filters import channel_behavior_key
from shoptide.operators.ranking import top_n_per_group
from shoptide.sources.feeds import MARKET_EVENTS
from shoptide.sources.files import join
from shoptide.sources.logs import AD_CLICK_LINES
from shoptide.sources.sinks import Output
from shoptide.sources.tables import SummaryTable
from shoptide.streaming.job import MicroBatch, StreamConfig, StreamJob
from shoptide.streaming.ordered import (
    EventTimeInterval,
    watermark_source,
    for_each_interval,
    emit_in_event_time_order,
)
from shoptide.streaming.panes import write_sliding_counts
from shoptide.streaming.windows import local_day_window, watermark_bounded, window_day

PROVINCE_COUNTS = Output(
    "province_counts", "window_end bigint, province string, cnt bigint"
)
WARNINGS = Output(
    "warnings",
    "user_id bigint, day date, ad_id bigint, warned_at timestamp, msg string",
)
PASSED_CLICKS = Output("passed_clicks", AD_CLICK_LINES.events.schema)
AD_REACH = Output(
    "ad_reach", "day date, ad_id bigint, click_count bigint, reach bigint"
)
CHANNEL_COUNTS = Output(
    "channel_counts", "channel_behavior string, cnt bigint, window_end bigint"
)


def ad_clicks(
    spark: SparkSession,
    config: StreamConfig,
    max_count: int = ads.MAX_CLICKS,
    size: str = ads.REPORT_WINDOW_SIZE,
    per_ad: bool = False,
    daily: bool = True,
    utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS,
    keep_passed: bool = False,
) -> StreamJob:
    """Cap each user's ad clicks, warn once when the cap is exceeded, and count accepted clicks per province.

    The cap applies across all ads unless ``per_ad``, and resets at local midnight if ``daily``. With
    ``keep_passed``, the accepted clicks are also written out.
    """
    job = StreamJob(spark, config)

    def write_report(interval: EventTimeInterval, passed_clicks: DataFrame) -> None:
        if keep_passed:
            interval.emit(
                PASSED_CLICKS, passed_clicks.withColumn("seq", job.numeric_seq())
            )
        partial_counts = interval.with_carried(
            "open_windows", ads.ad_clicks_by_province(passed_clicks, size)
        )
        counts = interval.cache(
            partial_counts.groupBy("window_end", "province").agg(
                F.sum("cnt").alias("cnt")
            )
        )
        is_closed = col("window_end") <= epoch_ms(interval.end)
        interval.emit(PROVINCE_COUNTS, counts.filter(is_closed))
        interval.carry("open_windows", counts.filter(~is_closed))

    keys = ["user_id", "ad_id"] if per_ad else ["user_id"]
    return _run_click_cap(job, max_count, keys, daily, utc_offset_hours, write_report)


def blacklist_warnings(
    spark: SparkSession,
    config: StreamConfig,
    max_count: int = ads.MAX_CLICKS,
    utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS,
) -> StreamJob:
    """Emit one warning per local day for each user whose ad clicks exceed the cap."""
    return _run_click_cap(
        StreamJob(spark, config), max_count, ads.USER_KEYS, True, utc_offset_hours
    )


def ad_reach(spark: SparkSession, config: StreamConfig) -> StreamJob:
    """Emit each ad's click count and approximate distinct user count when the local day closes."""
    job = StreamJob(spark, config)
    daily_reach = (
        watermark_bounded(job.read(AD_CLICK_LINES), job.delay)
        .groupBy(local_day_window(), "ad_id")
        .agg(
            count_if(all_not_null("user_id", "ad_id")).alias("click_count"),
            audience.visitor_sketch(),
        )
        .filter(col("click_count") > 0)
        .withColumns({"day": window_day(), "reach": hll_sketch_estimate("sketch")})
    )
    job.write(AD_REACH, daily_reach)
    return job.run()


def channel_counts(
    spark: SparkSession,
    config: StreamConfig,
    size: str = channels.WINDOW_SIZE,
    slide: str = channels.WINDOW_SLIDE,
) -> StreamJob:
    """Count app promotion events per channel, behaviour and sliding window."""
    job = StreamJob(spark, config)
    events = channel_behavior_key(job.read(MARKET_EVENTS))
    write_sliding_counts(
        job, CHANNEL_COUNTS, events, lit(True), ["channel_behavior"], size, slide
    )
    return job.run()


def click_gate(
    spark: SparkSession,
    config: StreamConfig,
    max_count: int = ads.MAX_CLICKS,
    utc_offset_hours: int = SHOP_UTC_OFFSET_HOURS,
) -> StreamJob:
    """Apply the daily cap to ad clicks as they arrive, and emit the accepted clicks as a filtered feed.

    Clicks are ordered by arrival, not event time. None is dropped as late, so counts are retained for all days.
    """
    job = StreamJob(spark, config)
    group_keys = [*ads.USER_KEYS, "day"]
    clicks = ads.filter_clicks_with_day(
        job.read_events(AD_CLICK_LINES), ads.USER_KEYS, utc_offset_hours
    )
    totals = clicks.groupBy(*group_keys).agg(count(lit(1)).alias("total"))

    def process_batch(batch: MicroBatch) -> None:
        # Each batch contains its clicks plus a running total per group that already includes them.
        prior_counts = batch.rows.groupBy(*group_keys).agg(
            F.sum(coalesce("total", lit(-1))).alias("earlier")
        )
        new_clicks = batch.rows.filter(col("total").isNull())
        tagged_clicks = batch.cache(
            _tag_clicks(new_clicks, prior_counts, group_keys, ["seq"], max_count)
        )
        batch.emit(WARNINGS, _filter_warnings(tagged_clicks))
        batch.emit(
            PASSED_CLICKS,
            _filter_passed_clicks(tagged_clicks).withColumn("seq", job.numeric_seq()),
        )

    job.for_each_batch(
        clicks.unionByName(totals, allowMissingColumns=True),
        process_batch,
        mode="update",
    )
    return job.run()


def click_counts_table(
    spark: SparkSession, checkpoint_dir: str, group_keys: Sequence[str]
) -> SummaryTable:
    """Return the state table of click counts for the cap. Daily counts expire when the day ends."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(F.sum("earlier").alias("earlier"))

    column_types = AD_CLICK_LINES.events.types | {"day": "date", "earlier": "bigint"}
    schema = ", ".join(
        f"{name} {column_types[name]}" for name in [*group_keys, "earlier"]
    )
    retain_until = unix_date("day") if "day" in group_keys else None
    return SummaryTable(
        spark, join(checkpoint_dir, "click_counts"), schema, sum_counts, retain_until
    )


def _run_click_cap(
    job: StreamJob,
    max_count: int,
    keys: Sequence[str],
    daily: bool,
    utc_offset_hours: int,
    on_passed_clicks: Callable[[EventTimeInterval, DataFrame], None] | None = None,
) -> StreamJob:
    """Apply the cap, write warnings, and call ``on_passed_clicks`` with each interval's accepted clicks."""
    group_keys = [*keys, "day"] if daily else list(keys)
    counts_table = click_counts_table(job.spark, job.config.checkpoint, group_keys)

    def process_interval(interval: EventTimeInterval) -> None:
        clicks = ads.filter_clicks_with_day(interval.events, keys, utc_offset_hours)
        stored_counts = interval.sharing_keys(
            counts_table.read_parts(before=interval.name), clicks.select(*group_keys)
        )
        prior_counts = stored_counts.groupBy(*group_keys).agg(
            F.sum("earlier").alias("earlier")
        )
        tagged_clicks = interval.cache(
            _tag_clicks(clicks, prior_counts, group_keys, EVENT_ORDER, max_count)
        )
        interval.emit(WARNINGS, _filter_warnings(tagged_clicks))
        if on_passed_clicks:
            on_passed_clicks(interval, _filter_passed_clicks(tagged_clicks))
        today = (
            (interval.end_us // 1_000 + utc_offset_hours * HOUR_MS) // DAY_MS
            if daily
            else None
        )
        unexpired = (
            tagged_clicks.filter(unix_date("day") >= today) if daily else tagged_clicks
        )
        counts_table.add(
            unexpired.groupBy(*group_keys).agg(count(lit(1)).alias("earlier")),
            interval.name,
            today,
        )

    events = job.read(AD_CLICK_LINES, with_invalid=True)
    payload = when(all_not_null(*keys), struct(*AD_CLICK_LINES.events.types))
    for_each_interval(
        job,
        emit_in_event_time_order(watermark_source(events, payload, job.delay)),
        process_interval,
    )
    return job.run()


def _tag_clicks(
    clicks: DataFrame,
    prior_counts: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    max_count: int,
) -> DataFrame:
    """Tag each group's first ``max_count + 1`` clicks with their cap status, continuing from ``prior_counts``."""
    # Clicks after the first one over the cap are irrelevant; dropping them limits the shuffle for hot keys.
    first_clicks = top_n_per_group(
        clicks, group_keys, order_by, max_count + 1, "click_no"
    )
    return (
        first_clicks.join(prior_counts, list(group_keys), "left")
        .withColumn("click_no", col("click_no") + zeroifnull("earlier"))
        .withColumn("msg", ads.click_tag(max_count))
    )


def _filter_warnings(tagged_clicks: DataFrame) -> DataFrame:
    return tagged_clicks.filter(col("msg") == ads.WARNING).withColumnRenamed(
        "event_time", "warned_at"
    )


def _filter_passed_clicks(tagged_clicks: DataFrame) -> DataFrame:
    return tagged_clicks.filter(col("msg") == ads.PASSED)
