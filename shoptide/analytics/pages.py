"""Access log analytics: popular URLs, late requests and request rates per IP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shoptide.functions.events import is_get, all_not_null
from shoptide.functions.time import (
    elapsed_ms,
    epoch_ms,
    epoch_us,
    first_window_end,
    floor_div,
    last_window_end,
    duration_to_us,
    duration_to_ms,
    tumbling_window_end,
)
from shoptide.operators.filters import filter_get_requests
from shoptide.operators.timeline import KeyedTimeline, before, greatest
from shoptide.operators.windows import pane_counts, sliding_counts, sliding_top_n

SIZE = "10 minutes"
SLIDE = "5 seconds"
WATERMARK_DELAY = "100 milliseconds"

_PERIODS_PER_BLOCK = 16


def url_view_counts(
    access_log: DataFrame, size: str = SIZE, slide: str = SLIDE
) -> DataFrame:
    """Count GET requests per URL and sliding window: ``url, window_end, cnt``."""
    return sliding_counts(filter_get_requests(access_log, "url"), ["url"], size, slide)


def hot_pages(
    access_log: DataFrame, n: int = 5, size: str = SIZE, slide: str = SLIDE
) -> DataFrame:
    """Return the ``n`` most requested URLs per sliding window: ``window_end, url, cnt, row_num``."""
    panes = pane_counts(filter_get_requests(access_log, "url"), ["url"], size, slide)
    return sliding_top_n(panes, "url", n, size, slide)


def late_requests(
    access_log: DataFrame,
    delay: str = WATERMARK_DELAY,
    size: str = SIZE,
    slide: str = SLIDE,
) -> DataFrame:
    """Find requests that a streaming ranking with watermark ``delay`` would drop from closed windows.

    Each request's watermark is the maximum event time of all rows logged before it, minus ``delay``.
    """
    requests = access_log.filter(all_not_null("event_time")).select(
        "seq", "event_time", when(is_get(), col("url")).alias("url")
    )
    requests_with_max_time = (
        KeyedTimeline.of(requests, [], ["seq"])
        .add(clock=before(greatest(col("event_time"))))
        .rows
    )
    last_missed_end = least(
        epoch_ms("clock") - duration_to_ms(delay),
        last_window_end(epoch_ms(), size, slide),
    )
    windows_missed = (
        floor_div(
            last_missed_end - first_window_end(epoch_ms(), size, slide),
            duration_to_ms(slide),
        )
        + 1
    )
    return (
        requests_with_max_time.filter(all_not_null("url", "clock"))
        .select(
            "seq",
            "url",
            "event_time",
            elapsed_ms("event_time", "clock").alias("late_ms"),
            windows_missed.alias("windows_missed"),
        )
        .filter(col("windows_missed") > 0)
    )


def request_rate_peaks(access_log: DataFrame, period: str = "60 seconds") -> DataFrame:
    """Compute each IP's total requests and peak count over a rolling ``period`` to help detect scrapers.

    Requests are counted per timestamp and summed within short time blocks, which distributes each
    IP across many tasks. Counts near the end of a block are replicated into the next block.
    """
    requests = access_log.filter(all_not_null("ip", "event_time"))
    request_totals = requests.groupBy("ip").agg(
        count(lit(1)).alias("requests"), count_distinct("url").alias("url_count")
    )

    time_us = col("at")
    overlap_us = duration_to_us(period) - 1
    block_us = duration_to_us(period) * _PERIODS_PER_BLOCK
    block_window = Window.partitionBy("ip", "block").orderBy("at")

    def cumulative_requests(offset_us: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset_us)
        return zeroifnull(F.sum("count").over(frame))

    earliest_peak = F.min(struct((-col("rate")).alias("minus_rate"), "at")).alias(
        "best"
    )
    peaks = (
        requests.groupBy("ip", epoch_us().alias("at"))
        .count()
        .withColumn(
            "block",
            explode(
                sequence(
                    floor_div(time_us, block_us),
                    floor_div(time_us + overlap_us, block_us),
                )
            ),
        )
        .withColumn(
            "rate",
            cumulative_requests(0) - cumulative_requests(-duration_to_us(period)),
        )
        .filter(col("block") == floor_div(time_us, block_us))
        .groupBy("ip")
        .agg(earliest_peak)
        .select(
            "ip",
            (-col("best.minus_rate")).alias("peak"),
            floor_div(col("best.at"), 1_000).alias("peak_ms"),
        )
    )
    return request_totals.join(peaks, "ip")


def frequent_urls(
    access_log: DataFrame, min_share: float = 0.01, size: str = "1 hour"
) -> DataFrame:
    """Find heavy-hitter URLs with at least ``min_share`` of a window's requests, using a bounded sketch.

    The frequent-items sketch is sized to keep its error below a quarter of ``min_share``. Filtering
    at three quarters of ``min_share`` therefore returns every URL at or above ``min_share`` and
    none below half of it.
    """
    max_items_tracked = int(12 / min_share)
    top_urls = call_function(
        "approx_top_k", col("url"), lit(int(2 / min_share)), lit(max_items_tracked)
    )
    return (
        filter_get_requests(access_log, "url", "event_time")
        .groupBy(tumbling_window_end(size))
        .agg(top_urls.alias("heavy"), count(lit(1)).alias("total"))
        .select("window_end", inline("heavy").alias("url", "cnt"), "total")
        .filter(col("cnt") >= col("total") * (0.75 * min_share))
    )
