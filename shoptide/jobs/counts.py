"""Streaming counts per key and window for any feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from shoptide.analytics import items, pages
from shoptide.functions.events import VIEW, has_behavior, is_get
from shoptide.sources import logs
from shoptide.sources.logs import LogFormat
from shoptide.sources.sinks import Output
from shoptide.streaming.job import IN_ORDER_DELAY, StreamConfig, StreamJob
from shoptide.streaming.panes import write_sliding_counts
from shoptide.streaming.windows import (
    watermark_ascending,
    watermark_bounded,
    window_counts,
)


@dataclass(frozen=True)
class WindowCounter:
    """A streaming job that emits ``cnt`` once per key and window, when the window closes.

    Uses tumbling windows unless ``slide`` is set. Input is assumed to be in event-time order
    unless the counter or the stream config sets a watermark ``delay``.
    """

    log: LogFormat
    keys: tuple[str, ...]
    size: str
    slide: str | None = None
    counted: Callable[[], Column] = lambda: lit(True)
    delay: str | None = None

    @property
    def output(self) -> Output:
        key_fields = (f"{key} {self.log.events.types[key]}" for key in self.keys)
        return Output(
            "counts", ", ".join(["window_end bigint", *key_fields, "cnt bigint"])
        )

    def __str__(self) -> str:
        slide_suffix = f", every {self.slide}" if self.slide else ""
        return f"Count {self.log.events.name} per {' and '.join([*self.keys, self.size])}{slide_suffix}."

    def __call__(self, spark: SparkSession, config: StreamConfig) -> StreamJob:
        job = StreamJob(spark, config, self.delay or IN_ORDER_DELAY)
        events = job.read(self.log, with_invalid=bool(self.slide))
        delay = config.delay or self.delay
        if self.slide:
            write_sliding_counts(
                job,
                self.output,
                events,
                self.counted(),
                self.keys,
                self.size,
                self.slide,
            )
        else:
            events = (
                watermark_bounded(events, delay)
                if delay
                else watermark_ascending(events)
            )
            job.write(
                self.output, window_counts(events, self.counted(), self.keys, self.size)
            )
        return job.run()


item_views = WindowCounter(
    logs.BEHAVIOR_LINES,
    ("item_id",),
    items.WINDOW_SIZE,
    items.WINDOW_SLIDE,
    lambda: has_behavior(VIEW),
)
category_activity = WindowCounter(
    logs.BEHAVIOR_LINES, ("category_id", "behavior"), "1 hour"
)
requests = WindowCounter(
    logs.ACCESS_LINES, (), pages.SIZE, pages.SLIDE, is_get, pages.WATERMARK_DELAY
)
uncapped_province_clicks = WindowCounter(
    logs.AD_CLICK_LINES, ("province",), "10 minutes"
)
channel_receipts = WindowCounter(logs.RECEIPT_LINES, ("pay_channel",), "1 hour")
