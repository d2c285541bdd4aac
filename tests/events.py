"""Synthetic event builders and a streaming test harness. Times are seconds after `START_SECONDS`, a local midnight."""

from __future__ import annotations

from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptide.sources.feeds import Feed
from shoptide.sources.sinks import Output
from shoptide.streaming.job import EVENTS, StreamConfig, StreamJob
from tests.awkward import LOCAL_MIDNIGHT, SECOND, to_arrow_table, write_table
from tests.compare import collect_sorted_rows

START_SECONDS = LOCAL_MIDNIGHT // SECOND


def to_epoch_ms(seconds: float) -> int:
    """Convert an offset from `START_SECONDS` to epoch milliseconds."""
    return START_SECONDS * 1_000 + round(seconds * 1_000)


def make_event(seconds: float, **fields) -> dict:
    return {"event_time": LOCAL_MIDNIGHT + round(seconds * SECOND), **fields}


def act(
    seconds: float, user: int | None = 1, item: int = 1, behavior: str = "pv"
) -> dict:
    return make_event(
        seconds, user_id=user, item_id=item, category_id=1, behavior=behavior
    )


def request(seconds: float, url: str = "/", method: str = "GET") -> dict:
    return make_event(seconds, ip="192.0.2.1", user_id="-", method=method, url=url)


def click(seconds: float, user: int = 1, ad: int = 1) -> dict:
    return make_event(seconds, user_id=user, ad_id=ad, province="north", city="port")


def create(seconds: float, order: int = 1) -> dict:
    return make_event(seconds, order_id=order, event_type="create", tx_id="")


def pay(seconds: float, order: int = 1, tx: str = "t") -> dict:
    return make_event(seconds, order_id=order, event_type="pay", tx_id=tx)


def receipt(seconds: float, tx: str = "t") -> dict:
    return make_event(seconds, tx_id=tx, pay_channel="card")


def table(spark: SparkSession, feed: Feed, *events: dict) -> DataFrame:
    """Build a DataFrame with the feed's schema, using argument order as arrival order (`seq`)."""
    return spark.createDataFrame(
        to_arrow_table(feed, [{"seq": seq, **row} for seq, row in enumerate(events)])
    )


class StreamJobHarness:
    """Runs a streaming job one input batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, job, *feeds: Feed, **options
    ) -> None:
        self.spark = spark
        self.job = job
        self.feeds = feeds
        self.options = options
        self.output = base_dir / "output"
        self.checkpoint = base_dir / "checkpoint"
        self.inboxes = [base_dir / feed.name for feed in feeds]
        self._numbers = count()
        for input_dir in self.inboxes:
            input_dir.mkdir()

    def deliver(self, *events_per_feed: list[dict]) -> None:
        for feed, input_dir, events in zip(self.feeds, self.inboxes, events_per_feed):
            rows = [{"seq": next(self._numbers), **row} for row in events]
            write_table(input_dir / f"{next(self._numbers)}.parquet", feed, rows)

    def run(self, *events_per_feed: list[dict], **options) -> StreamJob:
        self.deliver(*events_per_feed)
        paths = map(
            str, (self.inboxes[0], self.output, self.checkpoint, *self.inboxes[1:])
        )
        return self.job(
            self.spark,
            StreamConfig(*paths, source_format=EVENTS, **self.options, **options),
        )

    def written(self, output: Output, *columns: str) -> list[tuple]:
        return collect_sorted_rows(output.read(self.spark, str(self.output)), *columns)

    def carried(self, state_name: str) -> DataFrame:
        """Read the latest version of a state table that the job persists between batches."""
        return self.spark.read.parquet(
            str(max((self.checkpoint / "carried").iterdir()) / state_name)
        )
