"""Generate a small synthetic dataset covering the edge cases that the feeds allow.

One hot key accounts for a third of every table and one event is duplicated hundreds of times.
Timestamps include ties, microseconds and exact boundary values. There are nulls, extreme IDs and
corrupted lines, and neither storage order nor arrival order follows event time.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptide.sources import feeds, logs
from shoptide.sources.feeds import Feed

SECOND = 1_000_000
LOCAL_MIDNIGHT = int(datetime(2025, 4, 1, 16, tzinfo=UTC).timestamp()) * SECOND

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_EXTREME_IDS = [0, -1, -(2**63), 2**63 - 1]
# The last two values sort in opposite orders in UTF-8 and UTF-16.
_EDGE_CASE_TEXTS = ["", " ", "é", "é", "～", "\U0001f600"]
_EDGE_CASE_NUMBERS = [
    "",
    " 7",
    "7 ",
    "+7",
    "-7",
    "007",
    '"7"',
    "7.0",
    "7e2",
    "７",
    "9" * 19,
    "0",
    "-",
]
_EDGE_CASE_WEB_TIMESTAMPS = [
    "31/04/2025:10:00:00",
    "29/02/2024:23:59:59",
    "29/02/2025:10:00:00",
    "01/04/2025:24:00:00",
    "01/04/2025:23:59:60",
    "1/04/2025:10:00:00",
    "01/Apr/2025:10:00:00",
    "[01/04/2025:10:00:00",
    "31/12/1970:23:59:59",
    "01/01/2100:00:00:00",
    "00/00/2025:10:00:00",
]


def to_arrow_table(feed: Feed, rows: list[dict]) -> pa.Table:
    """Convert rows with epoch-microsecond timestamps to an Arrow table with the feed's schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in feed.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_table(path: str | Path, feed: Feed, rows: list[dict]) -> None:
    pq.write_table(to_arrow_table(feed, rows), path)


def write_empty_dataset(data_dir: Path) -> None:
    for feed in (*feeds.FEEDS, *(log.lines for log in logs.LOGS)):
        write_table(feed.path(data_dir), feed, [])


def write_edge_case_dataset(data_dir: Path, seed: int = 0, size: int = 1_200) -> None:
    generator = _ShopDataGenerator(random.Random(seed))
    event_factories = {
        feeds.USER_BEHAVIOR: generator.behavior,
        feeds.ACCESS_LOG: generator.request,
        feeds.AD_CLICKS: generator.click,
        feeds.MARKET_EVENTS: generator.promotion,
        feeds.ORDER_EVENTS: generator.order_event,
        feeds.RECEIPTS: generator.receipt,
    }
    for feed, event_factory in event_factories.items():
        rows = generator.log(event_factory, size)
        if feed is feeds.USER_BEHAVIOR:
            rows += generator.random.choices(rows, k=size // 10) + [rows[0]] * (
                size // 10
            )
        write_table(feed.path(data_dir), feed, rows)
    for log in logs.LOGS:
        events = generator.log(event_factories[log.events], size)
        lines = [
            {"seq": event["seq"], "line": generator.line(log, event)}
            for event in events
        ]
        write_table(log.lines.path(data_dir), log.lines, lines)


class _ShopDataGenerator:
    def __init__(self, source: random.Random) -> None:
        self.random = source

    def log(self, event_factory, size: int) -> list[dict]:
        events = [event_factory() for _ in range(size)]
        duplicates = [events[0]] * (size // 8)
        events_with_nulls = [
            {
                name: None if self.random.random() < 0.02 else value
                for name, value in event.items()
            }
            for event in events
        ]
        seq_numbers = self.random.sample(
            range(-size, 2**40), len(events_with_nulls) + len(duplicates)
        )
        return [
            {"seq": seq, **event}
            for seq, event in zip(seq_numbers, duplicates + events_with_nulls)
        ]

    def skewed(self, hot_value, other_values):
        return (
            hot_value
            if self.random.random() < 1 / 3
            else self.random.choice(other_values)
        )

    def identifier(self, count: int) -> int:
        return self.skewed(7, [*range(10, 10 + count), *_EXTREME_IDS])

    def time(self) -> int:
        choice = self.random.choice
        offset_seconds = choice([-86_400, -1_800, -900, 0, 0, 900, 3_600])
        offset_seconds += choice(
            [0, 1, 15, 16, 60, self.random.randrange(40), self.random.randrange(1_500)]
        )
        return (
            LOCAL_MIDNIGHT
            + offset_seconds * SECOND
            + choice([0, 0, 0, 0, 1, -1, 100_000, 999_500])
        )

    def transaction(self) -> str:
        return self.skewed(
            "t0", [*(f"t{n}" for n in range(1, 120)), "T0", *_EDGE_CASE_TEXTS, "", ""]
        )

    def behavior(self) -> dict:
        return {
            "user_id": self.identifier(90),
            "item_id": self.identifier(25),
            "category_id": self.skewed(1, [2, 3, 4, -1, 2**31 - 1]),
            "behavior": self.random.choice(
                ["pv"] * 6 + ["cart", "buy"] * 2 + ["fav", "PV", "pv ", ""]
            ),
            "event_time": self.time(),
        }

    def request(self) -> dict:
        pages = [
            *(f"/p/{n}" for n in range(60)),
            "/static/a.js",
            "/favicon.ico",
            *_EDGE_CASE_TEXTS,
        ]
        return {
            "ip": self.skewed(
                "192.0.2.1", [*(f"198.51.100.{n}" for n in range(200)), "", "11"]
            ),
            "user_id": self.skewed("-", [*map(str, range(400)), "", "192.0.2.1"]),
            "event_time": self.time(),
            "method": self.random.choice(["GET"] * 8 + ["POST", "get"]),
            "url": self.skewed("/", pages),
        }

    def click(self) -> dict:
        return {
            "user_id": self.identifier(40),
            "ad_id": self.identifier(1),
            "province": self.skewed("north", ["south", "North", *_EDGE_CASE_TEXTS]),
            "city": self.random.choice(["port", "old town", ""]),
            "event_time": self.time(),
        }

    def promotion(self) -> dict:
        return {
            "user_id": self.skewed("0000", [*(f"d{n}" for n in range(80)), ""]),
            "behavior": self.skewed(
                "view", ["download", "install", "uninstall", "Install", "ad_view"]
            ),
            "channel": self.random.choice(
                ["appstore", "forum", "forum_ad", *_EDGE_CASE_TEXTS]
            ),
            "event_time": self.time(),
        }

    def order_event(self) -> dict:
        return {
            "order_id": self.identifier(150),
            "event_type": self.random.choice(
                ["create", "pay"] * 5 + ["modify", "cancel", "Pay"]
            ),
            "tx_id": self.transaction(),
            "event_time": self.time(),
        }

    def receipt(self) -> dict:
        return {
            "tx_id": self.transaction(),
            "pay_channel": self.random.choice(["wallet", "card", "Wallet", ""]),
            "event_time": self.time(),
        }

    def line(self, log: logs.LogFormat, event: dict) -> str:
        """Format an event as a log line, deliberately corrupting about one line in six."""
        values = dict(event)
        if event["event_time"] is not None:
            epoch_seconds = event["event_time"] // SECOND
            web_timestamp = datetime.fromtimestamp(epoch_seconds, UTC).strftime(
                "%d/%m/%Y:%H:%M:%S"
            )
            values["event_time"] = (
                web_timestamp if log is logs.ACCESS_LINES else epoch_seconds
            )
        field_values = [values[field.name] if field else "-" for field in log.fields]
        fields = ["" if value is None else str(value) for value in field_values]

        corruption_type = self.random.randrange(24)
        if corruption_type == 0:
            fields = fields[: self.random.randrange(len(fields))]
        elif corruption_type == 1:
            fields += ["extra", ""]
        elif corruption_type == 2:
            fields[self.random.randrange(len(fields))] = self.random.choice(
                _EDGE_CASE_NUMBERS
            )
        elif corruption_type == 3 and log is logs.ACCESS_LINES:
            fields[3] = self.random.choice(_EDGE_CASE_WEB_TIMESTAMPS)
        elif corruption_type == 3:
            fields[-1] = self.random.choice(
                ["1", "4102444800", "4102444801", f"{fields[-1]}\n"]
            )
        return log.separator.join(fields)
