"""Formats of the five raw logs and the logic that parses their lines into typed events."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline_outer,
    size,
    split,
    struct,
    when,
)

from shoptide.functions.parsing import (
    parse_epoch_seconds,
    parse_integer,
    parse_web_time,
)
from shoptide.sources import feeds
from shoptide.sources.feeds import Feed

# Rejection reasons in priority order. Only the first that applies is reported.
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"
_REJECT_REASONS = (TOO_FEW_FIELDS, BAD_ID, BAD_TIME)


@dataclass(frozen=True)
class Field:
    """A field in a log line. If ``convert`` returns null, the line is rejected with ``reason``, if set."""

    name: str
    convert: Callable[[Column], Column] = lambda text: text
    reason: str | None = None


@dataclass(frozen=True)
class LogFormat:
    """A delimited format of unquoted positional fields. ``None`` skips a field; extra fields are ignored."""

    name: str
    events: Feed
    separator: str
    fields: tuple[Field | None, ...]

    @property
    def lines(self) -> Feed:
        """The landing table for this log's raw lines."""
        return Feed(self.name, "seq bigint, line string")

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed fields and a ``reason`` column, which is null for valid lines.

        Supports batch and streaming DataFrames, and never raises on malformed lines.
        """
        tokens = col("_tokens")
        fields_by_index = {
            index: field for index, field in enumerate(self.fields) if field
        }
        parsed_struct = struct(
            (size(tokens) >= len(self.fields)).alias("_complete"),
            *(
                field.convert(get(tokens, index)).alias(field.name)
                for index, field in fields_by_index.items()
            ),
        )
        field_errors = [
            when(col(field.name).isNull(), reason)
            for reason in _REJECT_REASONS
            for field in fields_by_index.values()
            if field.reason == reason
        ]
        reason = coalesce(when(~col("_complete"), TOO_FEW_FIELDS), *field_errors)
        # The generator blocks predicate pushdown, so downstream filters do not re-parse the line.
        return (
            lines_df.withColumn(
                "_tokens", split("line", self.separator, len(self.fields) + 1)
            )
            .select(*lines_df.columns, inline_outer(array(parsed_struct)))
            .withColumn("reason", reason)
            .drop("_complete")
        )

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid lines as typed events."""
        field_names = [field.name for field in self.fields if field]
        return parsed_df.filter(col("reason").isNull()).select("seq", *field_names)

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the invalid lines with their raw text and rejection reason."""
        return parsed_df.filter(col("reason").isNotNull()).select(
            "seq", "line", "reason"
        )


def _id_field(name: str, data_type: str = "bigint") -> Field:
    return Field(name, lambda text: parse_integer(text, data_type), BAD_ID)


_EPOCH_SECONDS_FIELD = Field("event_time", parse_epoch_seconds, BAD_TIME)


def access_log_format(time_zone: str = "UTC") -> LogFormat:
    """Return the access log format for a server in ``time_zone``. The logged zone field is not trusted."""
    time_field = Field(
        "event_time", lambda text: parse_web_time(text, time_zone), BAD_TIME
    )
    url_field = Field("url", lambda text: when(text != "", text), TOO_FEW_FIELDS)
    fields = (
        Field("ip"),
        Field("user_id"),
        None,
        time_field,
        None,
        Field("method"),
        url_field,
    )
    return LogFormat("access_lines", feeds.ACCESS_LOG, " ", fields)


BEHAVIOR_LINES = LogFormat(
    "behavior_lines",
    feeds.USER_BEHAVIOR,
    ",",
    (
        _id_field("user_id"),
        _id_field("item_id"),
        _id_field("category_id", "int"),
        Field("behavior"),
        _EPOCH_SECONDS_FIELD,
    ),
)
ACCESS_LINES = access_log_format()
AD_CLICK_LINES = LogFormat(
    "ad_click_lines",
    feeds.AD_CLICKS,
    ",",
    (
        _id_field("user_id"),
        _id_field("ad_id"),
        Field("province"),
        Field("city"),
        _EPOCH_SECONDS_FIELD,
    ),
)
ORDER_LINES = LogFormat(
    "order_lines",
    feeds.ORDER_EVENTS,
    ",",
    (_id_field("order_id"), Field("event_type"), Field("tx_id"), _EPOCH_SECONDS_FIELD),
)
RECEIPT_LINES = LogFormat(
    "receipt_lines",
    feeds.RECEIPTS,
    ",",
    (Field("tx_id"), Field("pay_channel"), _EPOCH_SECONDS_FIELD),
)

LOGS = (BEHAVIOR_LINES, ACCESS_LINES, AD_CLICK_LINES, ORDER_LINES, RECEIPT_LINES)
