"""Strict parsers for log fields. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_seconds, try_make_timestamp, when

# Valid time range. Rejects milliseconds logged as seconds, which would close every window.
MIN_EPOCH_SECONDS = 1
MAX_EPOCH_SECONDS = 4_102_444_800
MIN_YEAR = 1971
MAX_YEAR = 2099

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The web server's time format, dd/MM/yyyy:HH:mm:ss.
_WEB_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, rejecting whitespace and overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds into a timestamp."""
    seconds = parse_integer(text)
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(in_range, seconds))


def parse_web_time(text: Column, time_zone: str = "UTC") -> Column:
    """Parse a valid ``dd/MM/yyyy:HH:mm:ss`` date and time into a timestamp."""

    def extract_int(start: int, length: int = 2) -> Column:
        return text.substr(start, length).try_cast("int")

    year = extract_int(7, 4)
    timestamp = try_make_timestamp(
        year,
        extract_int(4),
        extract_int(1),
        extract_int(12),
        extract_int(15),
        extract_int(18),
        lit(time_zone),
    )
    return when(
        text.rlike(_WEB_TIME_PATTERN) & year.between(MIN_YEAR, MAX_YEAR), timestamp
    )
