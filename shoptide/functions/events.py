"""Event constants and predicates. String comparisons are exact, with no trimming or case folding."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

# Values of the ``behavior`` column in the user behaviour log.
VIEW = "pv"
FAVOURITE = "fav"
CART = "cart"
BUY = "buy"

# Web log placeholder for a visitor who is not signed in.
ANONYMOUS = "-"

# Event sort order: by event time, with log position as the tiebreaker.
EVENT_ORDER = ("event_time", "seq")


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def has_text(column: str) -> Column:
    """True if the column is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def has_behavior(behavior: str) -> Column:
    """True for rows with exactly this behaviour."""
    return col("behavior") == behavior


def is_get() -> Column:
    """True for HTTP GET requests."""
    return col("method") == "GET"


def is_create() -> Column:
    """True for order creation events."""
    return col("event_type") == "create"


def is_pay() -> Column:
    """True for order payment events."""
    return col("event_type") == "pay"


def channel_behavior() -> Column:
    """Build the marketing key ``<channel>_<behavior>``, or null if either part is null."""
    return concat("channel", lit("_"), "behavior")
