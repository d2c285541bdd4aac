"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans import (
    items,
    marketing,
    orders,
    pages,
    payments,
    shoppers,
    traffic,
    warehouse,
)


@dataclass(frozen=True)
class Query:
    """A query function, its description, and its reference SQL if an exact equivalent exists."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        function, inspect.getdoc(function), getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in (
        items,
        pages,
        traffic,
        marketing,
        orders,
        payments,
        shoppers,
        warehouse,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
