"""Comparing results with DuckDB, as multisets of rows with equal column names and types."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from shoptide.sources.feeds import FEEDS
from shoptide.sources.logs import LOGS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory database with a view for each table that a data folder has."""
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for table in (*FEEDS, *(log.lines for log in LOGS)):
        path = Path(table.path(data_dir))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
    return database


def assert_matches_sql(
    result: DataFrame, database: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Check a result against a statement; returns the number of rows."""
    database.register("actual", result.toArrow())
    database.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual = database.table("actual")
    expected = database.table("expected")
    types = dict(zip(expected.columns, map(str, expected.types)))
    assert list(zip(actual.columns, map(str, actual.types))) == list(types.items())

    exact = ", ".join(f'"{name}"' for name, kind in types.items() if kind != "DOUBLE")
    for left, right in (("expected", "actual"), ("actual", "expected")):
        surplus = database.sql(
            f"SELECT {exact} FROM {left} EXCEPT ALL SELECT {exact} FROM {right}"
        )
        assert not surplus.limit(
            1
        ).fetchall(), f"rows only in {left}:\n{surplus.limit(10)}"
    for name in (name for name, kind in types.items() if kind == "DOUBLE"):
        got, wanted = (
            [value for (value,) in rows.order(exact).select(f'"{name}"').fetchall()]
            for rows in (actual, expected)
        )
        assert got == [
            None if value is None else pytest.approx(value, rel=1e-9)
            for value in wanted
        ]
    return len(expected)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """A small result as sorted tuples, nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(result: DataFrame) -> str:
    """The plan as ``explain`` prints it; once the result has been computed, the one that ran."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
