"""Versioned tables on plain Parquet with atomic, idempotent loads.

Each load is written to a new ``version=<n>`` directory, whose manifest lists the directories that now
make up the table. The version is committed with a single rename, so a failed load changes nothing.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from shoptide.session import settings
from shoptide.sources.feeds import column_names, read_parquet
from shoptide.sources.files import Location, ManagedFolders
from shoptide.sources.sinks import publish_atomically

_MANIFEST = "_manifest.json"
_VERSIONS_KEPT_READABLE = 20
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}


class _VersionLog:
    """Commit log of a table's versions and the loads that created them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        self._written = ManagedFolders()

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", load):
            raise ValueError(
                f"a load's name may hold letters, digits and ._- only, got {load!r}"
            )
        return (self._recorded_loads() / load).exists()

    def loads(self) -> list[str]:
        """Return the names of all committed loads."""
        return self._recorded_loads().names()

    def _recorded_loads(self) -> Location:
        # Create the load marker lazily, so it can neither precede the commit nor be lost in a crash.
        if latest_version := self._latest():
            (
                self._root / "_loads" / self._manifest(latest_version)["load"]
            ).make_folder()
        return self._root / "_loads"

    def _manifest(self, version: int) -> dict:
        if version < 1:
            return {"load": None, "partitions": {}, "parts": []}
        return json.loads((self._root / f"version={version}" / _MANIFEST).read_text())

    def _latest(self) -> int:
        """Find the latest version by exponential search, which relies on versions being contiguous."""
        latest_version, step = 0, 1
        while step:
            if (self._root / f"version={latest_version + step}").exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version


class SummaryTable(_VersionLog):
    """A table of partial aggregates, such as counts, that ``combine`` can merge in any order.

    Each load is appended as a new part and compacted with the latest parts that are not much larger
    than it. The number of parts therefore stays logarithmic, and a small load never rewrites a large
    part. A part expires once the integer ``needed_until`` of all its rows has passed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        combine: Callable[[DataFrame], DataFrame],
        needed_until: Column | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = combine
        self._needed_until = lit(0) if needed_until is None else needed_until

    def read(self) -> DataFrame:
        """Read the merged aggregates as of the last committed load."""
        return self._combine(self.read_parts())

    def read_parts(self, before: str | None = None) -> DataFrame:
        """Read the unmerged rows, using the previous version if ``before`` names the last load."""
        latest_version = self._latest()
        manifest = self._manifest(latest_version)
        return self._read(
            (
                self._manifest(latest_version - 1)
                if manifest["load"] == before
                else manifest
            )["parts"]
        )

    def add(self, summaries_df: DataFrame, load: str, now: int | None = None) -> None:
        """Append a load and drop parts that expired before ``now``. No-op if ``load`` is already committed."""
        if self.has(load):
            return
        latest_version = self._latest()
        parts = [
            part
            for part in self._manifest(latest_version)["parts"]
            if now is None or part["until"] >= now
        ]
        with _cached(summaries_df.select(*self._schema.names)) as df:
            row_count, expires_at = df.agg(
                count(lit(1)), F.max(self._needed_until)
            ).first()
            parts_to_compact = []
            while parts and parts[-1]["rows"] <= 2 * row_count:
                parts_to_compact.append(parts.pop())
                row_count, expires_at = row_count + parts_to_compact[-1]["rows"], max(
                    expires_at, parts_to_compact[-1]["until"]
                )
            if parts_to_compact:
                df = self._combine(df.unionByName(self._read(parts_to_compact)))
            if row_count:
                parts.append(
                    {
                        "version": latest_version + 1,
                        "rows": row_count,
                        "until": expires_at,
                    }
                )
            sidecar_files = {_MANIFEST: json.dumps({"load": load, "parts": parts})}
            publish_atomically(
                df.withColumn("part", lit(0)),
                self._root,
                f"version={latest_version + 1}",
                ["part"],
                sidecar_files,
            )
        if row_count:
            self._written.add(self._folder(parts[-1]))
        self._discard_replaced_by(latest_version + 1 - _VERSIONS_KEPT_READABLE)

    def _read(self, parts: Sequence[dict]) -> DataFrame:
        return read_parquet(
            self._root.spark, self._schema, *(self._folder(part).path for part in parts)
        )

    def _folder(self, part: dict) -> Location:
        return self._root / f"version={part['version']}" / "part=0"

    def _discard_replaced_by(self, version: int) -> None:
        """Delete the parts superseded by ``version``, if this instance wrote them."""
        active_parts = self._manifest(version)["parts"]
        for part in self._manifest(version - 1)["parts"]:
            if part not in active_parts and self._folder(part) in self._written:
                self._written.remove(self._folder(part))


class VersionedTable(_VersionLog):
    """A partitioned table in which each load rewrites only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: Column
    ) -> None:
        """``partition`` maps a row to a low-cardinality integer partition key, such as its day."""
        super().__init__(spark, path)
        self._schema = schema
        self._partition = partition.cast("bigint").alias("part")

    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""
        partition_versions = self._manifest(self._latest())["partitions"]
        return self._read(partition_versions, partition_versions)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self._read(
            self._manifest(self._latest())["partitions"], self._touched_by(rows)
        )

    def merge(
        self,
        updates_df: DataFrame,
        load: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``updates_df`` with ``combine(existing_df, updates_df)``.

        ``combine`` must return rows for exactly those partitions. No-op if ``load`` is already
        committed.
        """
        if self.has(load):
            return
        latest_version = self._latest()
        manifest = self._manifest(latest_version)
        with _cached(updates_df) as updates_df:
            affected_partitions = self._touched_by(updates_df)
            merged_df = combine(
                self._read(manifest["partitions"], affected_partitions), updates_df
            )
            output_df = merged_df.select(*column_names(self._schema), self._partition)
            partition_versions = manifest["partitions"] | dict.fromkeys(
                affected_partitions, latest_version + 1
            )
            sidecar_files = {
                _MANIFEST: json.dumps({"load": load, "partitions": partition_versions})
            }
            publish_atomically(
                output_df.hint("rebalance", "part"),
                self._root,
                f"version={latest_version + 1}",
                ["part"],
                sidecar_files,
            )
        for part in affected_partitions:
            self._written.add(self._folder(latest_version + 1, part))
        self._discard_replaced_by(latest_version + 1 - _VERSIONS_KEPT_READABLE)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], load: str) -> None:
        """Upsert ``updates_df`` using `merge`, replacing existing rows that match on ``keys``."""
        self.merge(
            updates_df,
            load,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(keys), "anti"
            ).unionByName(new_df),
        )

    def _touched_by(self, rows: DataFrame) -> list[str]:
        return [
            str(row.part) for row in rows.select(self._partition).distinct().collect()
        ]

    def _read(
        self, partition_versions: dict[str, int], parts: Iterable[str]
    ) -> DataFrame:
        paths = [
            self._folder(partition_versions[part], part).path
            for part in parts
            if part in partition_versions
        ]
        return read_parquet(self._root.spark, self._schema, *paths)

    def _folder(self, version: int, part: str) -> Location:
        return self._root / f"version={version}" / f"part={part}"

    def _discard_replaced_by(self, version: int) -> None:
        """Delete the partitions superseded by ``version``, if this instance wrote them."""
        partition_versions = self._manifest(version)["partitions"]
        for part, previous_version in self._manifest(version - 1)["partitions"].items():
            if (
                partition_versions[part] != previous_version
                and self._folder(previous_version, part) in self._written
            ):
                self._written.remove(self._folder(previous_version, part))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    with settings(rows.sparkSession, _COALESCE_CACHED):
        cached_df = rows.select("*").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
