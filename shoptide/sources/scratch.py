"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from shoptide.session import settings
from shoptide.sources.files import Location, ManagedFolders

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed after materialization, but Spark would otherwise keep them for a long time.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_managed_folders = ManagedFolders()
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_temporary_locations: ContextVar[list[Location]] = ContextVar("temporary_steps")


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode, since cluster executors could not share it.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptide-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_workspace(spark: SparkSession, purpose: str) -> Location:
    """Create an empty, uniquely named directory under the checkpoint directory."""
    workspace = get_checkpoint_dir(spark) / f"shoptide-{purpose}-{uuid.uuid4().hex}"
    return _managed_folders.add(workspace.make_folder())


def release_workspaces() -> None:
    """Delete all workspaces created by this process, invalidating DataFrames that still read from them."""
    for workspace in _managed_folders:
        _managed_folders.remove(workspace)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    workspace = new_workspace(spark, "step")
    with settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.mode("append").parquet(workspace.path)
    materialized_df = spark.read.schema(rows.schema).parquet(workspace.path)
    _materialized_locations[materialized_df] = workspace
    _temporary_locations.get([]).append(workspace)
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _managed_folders.remove(_materialized_locations.pop(df))


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote inside the block."""
    workspaces = []
    token = _temporary_locations.set(workspaces)
    try:
        yield
    finally:
        _temporary_locations.reset(token)
        for workspace in workspaces:
            if workspace in _managed_folders:
                _managed_folders.remove(workspace)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run `materialize` and also return the row count (``rows``) and aggregates observed during the write."""
    observation = Observation()
    metric_exprs = [column.alias(name) for name, column in aggregates.items()]
    materialized_df = materialize(
        rows.observe(observation, count(lit(1)).alias("rows"), *metric_exprs)
    )
    return materialized_df, observation.get
