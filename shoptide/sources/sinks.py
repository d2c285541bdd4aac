"""Output sinks. None of them overwrites or deletes existing data."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from shoptide.sources.feeds import column_names, read_parquet
from shoptide.sources.files import Location, join
from shoptide.sources.scratch import new_workspace

_ALL_ROWS = 2**30


@dataclass(frozen=True)
class Output:
    """A job output, stored as a Parquet directory named ``label`` under the job's output root."""

    label: str
    schema: str

    def path(self, root: str) -> str:
        return join(root, self.label)

    def select(self, df: DataFrame) -> DataFrame:
        """Select this output's columns from ``df``."""
        return df.select(*column_names(self.schema))

    def append(self, df: DataFrame, root: str, load: str) -> None:
        """Atomically append ``df``, unless a load with this name already exists."""
        output_dir = Location(df.sparkSession, self.path(root))
        publish_atomically(self.select(df), output_dir, f"load={load}")

    def read(
        self, spark: SparkSession, root: str, load: str | None = None
    ) -> DataFrame:
        """Read all rows written so far, or only those of ``load``. The result is empty if none exist."""
        output_dir = Location(
            spark, join(self.path(root), f"load={load}") if load else self.path(root)
        )
        return read_parquet(
            spark, self.schema, *([output_dir.path] if output_dir.exists() else [])
        )


def publish_atomically(
    df: DataFrame,
    parent: Location,
    name: str,
    partition_by: Sequence[str] = (),
    notes: Mapping[str, str] | None = None,
) -> None:
    """Atomically publish ``df`` as the directory ``parent / name``, unless it already exists.

    Data is written to a hidden staging directory and then renamed, so readers never see partial
    or failed writes. ``notes`` maps the names of small sidecar files to their contents.
    """
    if (parent / name).exists():
        return
    staging_dir = parent / f"_staging-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging_dir.path)
    for file_name, text in (notes or {}).items():
        (staging_dir / file_name).write_text(text)
    staging_dir.move_to(parent / name)


def write_labelled(
    df: DataFrame,
    label: str,
    path: str | None = None,
    checkpoint: str | None = None,
    preview_rows: int | None = None,
) -> StreamingQuery | None:
    """Write a labelled batch or stream under ``path``, or to the console if ``path`` is None.

    Each label has its own directory, ``label=<label>``, which must not exist before a batch write.
    For a stream, returns the running query, which can be resumed only if ``checkpoint`` is given.
    Console output shows every row unless ``preview_rows`` limits the number per batch.
    """
    if path is None:
        df = df.select(lit(label).alias("label"), "*")
        sink_options = {
            "format": "console",
            "truncate": False,
            "numRows": preview_rows or _ALL_ROWS,
        }
    else:
        sink_options = {"format": "parquet", "path": labelled_path(path, label)}
    if df.isStreaming:
        checkpoint = checkpoint or new_workspace(df.sparkSession, "progress").path
        return df.writeStream.start(checkpointLocation=checkpoint, **sink_options)
    df.write.save(**sink_options)
    return None


def print_labelled(df: DataFrame, label: str) -> None:
    """Print each row as a JSON line prefixed with ``label``, fetching one partition at a time."""
    for (line,) in df.select(to_json(struct("*"))).toLocalIterator():
        print(f"{label}> {line}", flush=True)


def labelled_path(path: str, label: str) -> str:
    """Return the directory that `write_labelled` uses for ``label``."""
    if not label or "/" in label:
        raise ValueError(f"a label must be usable as a folder name, got {label!r}")
    return join(path, f"label={label}")


def split_outputs(
    df: DataFrame, tag_column: str, tags: Sequence[str]
) -> dict[str, DataFrame]:
    """Split a batch or stream into one DataFrame per tag."""
    return {tag: df.filter(col(tag_column) == tag) for tag in tags}


def write_split(df: DataFrame, tag_column: str, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``tag_column`` in a single pass and return the written data."""
    df.write.partitionBy(tag_column).parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)
