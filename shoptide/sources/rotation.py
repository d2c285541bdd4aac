"""Log rotation handling: track files by content fingerprint across renames, replacements and appends."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.operators.timeline import KeyedTimeline
from shoptide.sources.files import Location
from shoptide.sources.scratch import materialize, materialize_with_metrics
from shoptide.sources.sinks import Output

_FILE_STATE_COLUMNS = ["file", "modified", "lines", "head", "fingerprint"]
_REGISTRY_SCHEMA = "number bigint, revision bigint, file string, modified bigint, lines bigint, head bigint, fingerprint bigint"


def assign_file_numbers(lines_df: DataFrame, root: str, label: str) -> DataFrame:
    """Assign each file a number that is stable across runs and return ``file, number``.

    ``lines_df`` has the columns ``file, modified, line_no, line``. A registry under ``root`` stores a
    content fingerprint for each number. A file that starts with the registered lines keeps the number
    if it is at the registered path or was renamed from it. All other files get new numbers, oldest
    first, even if their content duplicates another file's.
    """
    spark = lines_df.sparkSession
    registry = Output(label, _REGISTRY_SCHEMA)
    latest_df = (
        registry.read(spark, root)
        .groupBy("number")
        .agg(F.max(struct("revision", *_FILE_STATE_COLUMNS)).alias("was"))
    )
    registered_df, registry_metrics = materialize_with_metrics(
        latest_df,
        number=zeroifnull(F.max("number")),
        revision=zeroifnull(F.max("was.revision")),
    )
    files_df = materialize(
        lines_df.groupBy("file", "modified").agg(
            count(lit(1)).alias("lines"),
            _fingerprint(1).alias("head"),
            _fingerprint().alias("fingerprint"),
        )
    )
    matched_df = registered_df.select("was.file", "number").limit(0)
    if registry_metrics["rows"]:
        matched_df = _filter_prefix_matches(
            lines_df, files_df.join(registered_df, col("file") == col("was.file"))
        ).select("file", "number")
        unmatched_files_df = files_df.join(matched_df, "file", "anti")
        unmatched_entries_df = registered_df.join(matched_df, "number", "anti")
        rename_candidates_df = _filter_prefix_matches(
            lines_df,
            unmatched_files_df.join(
                unmatched_entries_df, col("head") == col("was.head")
            ),
        )
        matched_df = matched_df.union(
            spark.createDataFrame(
                _detect_renamed_files(rename_candidates_df), matched_df.schema
            )
        )

    new_files_df = (
        KeyedTimeline.of(
            files_df.join(matched_df, "file", "anti"), [], ["modified", "file"]
        )
        .numbered("number")
        .rows
    )
    entries_df = files_df.join(matched_df, "file").unionByName(
        new_files_df.withColumn("number", col("number") + registry_metrics["number"])
    )
    entries_df = materialize(
        entries_df.withColumn(
            "revision", lit(registry_metrics["revision"] + 1).cast("bigint")
        )
    )
    changed_df = entries_df.join(
        registered_df.select("number", "was.*"),
        ["number", *_FILE_STATE_COLUMNS],
        "anti",
    )
    if not changed_df.isEmpty():
        registry.append(
            changed_df, root, f"revision-{registry_metrics['revision'] + 1}"
        )
    return entries_df.select("file", "number")


def _fingerprint(max_lines: Column | int | None = None) -> Column:
    """Return an aggregate hash of a file's lines and line numbers, limited to the first ``max_lines`` if set."""
    line_hash = xxhash64("line_no", "line")
    return bit_xor(
        line_hash if max_lines is None else when(col("line_no") <= max_lines, line_hash)
    )


def _filter_prefix_matches(lines_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Keep the (file, registry entry) pairs in which the file starts with the registered lines."""
    joined_df = lines_df.join(
        candidates_df.select("file", "lines", "number", "was"), "file"
    )
    prefix_hashes_df = joined_df.groupBy(
        "file", "modified", "lines", "number", "was"
    ).agg(_fingerprint(col("was.lines")).alias("start"))
    return materialize(prefix_hashes_df.filter(col("start") == col("was.fingerprint")))


def _detect_renamed_files(candidates_df: DataFrame) -> list[tuple[str, int]]:
    """Return ``(file, number)`` for prefix matches that are renames. Raise ValueError if ambiguous."""

    def is_renamed(candidate: Row) -> bool:
        old_path_mtime = Location.of_uri(
            candidates_df.sparkSession, candidate.was.file
        ).modified_ms()
        if old_path_mtime == candidate.was.modified:
            return False
        if (
            candidate.lines == candidate.was.lines
            and candidate.modified == candidate.was.modified
        ):
            return True
        if old_path_mtime is None and candidate.lines > candidate.was.lines:
            raise ValueError(
                f"cannot tell whether {candidate.file} continues {candidate.was.file}, which is gone"
            )
        # A new file at the old path means the log was rotated.
        return old_path_mtime is not None

    renames = [
        (candidate.file, candidate.number)
        for candidate in candidates_df.toLocalIterator()
        if is_renamed(candidate)
    ]
    match_counts = Counter(key for pair in renames for key in pair)
    if ambiguous_files := sorted(
        file
        for file, number in renames
        if match_counts[file] > 1 or match_counts[number] > 1
    ):
        raise ValueError(
            f"cannot tell which of these files were loaded under another name: {ambiguous_files}"
        )
    return renames
