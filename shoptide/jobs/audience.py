"""Persisted HyperLogLog sketches and Bloom filters of past visitors, to avoid rescanning the log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, hll_union_agg, lit

from shoptide.analytics import audience
from shoptide.functions.time import local_day
from shoptide.jobs.warehouse import window_day_partition
from shoptide.operators import bloom
from shoptide.operators.bloom import BloomFilter
from shoptide.operators.filters import filter_page_views
from shoptide.sources.feeds import read_parquet
from shoptide.sources.files import Location
from shoptide.sources.loads import content_fingerprint
from shoptide.sources.sinks import publish_atomically
from shoptide.sources.tables import VersionedTable

# Ten filters cover millionfold growth with a combined false positive rate of at most 2%.
_MAX_ERROR_PER_FILTER = 0.002
_FILTER_GROWTH_FACTOR = 4
_SIZES_METADATA_FILE = "_sizes"


def sketch_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by `merge_hourly_sketches`."""
    return VersionedTable(
        spark, path, "window_end bigint, sketch binary", window_day_partition()
    )


def merge_hourly_sketches(
    user_behavior: DataFrame, path: str, load: str | None = None
) -> None:
    """Merge a load's visitors into the stored hourly HyperLogLog sketches."""

    def union_sketches(existing: DataFrame, updates: DataFrame) -> DataFrame:
        by_hour = existing.unionByName(updates).groupBy("window_end")
        return by_hour.agg(hll_union_agg("sketch").alias("sketch"))

    table = sketch_table(user_behavior.sparkSession, path)
    table.merge(
        audience.hourly_sketches(user_behavior),
        load or content_fingerprint(user_behavior),
        union_sketches,
    )


def count_new_visitors(user_behavior: DataFrame, path: str) -> DataFrame:
    """Count new and returning visitors over complete days, and persist them for the next run.

    ``path`` holds Bloom filter snapshots named after the last day they cover. A run starts from
    the latest snapshot that ends before its own first day, so reprocessing the same days gives
    the same result. A rerun adds any late-arriving visitors to new versions of its own snapshot
    and of all later ones.
    """
    views = filter_page_views(user_behavior, "user_id", "event_time")
    input_stats = views.agg(
        F.min(local_day()), F.max(local_day()), approx_count_distinct("user_id")
    )
    first_day, last_day, approx_user_count = input_stats.first()
    size = bloom.required_word_count(2 * approx_user_count)
    if first_day is None:
        return audience.new_visitors(views, size)

    snapshot_root = Location(views.sparkSession, path)
    snapshot_names = snapshot_root.names()
    latest_by_day = {name.partition("_")[0]: name for name in snapshot_names}
    first_key = f"through={first_day}"
    last_key = f"through={last_day}"

    def read_latest_snapshot(day_keys: list[str]) -> list[BloomFilter]:
        return (
            _read_bloom_filters(snapshot_root / latest_by_day[max(day_keys)])
            if day_keys
            else []
        )

    for day_key in {
        last_key,
        *(day_key for day_key in latest_by_day if day_key >= first_key),
    }:
        views_to_date = views.filter(local_day() <= day_key.removeprefix("through="))
        filters = read_latest_snapshot([key for key in latest_by_day if key <= day_key])
        _write_bloom_filters(
            _remember(views_to_date, filters, size),
            snapshot_root,
            f"{day_key}_{len(snapshot_names):09d}",
        )
    return audience.new_visitors(
        views,
        size,
        read_latest_snapshot([key for key in latest_by_day if key < first_key]),
    )


def _remember(
    views: DataFrame, filters: list[BloomFilter], size: int
) -> list[BloomFilter]:
    """Add visitors to the latest filter, or to a new, larger one if it would exceed the error limit."""
    if filters:
        updated_filter = filters[-1].including(views, "user_id")
        if updated_filter.error_rate() <= _MAX_ERROR_PER_FILTER:
            return [*filters[:-1], updated_filter]
        size = max(size, _FILTER_GROWTH_FACTOR * updated_filter.size)
    return [*filters, BloomFilter.of(views, "user_id", size)]


def _write_bloom_filters(
    filters: list[BloomFilter], parent: Location, name: str
) -> None:
    pages = (
        bloom_filter.pages.withColumn("size", lit(bloom_filter.size).cast("bigint"))
        for bloom_filter in filters
    )
    sizes = " ".join(str(bloom_filter.size) for bloom_filter in filters)
    publish_atomically(
        reduce(DataFrame.unionByName, pages),
        parent,
        name,
        notes={_SIZES_METADATA_FILE: sizes},
    )


def _read_bloom_filters(snapshot_dir: Location) -> list[BloomFilter]:
    pages = read_parquet(
        snapshot_dir.spark,
        "size bigint, page bigint, words array<bigint>",
        snapshot_dir.path,
    )
    sizes = map(int, (snapshot_dir / _SIZES_METADATA_FILE).read_text().split())
    return [
        BloomFilter(size, pages.filter(col("size") == size).drop("size"))
        for size in sizes
    ]
