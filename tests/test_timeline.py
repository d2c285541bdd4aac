from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from shoptide.operators import skew
from shoptide.operators.skew import HotKeys, skew_join
from shoptide.operators.timeline import (
    KeyedTimeline,
    after,
    before,
    greatest,
    least,
    nearest,
    total,
)
from shoptide.session import settings
from tests.compare import get_physical_plan, collect_sorted_rows

_SOURCE = random.Random(5)
ROWS = [
    {
        "key": _SOURCE.choice(["hot", "hot", None, f"k{_SOURCE.randrange(40)}"]),
        "at": ts,
        # Mostly null, so that some slices are entirely null and values must propagate across several slices.
        "value": _SOURCE.randrange(-50, 50) if _SOURCE.random() < 0.06 else None,
    }
    for ts in _SOURCE.sample(range(10_000), 900)
]
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


def make_skewed_df(spark):
    key = when(xxhash64("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(400_000).withColumn("key", key)


def largest_task_share(df, column):
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count(lit(1)), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("with_hot_keys", [True, False])
def test_window_aggregates_match_naive_scan(request, rows, keys, with_hot_keys):
    if with_hot_keys:
        request.getfixturevalue("sliced")
    value = col("value")
    result = KeyedTimeline.of(rows, keys, ["at"]).numbered(
        "place",
        last=before(nearest(value)),
        next=after(nearest(value)),
        sum_before=before(total(value)),
        high_after=after(greatest(value)),
        low=least(value),
        size=total(lit(1)),
    )

    for row in result.rows.collect():
        group_rows = sorted(
            (r["at"], r["value"]) for r in ROWS if not keys or r["key"] == row.key
        )
        preceding = [v for ts, v in group_rows if ts < row.at and v is not None]
        following = [v for ts, v in group_rows if ts > row.at and v is not None]
        assert (row.place, row.size) == (
            group_rows.index((row.at, row.value)) + 1,
            len(group_rows),
        )
        assert (row.last, row.sum_before) == (
            (preceding[-1], sum(preceding)) if preceding else (None, None)
        )
        assert (row.next, row.high_after) == (
            (following[0], max(following)) if following else (None, None)
        )
        assert row.low == min((v for _, v in group_rows if v is not None), default=None)
    assert result.rows.count() == len(ROWS)


def test_only_high_frequency_keys_are_detected_as_hot(rows, sliced):
    hot_key_rows = (
        HotKeys.find(rows, ["key"]).with_slice_count(rows).filter("_slices > 1")
    )

    assert collect_sorted_rows(hot_key_rows.select("key").distinct()) == [
        (None,),
        ("hot",),
    ]


def test_timeline_uses_single_shuffle_without_hot_keys(rows):
    timeline = KeyedTimeline.of(rows, ["key"], ["at"]).numbered("place")
    plan = get_physical_plan(timeline.add(next=after(nearest(col("place")))).rows)

    assert plan.count("Exchange") == 1


def test_hot_key_is_distributed_across_tasks(spark):
    with settings(spark, FIXED_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": 32}):
        numbered = (
            KeyedTimeline.of(make_skewed_df(spark), ["key"], ["id"])
            .numbered("place")
            .rows
        )

        assert largest_task_share(numbered, "place") < 0.15


def test_thousands_of_slices_are_planned_quickly(spark, sliced):
    with settings(spark, {"spark.sql.shuffle.partitions": 5_000}):
        numbered = (
            KeyedTimeline.of(spark.range(200_000), [], ["id"]).numbered("place").rows
        )
    start_time = time.monotonic()

    assert numbered.filter("place = id + 1").count() == 200_000
    assert time.monotonic() - start_time < 30


def test_hot_key_duplicates_are_collapsed_with_count(spark):
    skewed_df = make_skewed_df(spark).select("key", lit(0).alias("at"))
    collapsed_df = KeyedTimeline.of(skewed_df, ["key"], ["at"], copies="n").rows

    assert collect_sorted_rows(collapsed_df.filter("key = -1"), "n") == [
        (skewed_df.filter("key = -1").count(),)
    ]


def test_nearest_requires_direction(rows):
    with pytest.raises(ValueError):
        KeyedTimeline.of(rows, ["key"], ["at"]).add(value=nearest(col("value")))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, sliced, how):
    right_df = spark.createDataFrame(
        pa.table({"key": ["hot", "hot", "k1", None], "extra": [1, 2, 3, 4]})
    )

    assert collect_sorted_rows(
        skew_join(rows, right_df, ["key"], how)
    ) == collect_sorted_rows(rows.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_tasks(spark):
    right_df = spark.range(-1, 1_000).select(
        col("id").alias("key"), col("id").alias("extra")
    )
    with settings(spark, FIXED_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": 32}):
        joined_df = skew_join(make_skewed_df(spark), right_df, ["key"], "left")

        assert largest_task_share(joined_df, "extra") < 0.15


@pytest.mark.parametrize(
    "limit, strategy", [(2, "BroadcastHashJoin [key"), (1, "SortMergeJoin [key")]
)
def test_excluded_keys_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    skewed_df = make_skewed_df(spark)
    excluded_keys = spark.range(-2, 0).toDF("key")
    with settings(spark, FIXED_PARTITIONS_CONF):
        filtered_df = skew.broadcast_join_if_small(
            skewed_df, excluded_keys, ["key"], "anti"
        )

        assert strategy in get_physical_plan(filtered_df)
        assert filtered_df.count() == skewed_df.filter("key >= 0").count()
