from __future__ import annotations

from contextlib import nullcontext
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, raise_error, when

from shoptide.jobs import warehouse
from shoptide.plans.warehouse import ORDER_STATUS_UPSERT_SQL
from shoptide.session import settings
from shoptide.sources import feeds, scratch, sinks, tables
from shoptide.sources.feeds import ORDER_EVENTS, USER_BEHAVIOR
from shoptide.sources.files import Location, ManagedFolders
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.events import act, to_epoch_ms, table


@pytest.fixture
def stored(spark, tmp_path):
    return tables.VersionedTable(
        spark, str(tmp_path), "id bigint, value string", floor(col("id") / 10)
    )


def values(spark, value, *ids):
    return spark.createDataFrame(
        pa.table({"id": list(ids), "value": [value] * len(ids)})
    )


def test_upsert_rewrites_only_affected_partitions(spark, stored, tmp_path):
    assert stored.read().collect() == []
    stored.upsert(values(spark, "old", -1, 1, 2, 11), ["id"], "first")
    stored.upsert(values(spark, "new", 2, 3), ["id"], "second")

    assert collect_sorted_rows(stored.read()) == [
        (-1, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (11, "old"),
    ]
    assert [path.name for path in (tmp_path / "version=2").glob("part=*")] == ["part=0"]


def test_merge_is_idempotent_even_after_later_loads(spark, stored):
    for load_id in ("a", "b", "b", "a"):
        stored.merge(
            values(spark, load_id, 1),
            load_id,
            lambda existing, incoming: existing.unionByName(incoming),
        )

    assert collect_sorted_rows(stored.read()) == [(1, "a"), (1, "b")]


def test_failed_load_leaves_table_readable_and_can_be_retried(spark, stored):
    stored.upsert(values(spark, "old", 1, 11), ["id"], "first")

    def fail_mid_write(existing, _):
        return existing.withColumn(
            "value", when(col("id") > 10, raise_error("disk full")).otherwise("half")
        )

    with pytest.raises(Exception, match="disk full"):
        stored.merge(values(spark, "new", 1, 11), "second", fail_mid_write)
    assert collect_sorted_rows(stored.read()) == [(1, "old"), (11, "old")]

    stored.upsert(values(spark, "new", 1, 11), ["id"], "second")
    assert collect_sorted_rows(stored.read()) == [(1, "new"), (11, "new")]


def test_superseded_partitions_are_deleted_only_by_the_run_that_wrote_them(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_VERSIONS_KEPT_READABLE", 1)
    previous_run_table = tables.VersionedTable(
        spark, str(tmp_path), "id bigint, value string", lit(0)
    )
    previous_run_table.upsert(values(spark, "1", 1), ["id"], "1")
    for load_id in "234":
        stored.upsert(values(spark, load_id, 1), ["id"], load_id)

    retained_versions = sorted(path.parent.name for path in tmp_path.glob("*/part=0"))
    assert retained_versions == ["version=1", "version=3", "version=4"]
    assert collect_sorted_rows(stored.read()) == [(1, "4")]


def test_order_status_is_unaffected_by_out_of_order_and_duplicate_loads(
    spark, awkward_dir, tmp_path
):
    events = ORDER_EVENTS.load(spark, awkward_dir)
    for bucket in (2, 0, 2, 1):
        warehouse.merge_order_events(
            events.filter(pmod("seq", lit(3)) == bucket), str(tmp_path)
        )

    status = warehouse.read_order_status(spark, str(tmp_path))
    assert_matches_sql(status, connect(awkward_dir), ORDER_STATUS_UPSERT_SQL)


def test_late_events_update_past_hourly_counts(spark, tmp_path):
    late_events = [act(10) | {"seq": 2}, act(20, behavior="buy") | {"seq": 3}]
    for batch in ([act(0), act(90_000)], late_events, late_events):
        warehouse.merge_item_counts(table(spark, USER_BEHAVIOR, *batch), str(tmp_path))

    counts = warehouse.item_counts_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(counts) == [
        (to_epoch_ms(3_600), 1, 2, 0, 1),
        (to_epoch_ms(93_600), 1, 1, 0, 0),
    ]


def test_dashboard_rerun_overwrites_only_hours_in_its_input(spark, tmp_path):
    other_feeds = (
        feeds.AD_CLICKS,
        feeds.MARKET_EVENTS,
        feeds.ORDER_EVENTS,
        feeds.RECEIPTS,
    )
    for views in ([act(0), act(3_600)], [act(3_600), act(3_601)]):
        inputs = [
            table(spark, USER_BEHAVIOR, *views),
            *(table(spark, feed) for feed in other_feeds),
        ]
        warehouse.refresh_dashboard(*inputs, str(tmp_path))

    dashboard = warehouse.dashboard_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(dashboard, "window_end", "page_views", "creates") == [
        (to_epoch_ms(3_600), 1, 0),
        (to_epoch_ms(7_200), 2, 0),
    ]


def test_existing_label_is_not_overwritten(spark, tmp_path):
    sinks.write_labelled(spark.range(1), "first", str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        sinks.write_labelled(spark.range(5), "first", str(tmp_path))

    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, "first")]


def test_stream_is_split_into_labelled_outputs(spark, awkward_dir, tmp_path):
    stream = ORDER_EVENTS.stream(spark, ORDER_EVENTS.path(awkward_dir))
    for label, df in sinks.split_outputs(
        stream, "event_type", ["create", "pay"]
    ).items():
        query = sinks.write_labelled(
            df, label, str(tmp_path / "out"), str(tmp_path / label)
        )
        query.processAllAvailable()
        query.stop()

    expected = ORDER_EVENTS.load(spark, awkward_dir).filter(
        "event_type IN ('create', 'pay')"
    )
    actual = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(actual, "label", "seq") == collect_sorted_rows(
        expected, "event_type", "seq"
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    (tmp_path / "someone-elses").mkdir()
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_overrides), settings(
        spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}
    ):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)

    scratch.release_workspaces()
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


@pytest.mark.parametrize(
    "master, may_use_temporary", [("yarn", False), ("local[2]", True)]
)
def test_checkpoint_dir_is_required_except_in_local_mode(master, may_use_temporary):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with (
        nullcontext()
        if may_use_temporary
        else pytest.raises(RuntimeError, match="spark.checkpoint.dir")
    ):
        scratch.get_checkpoint_dir(session)

    assert session.sparkContext.setCheckpointDir.called == may_use_temporary


def test_unmanaged_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        ManagedFolders().remove(Location(spark, str(tmp_path)))
    assert tmp_path.exists()
