"""Verify that every query with a reference SQL statement returns exactly the same rows as that SQL."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from shoptide.operators.skew import MIN_SLICE_ROWS_SETTING
from shoptide.plans.catalog import QUERIES
from shoptide.session import ROCKSDB_STATE_CONFIG, settings
from shoptide.streaming import replay
from tests.awkward import write_empty_dataset
from tests.compare import assert_matches_sql, connect, get_physical_plan

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
FORBIDDEN_PLAN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]
QUERY_SETTING = "spark.shoptide.queryUnderTest"


def two_parts(spark, state_rows):
    """Stub ``size_replay`` so a streaming job gets its input in two parts, with a restart between them."""
    return 4, 2


def compare_queries_with_sql(
    request, spark, test_func, data_dir, conf_overrides
) -> dict[str, Future]:
    """Compare the queries selected for ``test_func`` with their reference SQL.

    Queries run concurrently because a single query leaves cores idle. Return one future per query,
    holding the physical plans of its result and all intermediate writes, including micro-batches.
    """
    plans_by_query = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans_by_query[writer._df.sparkSession.conf.get(QUERY_SETTING)].append(
            get_physical_plan(writer._df)
        )
        original_write(writer, *args, **options)

    def validate_query(name: str) -> str:
        session = spark.newSession()
        with settings(session, {**conf_overrides, QUERY_SETTING: name}):
            result_df = QUERIES[name].run(session, data_dir)
            assert (
                assert_matches_sql(result_df, connect(data_dir), QUERIES[name].sql) > 0
            )
        return "\n".join([*plans_by_query[name], get_physical_plan(result_df)])

    cases = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    )
    with mock.patch.object(
        DataFrameWriter, "parquet", capture_plan_and_write
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(validate_query, name)
            for name in (case.callspec.params["name"] for case in cases)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    return compare_queries_with_sql(
        request, spark, test_on_sample_data, str(data_root / "sf0.01"), {}
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with mock.patch.object(replay, "size_replay", two_parts):
        test_func = test_on_awkward_data_with_hot_keys_and_restarts
        return compare_queries_with_sql(
            request, spark, test_func, awkward_dir, {MIN_SLICE_ROWS_SETTING: 1}
        )


@pytest.fixture(scope="module")
def on_arrival(request, spark, data_root):
    # No row of the sample data is more than six hours late.
    arrival_order_patch = mock.patch.dict(
        replay.replay.__kwdefaults__, as_arrived=True, delay="7 hours"
    )
    with arrival_order_patch, mock.patch.object(replay, "size_replay", two_parts):
        test_func = test_in_order_of_arrival_with_enough_delay
        return compare_queries_with_sql(
            request, spark, test_func, str(data_root / "sf0.01"), {}
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_data(on_sample, name):
    plan = on_sample[name].result()

    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_data_with_hot_keys_and_restarts(on_awkward, name):
    plan = on_awkward[name].result()

    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name.startswith("stream_")]
)
def test_in_order_of_arrival_with_enough_delay(on_arrival, name):
    on_arrival[name].result()


@pytest.mark.parametrize("name", ["stream_visit_sessions", "stream_order_results"])
def test_matches_sql_with_rocksdb_state_store(spark, awkward_dir, name):
    with settings(spark, ROCKSDB_STATE_CONFIG), mock.patch.object(
        replay, "size_replay", two_parts
    ):
        result_df = QUERIES[name].run(spark, awkward_dir)

    assert_matches_sql(result_df, connect(awkward_dir), QUERIES[name].sql)


def test_size_replay_scales_partitions_before_splitting_input(spark):
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_partition = replay.ROWS_PER_STATE_PARTITION
    with settings(spark, {"spark.sql.shuffle.partitions": 2_000}):
        sizes = [
            replay.size_replay(spark, state_rows)
            for state_rows in (
                10,
                1_000 * rows_per_partition,
                5_000 * rows_per_partition,
            )
        ]

    assert sizes == [(num_cores, 1), (1_000, 1), (2_000, 3)]


@pytest.mark.parametrize(
    "name",
    [
        *(name for name in QUERIES if name not in QUERIES_WITH_SQL),
        "click_fraud_rings",
        "frequent_baskets",
        "hot_pages_job",
        "order_status_upsert",
        "page_click_depth",
        "page_importance",
        "tx_reconcile_job",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    write_empty_dataset(tmp_path)

    assert QUERIES[name].run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", ["feed_quality_report", "feed_lateness_profile"])
def test_empty_feeds_are_still_reported(spark, tmp_path, name):
    write_empty_dataset(tmp_path)
    result_df = QUERIES[name].run(spark, str(tmp_path))

    assert assert_matches_sql(result_df, connect(str(tmp_path)), QUERIES[name].sql) > 0
