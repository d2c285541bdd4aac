"""Tests that rows written and scanned scale with a job's input and output, not with its total stored data."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import permutations
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shoptide.analytics import items_sql, payments, shoppers
from shoptide.jobs import marketing, profiles, rankings, timeouts, traffic, warehouse
from shoptide.models import recommendations
from shoptide.operators import cooccurrence
from shoptide.operators.skew import ROWS_PER_TASK_SETTING, HotKeys
from shoptide.session import ROCKSDB_STATE_CONFIG, settings
from shoptide.sources.feeds import AD_CLICKS, ORDER_EVENTS, RECEIPTS, USER_BEHAVIOR
from shoptide.sources.logs import BEHAVIOR_LINES
from shoptide.sources.tables import SummaryTable
from shoptide.streaming.job import StreamConfig, quarantine_output
from tests.awkward import write_table
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.events import (
    START_SECONDS,
    StreamJobHarness,
    act,
    click,
    create,
    to_epoch_ms,
    pay,
    receipt,
    table,
)


def count_rows_written(directory: Path, action) -> int:
    """Run ``action`` and count the rows in the new Parquet files it writes under ``directory``."""
    existing_files = set(directory.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(directory.rglob("*.parquet")) - existing_files
    )


def track_max_task_rows(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a function and return a list recording its first argument's largest partition row count on each call."""
    original_func = getattr(module, func_name)
    max_task_rows = []

    def wrapper(df, *args):
        rows_per_task = Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        )
        max_task_rows.append(max(rows_per_task.values()))
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, wrapper)
    return max_task_rows


@pytest.mark.parametrize(
    "start, feed, event, most",
    [
        (
            rankings.hot_items,
            USER_BEHAVIOR,
            lambda second, key: act(second, item=key),
            3,
        ),
        (
            rankings.hot_items_changelog,
            USER_BEHAVIOR,
            lambda second, key: act(second, item=key),
            63,
        ),
        (marketing.ad_clicks, AD_CLICKS, click, 3),
    ],
    ids=["panes", "changelog", "cap"],
)
def test_single_event_batch_writes_few_state_rows(
    spark, tmp_path, start, feed, event, most
):
    job = StreamJobHarness(spark, tmp_path, start, feed)
    initial_events = [*(event(1, key) for key in range(100_000)), event(2, 0)]

    assert (
        count_rows_written(job.checkpoint, partial(job.run, initial_events)) >= 100_000
    )
    assert count_rows_written(job.checkpoint, partial(job.run, [event(3, 7)])) <= most


@pytest.mark.parametrize(
    "start, passes",
    [
        (rankings.hot_items, 1),
        (profiles.shopper_profiles, 1),
        (timeouts.cart_abandonment, 2),
    ],
)
def test_quarantine_adds_no_extra_source_scan(spark, tmp_path, start, passes):
    # Synthetic lines, two deliberately malformed. An invalid line's future timestamp must not close any window.
    lines = [
        f"1,1,1,pv,{START_SECONDS}",
        f"1,1,1,cart,{START_SECONDS}",
        "junk",
        f"x,1,1,pv,{START_SECONDS + 86_400}",
    ]
    config = StreamConfig(
        *(str(tmp_path / name) for name in ("lines.parquet", "output", "checkpoint"))
    )
    write_table(
        Path(config.source),
        BEHAVIOR_LINES.lines,
        [{"seq": i, "line": line} for i, line in enumerate(lines)],
    )

    (query,) = start(spark, config).queries

    assert sum(
        progress.numInputRows for progress in query.recentProgress
    ) == passes * len(lines)
    assert collect_sorted_rows(
        quarantine_output(BEHAVIOR_LINES).read(spark, config.output), "seq"
    ) == [(2,), (3,)]
    assert rankings.HOT_ITEMS.read(spark, config.output).isEmpty()
    assert timeouts.ABANDONED_CARTS.read(spark, config.output).isEmpty()


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(next(iter(ROCKSDB_STATE_CONFIG)))

    job_run = StreamJobHarness(
        session, tmp_path, traffic.page_views, USER_BEHAVIOR
    ).run([act(1)])

    assert "rocksdb" in str(
        job_run.queries[0].lastProgress.stateOperators[0].customMetrics
    )


def test_small_merge_into_large_order_table_writes_few_rows(spark, tmp_path):
    def merge_events(first_seq: int, *events: dict) -> None:
        events_df = table(spark, ORDER_EVENTS, *events).withColumn(
            "seq", col("seq") + first_seq
        )
        warehouse.merge_order_events(events_df, str(tmp_path))

    merge_events(0, *(create(0, order_id) for order_id in range(5_000)))

    assert (
        count_rows_written(
            tmp_path, partial(merge_events, 5_000, pay(1, 17), pay(1, 4_000))
        )
        <= 4
    )
    status_df = warehouse.read_order_status(spark, str(tmp_path))
    assert collect_sorted_rows(status_df.filter("status = 'paid'"), "order_id") == [
        (17,),
        (4_000,),
    ]


def test_summary_table_compacts_parts_across_loads(spark, tmp_path):
    summary = SummaryTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    for load_index in range(12):
        summary.add(spark.range(load_index, load_index + 2), f"load-{load_index}")

    assert collect_sorted_rows(summary.read()) == [(i,) for i in range(13)]
    assert (
        len(
            {
                path.split("version=")[1].split("/")[0]
                for path in summary.read_parts().inputFiles()
            }
        )
        <= 3
    )
    assert summary.read_parts(before="load-11").distinct().count() == 12


def test_cooccurrence_with_skewed_group_is_exact_and_scales_linearly(spark):
    def generate_member_groups(num_members: int) -> dict[int, set[int]]:
        rng = random.Random(0)
        return {
            member: {-1, *rng.sample(range(num_members // 5), 3)}
            for member in range(num_members)
        }

    def build_memberships(num_members: int):
        rows = [
            (member, group)
            for member, groups in generate_member_groups(num_members).items()
            for group in groups
        ]
        return spark.createDataFrame(rows, "member bigint, group bigint")

    small_count, large_count = (
        cooccurrence._compute_overlaps(
            build_memberships(n), 14, min_shared=3
        ).profile_pairs.count()
        for n in (300, 600)
    )
    assert large_count < 2.5 * small_count

    member_groups = generate_member_groups(300)
    overlaps = {
        (a, b): len(member_groups[a] & member_groups[b])
        for a, b in permutations(member_groups, 2)
    }
    degrees = dict(
        collect_sorted_rows(
            cooccurrence.build_cooccurrence_graph(build_memberships(300), 3, 14).degrees
        )
    )
    assert degrees == Counter(a for (a, _), n in overlaps.items() if n >= 3)
    top_members = {
        a: sorted(set(member_groups) - {a}, key=lambda b: (-overlaps[a, b], b))[:50]
        for a in member_groups
    }
    assert collect_sorted_rows(
        cooccurrence.top_cooccurring_members(build_memberships(300), 50, 14)
    ) == sorted(
        (a, b, overlaps[a, b], rank)
        for a in member_groups
        for rank, b in enumerate(top_members[a], 1)
    )


def test_sql_ranking_aggregates_before_exploding_into_windows(spark, awkward_dir):
    view = items_sql.register_event_view(USER_BEHAVIOR.load(spark, awkward_dir))

    plan = get_physical_plan(items_sql.hot_items_sql(spark, view))

    assert "Expand" not in plan and plan.rindex("Generate") < plan.rindex(
        "HashAggregate"
    )


@pytest.mark.parametrize("items", [500, 2_000])
def test_sql_ranking_task_size_stays_bounded_as_item_count_grows(
    spark, monkeypatch, items
):
    view = items_sql.register_event_view(
        table(spark, USER_BEHAVIOR, *(act(1, item=item) for item in range(items)))
    )
    max_task_rows = track_max_task_rows(monkeypatch, items_sql, "rank_counts")

    with settings(spark, {ROWS_PER_TASK_SETTING: 1_000}):
        ranking = collect_sorted_rows(items_sql.hot_items_sql(spark, view))

    assert max(max_task_rows) < 1_500
    assert ranking == [
        (item, to_epoch_ms(300 * step), 1, item + 1)
        for item in range(5)
        for step in range(1, 13)
    ]


def test_changelog_task_size_accounts_for_new_and_stored_panes(
    spark, tmp_path, monkeypatch
):
    job = StreamJobHarness(
        spark, tmp_path, rankings.hot_items_changelog, USER_BEHAVIOR, delay="1 day"
    )
    max_task_rows = track_max_task_rows(monkeypatch, items_sql, "rank_counts")

    with settings(spark, {ROWS_PER_TASK_SETTING: 1_000}):
        job.run(
            [act(3_600 * hour, item=item) for item in range(600) for hour in range(3)]
        )
        job.run([act(7_200, item=item) for item in range(600)])

    assert max(max_task_rows) < 1_800
    assert collect_sorted_rows(
        rankings.current_ranking(rankings.RANK_CHANGES.read(spark, str(job.output)))
    ) == [
        (item, to_epoch_ms(300 * step), 1 + (step > 24), item + 1)
        for item in range(5)
        for step in range(1, 37)
    ]


def test_recommendation_ranking_task_size_is_bounded(spark, monkeypatch):
    history_df = table(
        spark, USER_BEHAVIOR, *(act(1, user, item=user % 20) for user in range(2_000))
    )
    max_task_rows = track_max_task_rows(monkeypatch, recommendations, "top_n")
    original_conf = spark.conf.getAll

    with settings(spark, {ROWS_PER_TASK_SETTING: 1_000}):
        recommended_rows = collect_sorted_rows(
            recommendations.recommend(history_df), "user_id", "row_num", "item_id"
        )

    assert max(max_task_rows) <= 1_000
    assert spark.conf.getAll == original_conf
    assert recommended_rows == [
        (user, index + 1, index + (index >= user % 20))
        for user in range(2_000)
        for index in range(10)
    ]


def test_skewed_user_sessions_do_not_rescan_source_table(spark, awkward_dir, sliced):
    sessions_df = shoppers.user_sessions(USER_BEHAVIOR.load(spark, awkward_dir))

    assert not [path for path in sessions_df.inputFiles() if USER_BEHAVIOR.name in path]


@pytest.mark.parametrize("repeats", [0, 100], ids=["even", "crowded"])
def test_payment_matching_samples_ledger_once(request, spark, repeats):
    if repeats:
        request.getfixturevalue("sliced")
    tx_ids = [*map(str, range(200)), *["monitor"] * repeats]
    payments_df = table(spark, ORDER_EVENTS, *(pay(0, tx=tx_id) for tx_id in tx_ids))
    receipts_df = table(spark, RECEIPTS, *(receipt(-3, tx_id) for tx_id in tx_ids))

    with mock.patch.object(HotKeys, "find", wraps=HotKeys.find) as find_spy:
        pairs_df = payments.matched_pairs(
            payments.build_ledger(payments_df, receipts_df)
        )

    assert pairs_df.count() == 200 + repeats**2
    # The ledger is in memory, so any file-backed DataFrame reads a materialized intermediate result.
    assert sum(not call.args[0].inputFiles() for call in find_spy.call_args_list) == 1
    assert bool(pairs_df.inputFiles()) == bool(repeats)
