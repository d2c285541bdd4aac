"""Tests for inputs and reruns that could cause silent data loss or duplication."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from shoptide.jobs import (
    audience,
    counts,
    ingest,
    marketing,
    payments,
    rankings,
    repairs,
    timeouts,
    traffic,
    warehouse,
)
from shoptide.models import forecast
from shoptide.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from shoptide.sources.loads import compute_range_boundaries
from shoptide.sources.logs import ORDER_LINES
from shoptide.sources.sinks import write_labelled
from shoptide.streaming.job import TEXT
from shoptide.streaming.ordered import late_events_output
from tests.compare import collect_sorted_rows
from tests.events import (
    START_SECONDS,
    StreamJobHarness,
    act,
    click,
    create,
    pay,
    receipt,
    request,
    table,
)

DAY = 86_400
EPOCH_BOUNDARY_OFFSETS = [-100_000 - START_SECONDS, -START_SECONDS, 0]


@pytest.fixture
def live(spark, tmp_path):
    return partial(StreamJobHarness, spark, tmp_path)


@pytest.mark.parametrize(
    "start, feed, event, output, rows_per_event",
    [
        (timeouts.order_timeouts, ORDER_EVENTS, create, timeouts.TIMED_OUT, 1),
        (counts.item_views, USER_BEHAVIOR, act, counts.item_views.output, 12),
        (rankings.hot_items_changelog, USER_BEHAVIOR, act, rankings.RANK_CHANGES, 12),
        (traffic.dedupe_behavior, USER_BEHAVIOR, act, traffic.CLEAN_BEHAVIOR, 1),
        (traffic.visit_sessions, ACCESS_LOG, request, traffic.VISITS, 1),
        (marketing.ad_reach, AD_CLICKS, click, marketing.AD_REACH, 1),
    ],
    ids=["ordered", "panes", "changelog", "dedupe", "sessions", "days"],
)
def test_events_at_or_before_epoch_are_counted_across_restart(
    live, start, feed, event, output, rows_per_event
):
    job = live(start, feed)
    before_epoch, at_epoch, after_epoch = map(event, EPOCH_BOUNDARY_OFFSETS)
    job.run([before_epoch])
    job.run([at_epoch, after_epoch], end_of_input=True)

    assert output.read(job.spark, str(job.output)).count() == 3 * rows_per_event


def test_windows_of_any_size_are_epoch_aligned(live):
    job = live(partial(traffic.unique_visitors, size="7 seconds"), USER_BEHAVIOR)
    job.run([act(-1 - START_SECONDS), act(-START_SECONDS)], end_of_input=True)

    assert job.written(traffic.VISITORS) == [(0, 1), (7_000, 1)]


def test_every_order_event_is_processed_or_routed_to_late_output(live):
    job = live(timeouts.order_timeouts, ORDER_EVENTS)
    job.run([create(0, 1), create(10.5, 2)])
    job.run([pay(8, 1), create(10.499, 3), create(10.5, 4)], end_of_input=True)

    assert job.written(timeouts.TIMED_OUT, "order_id") == [(1,), (2,), (4,)]
    assert job.written(late_events_output(ORDER_EVENTS), "order_id", "event_type") == [
        (1, "pay"),
        (3, "create"),
    ]


def test_late_payments_and_receipts_are_routed_to_per_feed_outputs(live):
    job = live(payments.pair_payments, ORDER_EVENTS, RECEIPTS)
    job.run([pay(50, tx="a")], [receipt(20, "b")])
    job.run([pay(19, tx="c"), pay(21, tx="b")], [receipt(3, "d")], end_of_input=True)

    assert [job.written(late_events_output(feed), "tx_id") for feed in job.feeds] == [
        [("c",)],
        [("d",)],
    ]
    assert job.written(payments.OUTPUTS["matched"], "tx_id") == [("b",)]


def test_event_too_late_to_deduplicate_is_routed_to_late_output(live):
    job = live(traffic.dedupe_behavior, USER_BEHAVIOR)
    job.run([act(10, 1)])
    job.run([act(11, 2)])
    job.run([act(7, 3), act(11, 2), act(12, 4)])

    assert job.written(traffic.CLEAN_BEHAVIOR, "user_id") == [(1,), (2,), (4,)]
    assert job.written(late_events_output(USER_BEHAVIOR), "user_id") == [(3,)]


def test_late_events_correct_outcomes_exactly_once(spark, live):
    job = live(repairs.order_outcomes, ORDER_EVENTS)
    job.run([create(0, 1), create(5, 2), pay(6, 2), create(1_000, 3)])
    job.run([pay(10, 1), create(20, 4)], end_of_input=True)
    job.run(end_of_input=True)

    assert job.written(repairs.CORRECTIONS, "order_id", "status") == [
        (1, "paid"),
        (4, "timed_out"),
    ]
    assert collect_sorted_rows(
        repairs.read_outcomes(spark, str(job.output)).drop("create_seq")
    ) == [
        (1, "timed_out", "paid", 1),
        (2, "paid", "paid", 0),
        (3, "timed_out", "timed_out", 0),
        (4, "missed", "timed_out", 1),
    ]


@pytest.mark.parametrize("start", [traffic.dedupe_behavior, traffic.page_views])
def test_output_rejects_different_checkpoint(live, start):
    job = live(start, USER_BEHAVIOR)
    job.run([act(1)])
    job.checkpoint = job.checkpoint.with_name("another")

    with pytest.raises(
        (RuntimeError, StreamingQueryException), match="another checkpoint"
    ):
        job.run([act(2)])


def test_console_prints_all_rows_of_selected_outputs(live, capsys):
    job = live(
        partial(marketing.ad_clicks, max_count=1, keep_passed=True),
        AD_CLICKS,
        console=("warnings",),
    )
    job.run(
        [click(second, user) for user in range(25) for second in (1, 2)],
        end_of_input=True,
    )

    assert [line.split(">")[0] for line in capsys.readouterr().out.splitlines()] == [
        "warnings"
    ] * 25
    assert job.written(marketing.PASSED_CLICKS, "user_id", "city") == [
        (user, "port") for user in range(25)
    ]


@pytest.mark.parametrize("preview_rows, shown", [(None, 2**30), (3, 3)])
def test_console_output_is_limited_only_when_preview_rows_is_set(
    spark, monkeypatch, preview_rows, shown
):
    options = {}
    monkeypatch.setattr(
        type(spark.range(1).write), "save", lambda _, **kwargs: options.update(kwargs)
    )

    write_labelled(spark.range(30), "ids", preview_rows=preview_rows)

    assert options["numRows"] == shown


def write_orders(path: Path, order_ids: list[int], modified: int) -> None:
    """Write a synthetic order log with the given modification time."""
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{order_id},create,,{START_SECONDS}\n" for order_id in order_ids)
    )
    os.utime(path, (modified, modified))


def test_log_rotation_does_not_drop_or_duplicate_lines(spark, tmp_path):
    log_path = tmp_path / "raw logs" / "app.log"

    def ingest_order_ids() -> list[int]:
        ingested_df = ingest.ingest(
            spark, ORDER_LINES, str(log_path.parent), str(tmp_path / "out"), TEXT
        )
        return [
            order_id
            for _, order_id in collect_sorted_rows(ingested_df, "seq", "order_id")
        ]

    write_orders(log_path, [1, 2], modified=1_000)
    ingest_order_ids()
    log_path.rename(log_path.with_suffix(".1"))
    write_orders(log_path, [3, 4, 5], modified=2_000)
    assert ingest_order_ids() == [1, 2, 3, 4, 5]

    write_orders(log_path.with_suffix(".2"), [3, 4, 5, 6], modified=3_000)
    write_orders(log_path, [7], modified=4_000)
    write_orders(log_path.with_name("twin.log"), [1, 2], modified=5_000)
    assert ingest_order_ids() == [1, 2, 3, 4, 5, 6, 7, 1, 2]

    log_path.rename(log_path.with_name("moved.log"))
    write_orders(log_path.with_name("moved.log"), [7, 8], modified=6_000)
    with pytest.raises(ValueError, match="cannot tell"):
        ingest_order_ids()


def test_backfilled_visitors_are_not_counted_as_new_on_later_days(spark, tmp_path):
    def run_daily_count(day: int, num_users: int):
        views = table(
            spark, USER_BEHAVIOR, *(act(day * DAY, user) for user in range(num_users))
        )
        return audience.count_new_visitors(views, str(tmp_path))

    run_daily_count(day=0, num_users=1)
    run_daily_count(day=1, num_users=1)
    assert collect_sorted_rows(
        run_daily_count(day=0, num_users=10), "new_visitors"
    ) == [(10,)]
    assert collect_sorted_rows(
        run_daily_count(day=2, num_users=10), "new_visitors"
    ) == [(0,)]


def test_overlapping_loads_are_deduplicated(spark, tmp_path):
    views = table(spark, USER_BEHAVIOR, *[act(1)] * 200)
    creates = table(spark, ORDER_EVENTS, *[create(1)] * 200)
    for predicate in ("seq % 2 = 0", "seq < 100", "seq >= 63"):
        warehouse.merge_item_counts(views.filter(predicate), str(tmp_path / "items"))
        warehouse.merge_order_events(
            creates.filter(predicate), str(tmp_path / "orders")
        )

    assert collect_sorted_rows(
        warehouse.item_counts_table(spark, str(tmp_path / "items")).read(), "views"
    ) == [(200,)]
    assert collect_sorted_rows(
        warehouse.read_order_status(spark, str(tmp_path / "orders")), "event_count"
    ) == [(200,)]


def test_range_boundaries_are_independent_of_partitioning(spark):
    boundaries = [
        compute_range_boundaries(
            spark.range(0, 90_000, 1, num_partitions).select(col("id") ** 2).toDF("x"),
            "x",
            3,
        )
        for num_partitions in (1, 13)
    ]

    assert (
        boundaries[0]
        == boundaries[1]
        == pytest.approx([30_000**2, 60_000**2], rel=0.15)
    )


def test_forecast_trains_on_full_history(spark, monkeypatch):
    history_lengths = []
    monkeypatch.setattr(
        forecast, "_next_level", lambda days: history_lengths.append(len(days)) or 1.0
    )

    forecast.traffic_forecast(
        table(spark, USER_BEHAVIOR, *(act(day * DAY) for day in range(766)))
    )

    assert history_lengths == [765]
