"""Test the output timing and state of streaming jobs. Each ``job.run`` call restarts the job."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shoptide.jobs import counts, marketing, payments, rankings, timeouts, traffic
from shoptide.plans.catalog import QUERIES
from shoptide.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from shoptide.sources.logs import ORDER_LINES, RECEIPT_LINES
from shoptide.streaming.job import (
    TEXT,
    MicroBatch,
    StreamConfig,
    StreamJob,
    quarantine_output,
)
from shoptide.streaming.replay import replay
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.events import (
    START_SECONDS,
    StreamJobHarness,
    act,
    click,
    create,
    to_epoch_ms,
    pay,
    receipt,
    request,
)

DAY = 86_400


@pytest.fixture
def live(spark, tmp_path):
    return partial(StreamJobHarness, spark, tmp_path)


def test_window_is_emitted_once_when_any_event_advances_watermark_past_its_end(live):
    job = live(partial(traffic.page_views, size="10 seconds"), USER_BEHAVIOR)

    job.run([act(1), act(10)])
    assert job.written(traffic.PAGE_VIEWS) == []
    job.run([act(11, behavior="buy")])
    assert job.written(traffic.PAGE_VIEWS) == [(to_epoch_ms(10), 1)]
    last_run = job.run([act(12)], end_of_input=True)
    assert job.written(traffic.PAGE_VIEWS) == [
        (to_epoch_ms(10), 1),
        (to_epoch_ms(20), 2),
    ]
    assert (
        sum(
            progress.sources[0].numInputRows
            for progress in last_run.queries[0].recentProgress
        )
        == 1
    )


def test_job_rejects_new_data_after_end_of_input(live):
    job = live(traffic.page_views, USER_BEHAVIOR)
    job.run([act(1)], end_of_input=True)

    with pytest.raises(RuntimeError, match="already been ended"):
        job.run([act(2)])


def test_query_failure_stops_all_queries_in_job(spark, awkward_dir, tmp_path):
    source = ORDER_LINES.lines.path(awkward_dir)
    config = StreamConfig(
        source, str(tmp_path / "out"), str(tmp_path / "cp"), interval="1 second"
    )
    job = StreamJob(spark, config)
    job.for_each_batch(job.read_events(ORDER_LINES), lambda batch: 1 / 0)

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.run().wait()
    assert [query.isActive for query in job.queries] == [False, False]


def test_end_of_input_waits_for_rate_limited_backlog(live):
    job = live(traffic.unique_visitors, USER_BEHAVIOR, max_files_per_batch=1)
    for user_id in (1, 2, 1, 3):
        job.deliver([act(5, user_id)])
    job.run(end_of_input=True)

    assert job.written(traffic.VISITORS) == [(to_epoch_ms(3600), 3)]


def test_job_with_trigger_interval_keeps_running(live):
    job = live(
        partial(rankings.hot_items, n=1, size="10 seconds", slide="10 seconds"),
        USER_BEHAVIOR,
    )
    running_job = job.run([act(1, item=5), act(2, item=4)], interval="100 milliseconds")
    try:
        running_job.queries[0].processAllAvailable()
        job.deliver([act(3, item=5), act(11)])
        running_job.queries[0].processAllAvailable()
        assert job.written(rankings.HOT_ITEMS) == [(to_epoch_ms(10), 5, 2, 1)]
    finally:
        running_job.stop()


@pytest.mark.parametrize(
    "start, output",
    [
        (counts.requests, counts.requests.output),
        (rankings.hot_pages, rankings.HOT_PAGES),
    ],
    ids=["per window", "per pane"],
)
def test_late_event_counts_only_in_open_windows(live, start, output):
    job = live(start, ACCESS_LOG)
    job.run([request(2), request(12, method="POST")])
    assert job.written(output, "window_end", "cnt") == [
        (to_epoch_ms(5), 1),
        (to_epoch_ms(10), 1),
    ]

    job.run([request(3), request(-9_000)], end_of_input=True)
    open_window_counts = [(to_epoch_ms(end), 2) for end in range(15, 601, 5)]
    assert job.written(output, "window_end", "cnt") == [
        (to_epoch_ms(5), 1),
        (to_epoch_ms(10), 1),
        *open_window_counts,
    ]


def test_longer_watermark_delay_keeps_windows_open(live):
    job = live(rankings.hot_pages, ACCESS_LOG, delay="10 seconds")
    job.run([request(2), request(12)])
    job.run([request(3), request(16)])

    assert job.written(rankings.HOT_PAGES) == [(to_epoch_ms(5), "/", 2, 1)]


def test_late_request_merges_two_sessions(live):
    job = live(traffic.visit_sessions, ACCESS_LOG, delay="1 hour")
    job.run([request(0), request(3_600)])
    job.run([request(1_800, method="POST"), request(DAY)])

    assert job.written(traffic.VISITS, "start_ms", "end_ms", "requests", "gets") == [
        (to_epoch_ms(0), to_epoch_ms(3_600), 3, 2)
    ]


def test_deduplicates_across_batches(live):
    job = live(traffic.dedupe_behavior, USER_BEHAVIOR)
    job.run([act(5, None), act(5, None)])
    assert job.written(traffic.CLEAN_BEHAVIOR, "user_id") == [(None,)]

    job.run([act(5, None), act(5, 2)])
    job.run([act(5, 2), act(5, 3)])
    assert job.written(traffic.CLEAN_BEHAVIOR, "user_id") == [(None,), (2,), (3,)]


def test_daily_visitors_are_upserted_after_every_batch(spark, live):
    job = live(traffic.daily_visitors, USER_BEHAVIOR)
    visitors_table = traffic.daily_visitors_table(spark, str(job.output))

    job.run([act(1, 1), act(2, None)])
    assert collect_sorted_rows(visitors_table.read(), "page_views", "visitors") == [
        (2, 1)
    ]
    job.run([act(3, 1), act(4, 2)])
    assert collect_sorted_rows(visitors_table.read(), "page_views", "visitors") == [
        (4, 2)
    ]


def test_click_cap_persists_across_restarts_and_resets_daily(live):
    job = live(partial(marketing.ad_clicks, max_count=2), AD_CLICKS)

    job.run([click(1, ad=1), click(2, ad=2)])
    job.run([click(2, ad=3), click(4, ad=4)])
    assert job.written(marketing.WARNINGS, "user_id", "ad_id", "msg") == [
        (1, 3, "warning")
    ]
    assert job.written(marketing.PROVINCE_COUNTS) == []

    job.run([click(5, ad=5), click(DAY + 1, user=2)])
    assert job.written(marketing.PROVINCE_COUNTS) == [(to_epoch_ms(600), "north", 2)]
    assert (
        marketing.click_counts_table(job.spark, str(job.checkpoint), ["user_id", "day"])
        .read()
        .isEmpty()
    )

    job.run([click(DAY + 2)], end_of_input=True)
    assert job.written(marketing.PROVINCE_COUNTS, "cnt") == [(2,), (2,)]
    assert len(job.written(marketing.WARNINGS)) == 1


def test_per_ad_click_cap_without_daily_reset(live):
    job = live(
        partial(marketing.ad_clicks, max_count=1, per_ad=True, daily=False), AD_CLICKS
    )
    job.run([click(1, ad=1), click(DAY + 1, ad=2)])
    job.run([click(2 * DAY, ad=1)], end_of_input=True)

    assert job.written(marketing.PROVINCE_COUNTS, "window_end") == [
        (to_epoch_ms(600),),
        (to_epoch_ms(DAY + 600),),
    ]
    assert job.written(marketing.WARNINGS, "ad_id") == [(1,)]


def test_order_times_out_when_watermark_passes_deadline(live):
    job = live(timeouts.order_timeouts, ORDER_EVENTS)

    job.run([create(0, 1), create(0, 2), create(10, 3)])
    job.run([pay(899, 2), pay(900, 1)])
    assert job.written(timeouts.PAID) == [(2, "succeed")]
    assert job.written(timeouts.TIMED_OUT) == []

    job.run([pay(901, 9)])
    assert job.written(timeouts.TIMED_OUT) == [(1, f"{to_epoch_ms(900)}timeOut")]
    assert collect_sorted_rows(job.carried("waiting"), "order_id") == [(3,)]


def test_timeout_rate_is_emitted_after_all_orders_in_window_resolve(live):
    job = live(timeouts.timeout_rate, ORDER_EVENTS)

    job.run([create(0, 1), create(590, 2), pay(1_000, 9)])
    assert job.written(timeouts.TIMEOUT_RATE) == []
    job.run([pay(1_100, 2), pay(1_101, 9)])
    assert job.written(timeouts.TIMEOUT_RATE) == [(to_epoch_ms(600), 2, 1, 0.5)]


@pytest.mark.parametrize(
    "start, held",
    [(payments.pair_payments, "waiting"), (payments.match_payments, "recent")],
)
def test_payment_reconciliation_waits_for_slower_stream(spark, live, start, held):
    job = live(start, ORDER_EVENTS, RECEIPTS)

    def read_statuses():
        return collect_sorted_rows(
            payments.read_report(spark, str(job.output)), "tx_id", "status"
        )

    job.run([pay(0, tx="a"), pay(0, tx="b"), create(5_000)], [receipt(10, "c")])
    assert read_statuses() == []
    job.run([], [receipt(15, "a")])
    assert read_statuses() == []
    job.run([create(5_001)], [receipt(16, "d")])
    assert read_statuses() == [("a", "matched"), ("b", "unmatched_pay")]
    job.run([create(5_002)], [receipt(100, "e")])
    assert read_statuses()[2:] == [
        ("c", "unmatched_receipt"),
        ("d", "unmatched_receipt"),
    ]
    assert job.carried(held).isEmpty()


def test_text_source_breaks_timestamp_ties_by_line_order(spark, tmp_path, sliced):
    (tmp_path / "in").mkdir()
    output = str(tmp_path / "out")
    make_config = partial(
        StreamConfig,
        str(tmp_path / "in"),
        output,
        str(tmp_path / "cp"),
        source_format=TEXT,
    )
    # Synthetic log lines, one of them deliberately malformed.
    lines = [
        f"1,create,,{START_SECONDS}",
        f"1,pay,t,{START_SECONDS}",
        "junk",
        f"2,pay,t,{START_SECONDS}",
        f"2,create,,{START_SECONDS}",
    ]
    (tmp_path / "in" / "1.log").write_text(
        "\n".join([*lines, f"3,create,,{START_SECONDS + 5}"])
    )
    timeouts.order_timeouts(spark, make_config())
    (tmp_path / "in" / "2.log").write_text(f"3,pay,t,{START_SECONDS + 5}")
    timeouts.order_timeouts(spark, make_config(end_of_input=True))

    expected = [(1, "succeed"), (2, f"{to_epoch_ms(900)}timeOut"), (3, "succeed")]
    assert collect_sorted_rows(timeouts.read_results(spark, output)) == expected
    assert collect_sorted_rows(
        quarantine_output(ORDER_LINES).read(spark, output), "line"
    ) == [("junk",)]


def test_out_of_order_events_within_watermark_delay_give_same_result(
    spark, awkward_dir
):
    log_formats = (ORDER_LINES, RECEIPT_LINES)
    connection = connect(awkward_dir)
    output = replay(
        spark,
        payments.pair_payments,
        awkward_dir,
        *log_formats,
        deliveries=3,
        as_arrived=True,
        delay="50000 days",
    )

    assert_matches_sql(
        payments.read_report(spark, output), connection, QUERIES["tx_reconcile_job"].sql
    )
    bad_lines_sql = QUERIES["quarantine_bad_lines"].sql
    for log_format in log_formats:
        rejected_sql = f"SELECT * EXCLUDE (feed) FROM ({bad_lines_sql}) WHERE feed = '{log_format.name}'"
        assert (
            assert_matches_sql(
                quarantine_output(log_format).read(spark, output),
                connection,
                rejected_sql,
            )
            > 0
        )


def test_changelog_retracts_only_added_rows_and_converges_to_final_ranking(
    spark, awkward_dir
):
    changes = collect_sorted_rows(
        QUERIES["stream_rank_retractions"].run(spark, awkward_dir)
    )
    state = {}
    for _, is_add, item, window_end, cnt, rank in changes:
        if is_add:
            assert state.setdefault((window_end, rank), (item, cnt)) == (item, cnt)
        else:
            assert state.pop((window_end, rank)) == (item, cnt)

    assert not all(is_add for _, is_add, *_ in changes)
    ranking = connect(awkward_dir).sql(QUERIES["hot_items_sql"].sql).fetchall()
    assert state == {
        (window_end, rank): (item, cnt) for item, window_end, cnt, rank in ranking
    }


def test_late_requests_are_dropped_only_from_closed_windows(spark, awkward_dir):
    connection = connect(awkward_dir)
    window_counts = dict(QUERIES["stream_late_data"].run(spark, awkward_dir).collect())
    bounds = connection.sql("""
        SELECT window_end, count(*) FILTER (window_end * 1000 > clock - 100000), count(*)
        FROM (
            SELECT *, (epoch_us(event_time) // 5000000 + unnest(range(1, 121))) * 5000 AS window_end
            FROM (SELECT *, max(epoch_us(event_time)) OVER (ORDER BY seq) AS clock FROM access_log)
        )
        WHERE method = 'GET' AND event_time IS NOT NULL GROUP BY window_end
        """).fetchall()

    assert set(window_counts) <= {end for end, _, _ in bounds}
    assert all(
        on_time <= window_counts.get(end, 0) <= total for end, on_time, total in bounds
    )
    assert sum(window_counts.values()) < sum(total for _, _, total in bounds)


@pytest.mark.parametrize(
    "name, start, source, read",
    [
        (
            "stream_timeout_rate",
            timeouts.timeout_rate,
            ORDER_EVENTS,
            timeouts.TIMEOUT_RATE.read,
        ),
        (
            "stream_daily_visitors_upsert",
            traffic.daily_visitors,
            USER_BEHAVIOR,
            lambda spark, output: traffic.daily_visitors_table(spark, output).read(),
        ),
        (
            "hot_items_sql",
            rankings.hot_items_changelog,
            USER_BEHAVIOR,
            lambda spark, output: rankings.current_ranking(
                rankings.RANK_CHANGES.read(spark, output)
            ),
        ),
    ],
    ids=["carried rows", "merged table", "changelog"],
)
def test_batch_retries_are_idempotent_after_post_write_crash(
    spark, awkward_dir, monkeypatch, name, start, source, read
):
    crashed_batch_ids = set()
    original_release = MicroBatch.release

    def crash_once(batch):
        original_release(batch)
        if batch.id not in crashed_batch_ids:
            crashed_batch_ids.add(batch.id)
            raise OSError("power cut")

    def run_with_retries(spark, config):
        while True:
            try:
                return start(spark, config)
            except StreamingQueryException as exc:
                assert "power cut" in str(exc)

    monkeypatch.setattr(MicroBatch, "release", crash_once)
    output = replay(spark, run_with_retries, awkward_dir, source, deliveries=2)

    assert len(crashed_batch_ids) >= 2
    assert_matches_sql(read(spark, output), connect(awkward_dir), QUERIES[name].sql)
