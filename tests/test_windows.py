from __future__ import annotations

import random
from collections import Counter

import pytest

from shoptide.analytics import items, traffic
from shoptide.functions.time import duration_to_ms
from shoptide.operators import ranking
from shoptide.session import settings
from shoptide.sources.feeds import USER_BEHAVIOR
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.events import START_SECONDS, act, to_epoch_ms, table

_SOURCE = random.Random(3)
# Timestamps are centered on the epoch so that some are negative; views are skewed toward a few popular items.
VIEWS = [
    (
        _SOURCE.randrange(-400_000, 400_000),
        _SOURCE.randrange(60),
        int(_SOURCE.paretovariate(0.7)),
    )
    for _ in range(700)
]
WINDOW_SPECS = [
    ("1 minute", "1 minute"),
    ("1 minute", "5 seconds"),
    ("70 seconds", "30 seconds"),
    ("130 seconds", "1 second"),
]


@pytest.fixture(scope="module")
def views(spark):
    return table(
        spark,
        USER_BEHAVIOR,
        *(
            act(event_ms / 1_000 - START_SECONDS, user, item)
            for event_ms, user, item in VIEWS
        ),
    )


def assign_views_to_windows(size: str, slide: str) -> list[tuple[int, int, int]]:
    """Return ``(window_end, user, item)`` for each view and each window that contains it."""
    window_starts = [index * duration_to_ms(slide) for index in range(-600, 600)]
    return [
        (start + duration_to_ms(size), user, item)
        for event_ms, user, item in VIEWS
        for start in window_starts
        if start <= event_ms < start + duration_to_ms(size)
    ]


@pytest.mark.parametrize("size, slide", WINDOW_SPECS)
def test_sliding_counts(views, size, slide):
    counts = Counter(
        (item, end) for end, _, item in assign_views_to_windows(size, slide)
    )

    assert collect_sorted_rows(items.item_view_counts(views, size, slide)) == sorted(
        (*k, n) for k, n in counts.items()
    )


@pytest.mark.parametrize("size, slide", WINDOW_SPECS)
def test_pruning_preserves_ranking(views, size, slide):
    counts = Counter(
        (end, item) for end, _, item in assign_views_to_windows(size, slide)
    )
    rank_by_window, expected = Counter(), []
    for (end, item), cnt in sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        rank_by_window[end] += 1
        if rank_by_window[end] <= 3:
            expected.append((end, item, cnt, rank_by_window[end]))

    assert collect_sorted_rows(items.hot_items(views, 3, size, slide)) == sorted(
        expected
    )


@pytest.mark.parametrize("size, slide", WINDOW_SPECS)
def test_sliding_distinct_counts(views, size, slide):
    visitor_counts = Counter(
        end
        for end, _ in {
            (end, user) for end, user, _ in assign_views_to_windows(size, slide)
        }
    )

    assert collect_sorted_rows(
        traffic.sliding_unique_visitors(views, size, slide)
    ) == sorted(visitor_counts.items())


def test_rejects_slide_larger_than_window_size(views):
    with pytest.raises(ValueError):
        items.item_view_counts(views, "1 minute", "2 minutes")


def test_window_end_is_exclusive(spark):
    events = table(spark, USER_BEHAVIOR, act(3599), act(3600))

    assert collect_sorted_rows(traffic.page_views(events)) == [
        (to_epoch_ms(3600), 1),
        (to_epoch_ms(7200), 1),
    ]


def test_view_is_counted_in_twelve_sliding_windows(spark):
    counts = items.item_view_counts(table(spark, USER_BEHAVIOR, act(0)))

    assert collect_sorted_rows(counts, "window_end") == [
        (to_epoch_ms(300 * step),) for step in range(1, 13)
    ]


def test_ranking_breaks_ties_by_lowest_item_id(spark):
    events = table(spark, USER_BEHAVIOR, act(0, item=3), act(0, item=1), act(0, item=2))

    assert collect_sorted_rows(
        items.hot_items(events, 2, slide="1 hour"), "row_num", "item_id"
    ) == [(1, 1), (2, 2)]


def test_unique_visitors_excludes_users_without_page_views(spark):
    events = table(spark, USER_BEHAVIOR, act(0), act(1), act(2, user=2, behavior="buy"))

    assert collect_sorted_rows(traffic.unique_visitors(events)) == [
        (to_epoch_ms(3600), 1)
    ]


def test_changelog_contains_only_changed_rows(spark):
    changes = ranking.changelog(spark.range(0, 3), spark.range(1, 4))

    assert collect_sorted_rows(changes) == [(0, False), (3, True)]


def test_top_n_uses_slicing_above_window_group_limit_threshold(spark, views, sliced):
    def get_top_50():
        return ranking.top_n_per_group(
            views, ["item_id"], ["event_time", "seq"], 50, "place"
        )

    expected = collect_sorted_rows(get_top_50())
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        assert "_slice" in get_physical_plan(get_top_50())
        assert collect_sorted_rows(get_top_50()) == expected


def test_ranking_scans_once_with_column_pruning_and_limit_before_shuffle(
    spark, data_root
):
    ranked = items.hot_items(USER_BEHAVIOR.load(spark, str(data_root / "sf0.01")))
    ranked.collect()
    plan = get_physical_plan(ranked)

    assert plan.count("FileScan") == 1
    assert "EqualTo(behavior,pv)" in plan
    assert "struct<item_id:bigint,behavior:string,event_time:timestamp>" in plan
    assert "row_number(), 10, Partial" in plan
