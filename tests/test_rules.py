"""Boundary tests for the business rules, using a few rows each."""

from __future__ import annotations

from shoptide.analytics import ads, orders, payments, shoppers
from shoptide.sources.feeds import AD_CLICKS, ORDER_EVENTS, RECEIPTS, USER_BEHAVIOR
from tests.compare import collect_sorted_rows
from tests.events import (
    act,
    click,
    create,
    make_event,
    to_epoch_ms,
    pay,
    receipt,
    table,
)


def ledger(spark, pay_events, receipts):
    return payments.build_ledger(
        table(spark, ORDER_EVENTS, *pay_events), table(spark, RECEIPTS, *receipts)
    )


def test_click_cap_applies_across_ads_and_warns_once(spark):
    clicks = table(spark, AD_CLICKS, *(click(ad, ad=ad) for ad in (4, 3, 2, 1)))

    assert collect_sorted_rows(ads.cap_clicks(clicks, 2), "ad_id") == [(1,), (2,)]
    assert collect_sorted_rows(ads.blacklist_warnings(clicks, 2), "ad_id", "msg") == [
        (3, "warning")
    ]
    assert ads.cap_clicks(clicks, 2, keys=["user_id", "ad_id"]).count() == 4


def test_only_daily_cap_resets_at_local_midnight(spark):
    clicks = table(spark, AD_CLICKS, click(-1), click(0))

    assert ads.cap_clicks_daily(clicks, 1).count() == 2
    assert ads.cap_clicks_daily(clicks, 1, utc_offset_hours=0).count() == 1
    assert ads.cap_clicks(clicks, 1).count() == 1
    assert ads.blacklist_warnings(clicks, 1).count() == 0
    assert ads.blacklist_warnings(clicks, 1, daily=False).count() == 1


def test_attribution_excludes_blocked_and_expired_clicks(spark):
    clicks = table(spark, AD_CLICKS, click(0, ad=1), click(5, ad=2))
    purchases = table(
        spark,
        USER_BEHAVIOR,
        *(act(offset, behavior="buy") for offset in (0, 10, 86_400)),
    )
    attributed = ads.ad_purchase_attribution(purchases, clicks, max_count=1)

    assert collect_sorted_rows(attributed, "seq", "ad_id", "lag_ms") == [
        (0, 1, 0),
        (1, 1, 10_000),
        (2, None, None),
    ]


def test_payment_deadline_is_exclusive(spark):
    creates = [create(0, order_id) for order_id in (1, 2, 3)]
    events = table(
        spark, ORDER_EVENTS, *creates, pay(0, 1), pay(899, 2), pay(900, 3), pay(5, 4)
    )

    assert collect_sorted_rows(orders.order_results(events)) == [
        (1, "succeed"),
        (2, "succeed"),
        (3, f"{to_epoch_ms(900)}timeOut"),
    ]


def test_payment_logged_before_create_with_same_timestamp_is_ignored(spark):
    events = table(spark, ORDER_EVENTS, pay(0), create(0))

    assert collect_sorted_rows(orders.orders_timed_out(events)) == [
        (1, 1, to_epoch_ms(900))
    ]


def test_first_payment_matches_all_creates_despite_intervening_events(spark):
    cancel = make_event(2, order_id=1, event_type="cancel")
    events = table(spark, ORDER_EVENTS, create(0), create(1), cancel, pay(6), pay(5))

    assert collect_sorted_rows(orders.orders_paid(events), "create_ms", "pay_ms") == [
        (to_epoch_ms(0), to_epoch_ms(5)),
        (to_epoch_ms(1), to_epoch_ms(5)),
    ]


def test_match_tolerance_is_inclusive_and_symmetric(spark):
    pay_events = [pay(20, tx=tx) for tx in ("a", "b", "c", "")]
    entries = ledger(
        spark,
        pay_events,
        [receipt(5, "a"), receipt(35, "b"), receipt(36, "c"), receipt(20, "")],
    )

    assert collect_sorted_rows(payments.matched_pairs(entries), "tx_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(payments.unmatched_pays(entries), "tx_id") == [
        ("",),
        ("c",),
    ]
    assert collect_sorted_rows(payments.unmatched_receipts(entries), "tx_id") == [
        ("",),
        ("c",),
    ]


def test_reconciliation_replaces_pending_entry_with_newer_one(spark):
    report = payments.reconcile_one_to_one(
        ledger(spark, [pay(0), pay(2)], [receipt(3), receipt(4)])
    )

    assert collect_sorted_rows(report, "status", "pay_ms", "receipt_ms") == [
        ("matched", to_epoch_ms(2), to_epoch_ms(3)),
        ("unmatched_pay", to_epoch_ms(0), None),
        ("unmatched_receipt", None, to_epoch_ms(4)),
    ]


def test_reconciliation_matches_alternating_entries_across_slices(spark, sliced):
    entries = ledger(spark, map(pay, range(1, 400, 2)), map(receipt, range(0, 401, 2)))
    pairs = [
        (to_epoch_ms(offset + 1), to_epoch_ms(offset)) for offset in range(0, 400, 2)
    ]

    assert collect_sorted_rows(
        payments.reconcile_one_to_one(entries), "pay_ms", "receipt_ms"
    ) == [(None, to_epoch_ms(400)), *pairs]


def test_session_continues_when_inactivity_equals_gap(spark):
    events = table(spark, USER_BEHAVIOR, act(0), act(1800), act(3600.000001))

    assert collect_sorted_rows(
        shoppers.user_sessions(events), "start_ms", "event_count"
    ) == [(to_epoch_ms(0), 2), (to_epoch_ms(3600), 1)]


def test_funnel_converts_on_any_cart_event_between_view_and_purchase(spark):
    def make_journey(user, *steps):
        return [act(offset, user, behavior=step) for offset, step in enumerate(steps)]

    events = [
        *make_journey(1, "cart", "pv", "cart", "buy", "cart"),
        *make_journey(2, "cart", "pv", "buy", "cart"),
    ]

    assert collect_sorted_rows(
        shoppers.conversion_funnel(table(spark, USER_BEHAVIOR, *events))
    ) == [(1, 2, 2, 1, 0.5)]
