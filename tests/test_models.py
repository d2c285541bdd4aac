"""Models outperform simple baselines on holdout days, and holdout data does not leak into them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from shoptide.analytics import ads
from shoptide.functions.time import local_day
from shoptide.models import click_risk, forecast, propensity, recommendations, segments
from shoptide.plans import sql
from shoptide.plans.catalog import QUERIES
from shoptide.sources.feeds import AD_CLICKS, USER_BEHAVIOR
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.events import act, click, table


@pytest.fixture(scope="module")
def week(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def small_week(data_root):
    return str(data_root / "sf0.01")


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_age_sql(relation: str) -> str:
    """Return a subquery that adds ``age``, the number of local days between each event and the last day."""
    age = f"max({sql.day()}) OVER () - {sql.day()}"
    return f"(SELECT *, {age} AS age FROM {relation} WHERE event_time IS NOT NULL)"


def override_last_day_values(events, **overrides):
    is_last_day = local_day() == events.agg(F.max(local_day())).first()[0]
    return events.withColumns(
        {
            name: when(is_last_day, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def assert_same_scores(left_df, right_df, keys, score_col="score"):
    left, right = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(df, *keys, score_col)}
        for df in (left_df, right_df)
    )
    assert left and left == pytest.approx(right, rel=1e-6)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, week):
    interactions = """(
        FROM user_behavior
        WHERE behavior IN ('pv', 'fav', 'cart', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL
    )"""
    split_sql = f"SELECT DISTINCT user_id, item_id, age = 0 AS held_out FROM {with_age_sql(interactions)}"
    (_, history), (_, holdout) = connect(week).sql(split_sql).df().groupby("held_out")
    seen, relevant = (
        events.groupby("user_id").item_id.agg(set) for events in (history, holdout)
    )
    popular_items = list(
        history.groupby("item_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    result = QUERIES["item_recommendations"].run(spark, week).toArrow().to_pandas()
    recommended = result.groupby("user_id").item_id.agg(set)

    assert list(recommended.index) == list(seen.index)
    assert all(
        len(items) == 10 and not items & seen[user]
        for user, items in recommended.items()
    )
    ordered = result.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert list(ordered.row_num) == list(range(1, 11)) * len(seen)

    def count_hits(recommend) -> int:
        return sum(
            bool(relevant[user] & set(recommend(user)))
            for user in relevant.index.intersection(seen.index)
        )

    def recommend_popular(user):
        return [
            item
            for item in popular_items[: len(seen[user]) + 10]
            if item not in seen[user]
        ][:10]

    assert count_hits(recommended.get) > 1.2 * count_hits(recommend_popular)


def test_top_n_recommendations_are_prefix_of_full_ranking(spark, awkward_dir, sliced):
    history = USER_BEHAVIOR.load(spark, awkward_dir)
    full_ranking = recommendations.recommend(history, n=100)
    [(unseen_pair_count,)] = connect(awkward_dir).sql("""
        SELECT count(DISTINCT user_id) * count(DISTINCT item_id) - count(DISTINCT (user_id, item_id))
        FROM user_behavior WHERE behavior IN ('pv', 'fav', 'cart', 'buy')
         AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
        """).fetchall()

    assert full_ranking.count() == unseen_pair_count
    assert collect_sorted_rows(
        recommendations.recommend(history, n=2)
    ) == collect_sorted_rows(full_ranking.where("row_num <= 2"))


def test_holdout_day_does_not_leak_into_recommendations(spark, small_week):
    events = USER_BEHAVIOR.load(spark, small_week)
    perturbed = override_last_day_values(events, item_id=1)

    assert collect_sorted_rows(
        recommendations.before_last_day(perturbed)
    ) == collect_sorted_rows(recommendations.before_last_day(events))


def test_propensity_auc_beats_past_purchases_baseline(spark, week):
    result = QUERIES["purchase_propensity"].run(spark, week)
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (age > 0 AND behavior = 'buy') AS earlier_buys,
               count(*) FILTER (age = 0 AND behavior = 'buy') > 0 AS bought
        FROM {with_age_sql("(FROM user_behavior WHERE user_id IS NOT NULL)")} GROUP BY user_id HAVING max(age) > 0
    """
    assert_matches_sql(result.drop("score"), connect(week), expected_sql)

    scored = result.toArrow().to_pandas()
    assert scored.score.between(0, 1).all()
    assert (
        auc(scored.score, scored.bought)
        > auc(scored.earlier_buys, scored.bought) + 0.03
    )


def test_holdout_day_does_not_leak_into_propensity(spark, small_week):
    events = USER_BEHAVIOR.load(spark, small_week)
    results = map(
        propensity.purchase_propensity,
        (events, override_last_day_values(events, behavior="buy")),
    )

    assert_same_scores(*results, ["user_id"])


def test_forecast_beats_previous_day_baseline(spark, week):
    result = QUERIES["traffic_forecast"].run(spark, week)
    views = with_age_sql(f"(FROM {sql.views()} WHERE category_id IS NOT NULL)")
    expected_sql = f"""
        WITH views AS (SELECT *, {sql.tumbling(sql.HOUR)} FROM {views}),
        midnight AS (SELECT epoch_ms(max({sql.day()})::TIMESTAMP) - 8 * {sql.HOUR} FROM views),
        hours AS (
            SELECT category_id, (FROM midnight) + unnest(range(1, 25)) * {sql.HOUR} AS window_end
            FROM (SELECT DISTINCT category_id FROM views WHERE age > 0)
        )
        SELECT h.*, count(*) FILTER (age = 0) AS actual, count(*) FILTER (age = 1) AS day_before
        FROM hours h LEFT JOIN views v
          ON v.category_id = h.category_id AND v.window_end + age * 24 * {sql.HOUR} = h.window_end
        GROUP BY ALL
    """
    assert_matches_sql(result.drop("forecast"), connect(week), expected_sql)

    hourly = result.toArrow().to_pandas()
    assert np.isfinite(hourly.forecast).all() and (hourly.forecast >= 0).all()
    assert ((hourly.forecast - hourly.actual) ** 2).sum() < 0.8 * (
        (hourly.day_before - hourly.actual) ** 2
    ).sum()


def test_holdout_day_does_not_leak_into_forecast(spark, small_week):
    events = USER_BEHAVIOR.load(spark, small_week)
    perturbed = override_last_day_values(events, behavior="pv", category_id=-7)
    results = map(forecast.traffic_forecast, (events, perturbed))

    assert_same_scores(*results, ["category_id", "window_end"], "forecast")


@pytest.mark.parametrize("folder", ["week", "small_week"])
def test_segments_form_compact_clusters(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES["shopper_segments"].run(spark, data_dir)
    expected_sql = """
        SELECT user_id,
               count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'fav') AS favs,
               count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'buy') AS buys
        FROM user_behavior WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_matches_sql(result.drop("segment"), connect(data_dir), expected_sql)

    shoppers = result.toArrow().to_pandas().sort_values(["views", "user_id"])
    features = np.log1p(shoppers[["views", "favs", "carts", "buys"]].to_numpy())
    clusters = [features[shoppers.segment == segment] for segment in range(5)]
    distances = np.stack(
        [((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(shoppers.segment) == set(range(5))
    assert (distances.argmin(axis=0) == shoppers.segment).mean() >= 0.95
    assert compute_inertia(clusters) < compute_inertia(np.array_split(features, 5))


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    events = table(spark, USER_BEHAVIOR, act(0, 1), act(0, 2), act(0, 3), act(1, 3))

    assert collect_sorted_rows(
        segments.shopper_segments(events), "user_id", "segment"
    ) == [(1, 0), (2, 0), (3, 1)]


def test_blacklist_risk_auc_beats_click_speed_baseline(spark, week):
    result = QUERIES["early_blacklist_risk"].run(spark, week)
    expected_sql = f"""
        SELECT user_id, day, (max(epoch_us(event_time)) - min(epoch_us(event_time))) // 1000 AS span_ms,
               max(total) > 100 AS blacklisted
        FROM {with_age_sql(sql.numbered_clicks())} WHERE age < 3 AND click_no <= 10 AND total >= 10 GROUP BY 1, 2
    """
    assert_matches_sql(result.drop("score"), connect(week), expected_sql)

    scored = result.toArrow().to_pandas()
    assert scored.score.between(0, 1).all()
    assert (
        auc(scored.score, scored.blacklisted)
        > auc(-scored.span_ms, scored.blacklisted) + 0.1
    )


def test_later_clicks_on_scored_days_do_not_leak_into_blacklist_risk(spark, small_week):
    clicks = AD_CLICKS.load(spark, small_week)
    last_day = clicks.agg(F.max(local_day())).first()[0]
    is_later_click = (datediff(lit(last_day), "day") < 3) & (col("click_no") > 10)
    truncated_clicks = (
        ads.tag_clicks_daily(clicks).where(~is_later_click).select(clicks.columns)
    )

    assert_same_scores(
        *map(click_risk.early_blacklist_risk, (clicks, truncated_clicks)),
        ["user_id", "day"],
    )


def test_blacklist_risk_defaults_to_one_half_without_training_data(spark):
    clicks = table(spark, AD_CLICKS, *map(click, range(10)))

    assert collect_sorted_rows(
        click_risk.early_blacklist_risk(clicks), "span_ms", "score"
    ) == [(9_000, 0.5)]


def test_bot_without_shopping_activity_has_top_anomaly_score_under_cap(
    spark, small_week
):
    # Two synthetic users each click one ad 90 times at the same timestamps; only the second has shopping activity.
    click_bursts = table(
        spark, AD_CLICKS, *(click(i / 2, user) for i in range(90) for user in (-1, -2))
    )
    shopping_events = table(
        spark, USER_BEHAVIOR, *(act(offset, -2) for offset in range(500))
    )
    result = click_risk.click_anomaly_scores(
        AD_CLICKS.load(spark, small_week).unionByName(click_bursts),
        USER_BEHAVIOR.load(spark, small_week).unionByName(shopping_events),
    )
    users = result.toArrow().to_pandas().set_index("user_id")

    assert users.index.is_unique and (users.score >= 0).all()
    assert users[users.under_cap].score.idxmax() == -1
    assert users.score[-2] < users.score[-1]
