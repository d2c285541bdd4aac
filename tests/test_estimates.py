"""Test that approximate queries match the exact results within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    hll_sketch_estimate,
    length,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    when,
    xxhash64,
)

from shoptide.jobs import audience as audience_jobs
from shoptide.plans import sql
from shoptide.plans.catalog import QUERIES
from shoptide.sources.feeds import ACCESS_LOG, AD_CLICKS, ORDER_EVENTS, USER_BEHAVIOR
from tests.compare import connect
from tests.events import START_SECONDS

VISITS_SQL = (
    f"(SELECT *, {sql.day()} AS day FROM {sql.views()} WHERE user_id IS NOT NULL)"
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write synthetic logs whose cardinality far exceeds what any of the sketches can track exactly."""
    output_dir = str(tmp_path_factory.mktemp("crowded"))

    def hash_to_bucket(salt, num_buckets):
        return pmod(xxhash64(lit(salt), "id"), lit(num_buckets))

    order_id = floor(col("id") / 2)
    is_payment = col("id") != order_id * 2
    latency_ms = is_payment.cast("int") * hash_to_bucket("wait", 10**6)
    events = spark.range(500_000).withColumns(
        {
            "seq": col("id"),
            "user_id": hash_to_bucket("user", 200_000),
            "item_id": hash_to_bucket("item", 50),
            "category_id": hash_to_bucket("category", 4).cast("int"),
            "behavior": lit("pv"),
            "ad_id": hash_to_bucket("ad", 3),
            "province": lit("north"),
            "city": lit("port"),
            "ip": lit("192.0.2.1"),
            "method": lit("GET"),
            "url": floor(
                F.pow(lit(1e7), hash_to_bucket("url", 10**6) / 10**6)
            ).cast("string"),
            "order_id": order_id,
            "event_type": when(is_payment, "pay").otherwise("create"),
            "tx_id": lit(""),
            "event_time": timestamp_millis(
                (START_SECONDS + order_id) * 1_000 + latency_ms
            ),
        }
    )
    for feed in (USER_BEHAVIOR, AD_CLICKS, ORDER_EVENTS):
        events.select(*feed.types).write.parquet(feed.path(output_dir))
    requests = events.withColumn("user_id", lit("-")).select(*ACCESS_LOG.types)
    requests.write.parquet(ACCESS_LOG.path(output_dir))
    return output_dir


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def beside_exact(spark, data_dir):
    """Return a function that pairs a query's estimates with exact SQL results, joined on the leading key columns."""

    def pair_results(query_name, exact_sql, num_key_columns):
        rows = QUERIES[query_name].run(spark, data_dir).collect()
        estimates = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
        exact = {
            row[:num_key_columns]: row[num_key_columns:]
            for row in connect(data_dir).sql(exact_sql).fetchall()
        }
        assert exact and estimates.keys() == exact.keys() and len(rows) == len(exact)
        return [(estimates[key], exact[key]) for key in exact]

    return pair_results


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_category_visitors(beside_exact):
    exact_sql = f"""
        SELECT day, category_id, count(*), count(DISTINCT user_id)
        FROM {VISITS_SQL} WHERE category_id IS NOT NULL GROUP BY CUBE (day, category_id)
    """
    for estimate, (views, visitors) in beside_exact(
        "approx_category_visitors", exact_sql, 2
    ):
        assert estimate == (views, approx_count(visitors))


def test_rolling_visitors(beside_exact):
    exact_sql = f"""
        SELECT window_end, count(DISTINCT user_id)
        FROM {sql.sliding(VISITS_SQL, 24 * sql.HOUR, sql.HOUR)} GROUP BY window_end
    """
    for estimate, (visitors,) in beside_exact("approx_rolling_visitors", exact_sql, 1):
        assert estimate == (approx_count(visitors),)


def test_ad_reach(beside_exact):
    exact_sql = f"""
        SELECT {sql.day()}, ad_id, count(*), count(DISTINCT user_id) FROM ad_clicks
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    for estimate, (clicks, users) in beside_exact(
        "stream_approx_ad_reach", exact_sql, 2
    ):
        assert estimate == (clicks, approx_count(users))


def test_new_visitors_are_never_overestimated(beside_exact):
    exact_sql = f"""
        SELECT day, count(DISTINCT user_id), count(DISTINCT user_id) FILTER (day = first_day)
        FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM {VISITS_SQL}) GROUP BY day
    """
    for (visitors, estimate), (exact_visitors, new_visitors) in beside_exact(
        "approx_new_visitors", exact_sql, 1
    ):
        assert visitors == exact_visitors
        assert new_visitors - max(0.02 * new_visitors, 3) <= estimate <= new_visitors


def test_audience_overlap(beside_exact):
    exact_sql = """
        WITH members AS (
            SELECT DISTINCT category_id AS c, user_id FROM user_behavior
            WHERE behavior = 'pv' AND user_id IS NOT NULL
        ),
        sizes AS (SELECT c, count(*) AS n FROM members GROUP BY c)
        SELECT a.c, b.c, a.n + b.n,
               (SELECT count(*) FROM members x JOIN members y USING (user_id) WHERE x.c = a.c AND y.c = b.c)
        FROM sizes a JOIN sizes b ON a.c < b.c
    """
    for (estimate,), (total_size, overlap) in beside_exact(
        "approx_audience_overlap", exact_sql, 2
    ):
        assert estimate >= 0 and abs(estimate - overlap) <= max(
            0.03 * (total_size - overlap), 3
        )


def test_payment_latency_percentiles(beside_exact):
    exact_sql = f"""
        SELECT {sql.day("created")}, list(latency ORDER BY latency) FROM (
            SELECT created, min(epoch_us(event_time) - epoch_us(created)) // 1000 AS latency
            FROM order_events JOIN (
                SELECT order_id, min(event_time) AS created
                FROM order_events WHERE event_type = 'create' GROUP BY order_id
            ) USING (order_id)
            WHERE event_type = 'pay' AND event_time >= created GROUP BY order_id, created
        ) GROUP BY 1
    """
    for (order_count, *percentiles), (latencies,) in beside_exact(
        "approx_pay_latency", exact_sql, 1
    ):
        assert order_count == len(latencies)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == value
            ]
            assert any(
                abs(rank - quantile * order_count) <= 0.002 * order_count + 1
                for rank in ranks
            )


def test_frequent_urls(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in QUERIES["approx_frequent_urls"].run(spark, data_dir).collect()
    }
    exact = connect(data_dir).sql(f"""
        SELECT *, sum(n) OVER (PARTITION BY window_end) FROM (
            SELECT {sql.tumbling(sql.HOUR)}, url, count(*) AS n FROM access_log
            WHERE method = 'GET' AND url IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
        )
        """)

    assert estimates
    for window_end, url, requests, total in exact.fetchall():
        estimate = estimates.pop((window_end, url), None)
        if estimate:
            assert requests >= 0.005 * total
            assert estimate == (pytest.approx(requests, abs=0.005 * total), total)
        else:
            assert requests < 0.01 * total
    assert not estimates


def test_daily_runs_share_compact_state_that_scales_with_audience_size(spark, tmp_path):
    audience_sizes = [1_000, 1_500, 20_000, 100_000]
    for day in (0, 1, 2, 3, 3):
        views = spark.range(audience_sizes[day]).select(
            xxhash64("id").alias("user_id"),
            lit("pv").alias("behavior"),
            timestamp_seconds(lit(START_SECONDS + day * 86_400)).alias("event_time"),
        )
        [(_, visitors, estimate)] = audience_jobs.count_new_visitors(
            views, str(tmp_path)
        ).collect()
        new_visitors = audience_sizes[day] - (audience_sizes[day - 1] if day else 0)
        assert visitors == audience_sizes[day]
        assert 0.98 * new_visitors <= estimate <= new_visitors

    stored_bytes = sum(
        file.stat().st_size for file in max(tmp_path.iterdir()).glob("*.parquet")
    )
    assert stored_bytes < 8 * audience_sizes[-1]


def test_hourly_sketches_stay_compact_and_merge_late_and_duplicate_data(
    spark, crowded_dir, tmp_path
):
    views = USER_BEHAVIOR.load(spark, crowded_dir).withColumn(
        "event_time", timestamp_seconds(lit(START_SECONDS))
    )
    for categories in ([0, 1], [1, 2, 3]):
        audience_jobs.merge_hourly_sketches(
            views.filter(col("category_id").isin(categories)), str(tmp_path)
        )

    sketches_df = audience_jobs.sketch_table(spark, str(tmp_path)).read()
    [(sketch_bytes, visitors)] = sketches_df.select(
        length("sketch"), hll_sketch_estimate("sketch")
    ).collect()
    assert sketch_bytes < 17_000
    assert visitors == approx_count(views.select("user_id").distinct().count())
