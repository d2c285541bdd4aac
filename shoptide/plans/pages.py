"""Queries over the web access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import communities, navigation, pages, quality
from shoptide.jobs import counts, rankings
from shoptide.jobs import traffic as traffic_jobs
from shoptide.operators import filters
from shoptide.plans import sql
from shoptide.sources.feeds import ACCESS_LOG
from shoptide.sources.logs import ACCESS_LINES
from shoptide.streaming.replay import replay


def _counts_sql(log: str = "access_log") -> str:
    get_requests_sql = f"(SELECT * FROM {log} WHERE method = 'GET')"
    return sql.sliding_counts(get_requests_sql, "url", 10 * sql.MINUTE, 5 * sql.SECOND)


def filter_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the access log to GET requests."""
    return filters.filter_get_requests(ACCESS_LOG.load(spark, data_dir))


FILTER_GET_REQUESTS_SQL = "SELECT * FROM access_log WHERE method = 'GET'"


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GET requests per URL in 10-minute windows sliding every 5 seconds."""
    return pages.url_view_counts(ACCESS_LOG.load(spark, data_dir))


URL_VIEW_COUNTS_SQL = _counts_sql()


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per 10-minute window, sliding every 5 seconds."""
    return pages.hot_pages(ACCESS_LOG.load(spark, data_dir))


HOT_PAGES_SQL = sql.ranking(URL_VIEW_COUNTS_SQL, "url", 5)


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw access log and rank the top five URLs per 10-minute window, sliding every 5 seconds."""
    return rankings.HOT_PAGES.read(
        spark, replay(spark, rankings.hot_pages, data_dir, ACCESS_LINES)
    )


HOT_PAGES_JOB_SQL = sql.ranking(_counts_sql(sql.valid_events("access_lines")), "url", 5)


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that a page ranking with a 100 ms watermark delay would drop from closed windows."""
    return pages.late_requests(ACCESS_LOG.load(spark, data_dir))


LATE_REQUESTS_SQL = f"""
WITH clocked AS (
    SELECT *, max(epoch_us(event_time))
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM access_log
)
SELECT seq, url, event_time, (clock - epoch_us(event_time)) // 1000 AS late_ms,
       count(*) AS windows_missed
FROM {sql.sliding("clocked", 10 * sql.MINUTE, 5 * sql.SECOND)}
WHERE method = 'GET' AND url IS NOT NULL AND window_end * 1000 <= clock - 100000
GROUP BY ALL
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per sliding 10-minute window.

    Events are streamed in arrival order with a 100 ms watermark delay.
    """
    output = replay(
        spark,
        counts.requests,
        data_dir,
        ACCESS_LOG,
        deliveries=3,
        as_arrived=True,
        fixed_borders=True,
    )
    return counts.requests.output.read(spark, output)


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests in arrival order and count them per sliding window.

    The watermark delay covers the log's maximum lateness, so no request is dropped.
    """
    lateness_df = quality.feed_lateness_profile(
        {ACCESS_LOG.name: ACCESS_LOG.load(spark, data_dir)}
    )
    delay = f"{lateness_df.first().max_late_ms + 2} milliseconds"
    output = replay(
        spark,
        counts.requests,
        data_dir,
        ACCESS_LOG,
        deliveries=2,
        as_arrived=True,
        delay=delay,
    )
    return counts.requests.output.read(spark, output)


WATERMARK_BOUNDED_SQL = f"""
SELECT window_end, count(*) AS cnt
FROM {sql.sliding(f"({FILTER_GET_REQUESTS_SQL})", 10 * sql.MINUTE, 5 * sql.SECOND)} GROUP BY ALL
"""


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP address's peak request count over a rolling 60-second window."""
    return pages.request_rate_peaks(ACCESS_LOG.load(spark, data_dir))


REQUEST_RATE_PEAKS_SQL = f"""
SELECT ip, count(*) AS requests, count(DISTINCT url) AS url_count, max(rate) AS peak,
       first({sql.epoch_ms()} ORDER BY rate DESC, event_time) AS peak_ms
FROM (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(event_time)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM access_log WHERE ip IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ip
"""


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for at least 1% of an hour's requests, using bounded memory."""
    return pages.frequent_urls(ACCESS_LOG.load(spark, data_dir))


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream by IP and user, emitting sessions after 30 minutes of inactivity."""
    output = replay(spark, traffic_jobs.visit_sessions, data_dir, ACCESS_LOG)
    return traffic_jobs.VISITS.read(spark, output)


STREAM_VISIT_SESSIONS_SQL = """
WITH requests AS (
    SELECT ip, coalesce(nullif(user_id, ''), '-') AS user_id, method, epoch_us(event_time) AS t
    FROM access_log WHERE ip IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY ip, user_id ORDER BY t) AS gap FROM requests),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY ip, user_id ORDER BY t) AS visit
    FROM gaps
)
SELECT ip, user_id, min(t) // 1000 AS start_ms, max(t) // 1000 AS end_ms, count(*) AS requests,
       count(*) FILTER (method = 'GET') AS gets
FROM visits GROUP BY ip, user_id, visit
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions."""
    return navigation.page_transitions(ACCESS_LOG.load(spark, data_dir))


PAGE_TRANSITIONS_SQL = """
SELECT from_url, url AS to_url, count(*) AS cnt, count(DISTINCT ip) AS ips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM (
    SELECT ip, url, lag(url) OVER visit AS from_url,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER visit) AS pause
    FROM access_log
    WHERE method = 'GET' AND ip IS NOT NULL AND event_time IS NOT NULL
      AND NOT starts_with(url, '/static/') AND url <> '/favicon.ico'
    WINDOW visit AS (PARTITION BY ip ORDER BY event_time, seq)
)
WHERE pause <= 1800000000 AND from_url <> url
GROUP BY from_url, url
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.page_importance(ACCESS_LOG.load(spark, data_dir))


PAGE_IMPORTANCE_SQL = f"""
WITH RECURSIVE moves AS ({PAGE_TRANSITIONS_SQL}),
urls AS (
    SELECT url, count(*) OVER () AS n, url NOT IN (SELECT from_url FROM moves) AS dead_end
    FROM (SELECT DISTINCT unnest([from_url, to_url]) AS url FROM moves)
),
scores(step, url, score) AS (
    SELECT 0, url, 1 / n FROM urls
    UNION ALL
    SELECT step + 1, url, 0.15::DOUBLE / n
           + 0.85 * (coalesce(received, 0) + sum(IF(dead_end, score, 0)) OVER () / n)
    FROM scores JOIN urls USING (url) LEFT JOIN (
        SELECT to_url AS url, sum(score * share) AS received
        FROM scores JOIN moves ON url = from_url GROUP BY to_url
    ) USING (url)
    WHERE step < 20
)
SELECT url, score FROM scores WHERE step = 20
"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the home page over observed transitions."""
    return navigation.page_click_depth(ACCESS_LOG.load(spark, data_dir))


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE moves AS ({PAGE_TRANSITIONS_SQL}),
urls AS (SELECT DISTINCT unnest([from_url, to_url]) AS url FROM moves),
reached(url, depth, via_url) USING KEY (url) AS (
    SELECT url, 0, NULL::VARCHAR FROM urls WHERE url = '/'
    UNION ALL
    SELECT to_url, min(depth) + 1, min(from_url)
    FROM reached JOIN moves ON url = from_url
    WHERE to_url NOT IN (SELECT url FROM recurring.reached)
    GROUP BY to_url
)
SELECT url, depth, via_url FROM urls LEFT JOIN reached USING (url)
"""


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group signed-in users into connected components by shared IP address to count households."""
    return communities.visitor_identities(ACCESS_LOG.load(spark, data_dir))


VISITOR_IDENTITIES_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, ip FROM access_log WHERE ip <> '' AND user_id NOT IN ('', '-')
),
named(user_id, identity_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION ALL
    SELECT user_id, min(offered)
    FROM (SELECT ip, min(identity_id) AS offered FROM named JOIN uses USING (user_id) GROUP BY ip)
    JOIN uses USING (ip) JOIN recurring.named USING (user_id)
    WHERE offered < identity_id GROUP BY user_id
)
SELECT user_id, identity_id, accounts, addresses
FROM named JOIN (
    SELECT identity_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS addresses
    FROM named JOIN uses USING (user_id) GROUP BY identity_id
) USING (identity_id)
"""
