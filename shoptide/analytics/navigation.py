"""Page transitions and analysis of the resulting navigation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from shoptide.functions.events import EVENT_ORDER
from shoptide.functions.time import elapsed_us, duration_to_us
from shoptide.operators.filters import filter_get_requests
from shoptide.operators.graphs import breadth_first_search, page_rank
from shoptide.operators.skew import skew_join
from shoptide.operators.timeline import KeyedTimeline, before, nearest
from shoptide.sources.scratch import materialize

HOME_PAGE = "/"
MAX_TRANSITION_GAP = "30 minutes"


def extract_transitions(
    access_log: DataFrame, max_gap: str = MAX_TRANSITION_GAP
) -> DataFrame:
    """Return ``ip, from_url, to_url`` for an IP's consecutive requests to different pages within ``max_gap``."""
    url = col("url")
    is_asset = url.startswith("/static/") | (url == "/favicon.ico")
    page_requests = filter_get_requests(access_log, "ip", "url", "event_time").filter(
        ~is_asset
    )
    within_max_gap = elapsed_us("previous.event_time", "event_time") <= duration_to_us(
        max_gap
    )
    return (
        KeyedTimeline.of(page_requests, ["ip"], EVENT_ORDER)
        .add(previous=before(nearest(struct("url", "event_time"))))
        .rows.filter(within_max_gap & (col("previous.url") != url))
        .select("ip", col("previous.url").alias("from_url"), url.alias("to_url"))
    )


def page_transitions(
    access_log: DataFrame, max_gap: str = MAX_TRANSITION_GAP
) -> DataFrame:
    """Count transitions and distinct IPs per page pair, with its share of the source's outgoing transitions."""
    grouped_transitions = extract_transitions(access_log, max_gap).groupBy(
        "from_url", "to_url"
    )
    return _with_transition_share(
        grouped_transitions.agg(
            count(lit(1)).alias("cnt"), count_distinct("ip").alias("ips")
        )
    )


def page_importance(
    access_log: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_gap: str = MAX_TRANSITION_GAP,
) -> DataFrame:
    """Compute PageRank with edges weighted by transition count: ``url, score``."""
    grouped_transitions = extract_transitions(access_log, max_gap).groupBy(
        "from_url", "to_url"
    )
    edges = _with_transition_share(grouped_transitions.agg(count(lit(1)).alias("cnt")))
    edges = edges.withColumnsRenamed({"from_url": "source", "to_url": "target"})
    return page_rank(edges, iterations, damping).toDF("url", "score")


def page_click_depth(
    access_log: DataFrame, home_url: str = HOME_PAGE, max_gap: str = MAX_TRANSITION_GAP
) -> DataFrame:
    """Find shortest paths from ``home_url``: ``url, depth, via_url``, with nulls for unreachable pages."""
    edges = materialize(
        extract_transitions(access_log, max_gap)
        .drop("ip")
        .toDF("source", "target")
        .distinct()
    )
    pages = edges.select(explode(array("source", "target")).alias("node")).distinct()
    reachable_pages = breadth_first_search(edges, pages.filter(col("node") == home_url))
    return pages.join(reachable_pages, "node", "left").toDF("url", "depth", "via_url")


def _with_transition_share(counts: DataFrame) -> DataFrame:
    counts = materialize(counts)
    outgoing_totals = counts.groupBy("from_url").agg(F.sum("cnt").alias("exits"))
    counts_with_totals = skew_join(counts, outgoing_totals, ["from_url"])
    return counts_with_totals.withColumn("share", col("cnt") / col("exits")).drop(
        "exits"
    )
