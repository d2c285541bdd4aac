"""Spark SQL implementation of the item ranking, for analysts who query a named view."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics.items import WINDOW_SIZE, WINDOW_SLIDE
from shoptide.functions.time import duration_to_ms
from shoptide.operators.skew import shuffle_partition_count, estimate_partition_count

EVENT_VIEW = "item_events"

# Pre-aggregate views per pane (the interval between two window boundaries) before exploding into windows.
_COUNT_PANES = """
WITH views AS (
    SELECT item_id, unix_millis(event_time) AS ms
    FROM {events}
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT item_id,
       ms - pmod(ms - :size, :slide) + :slide AS first_end,
       ms - pmod(ms, :slide) + :size AS last_end,
       count(*) AS cnt
FROM views
GROUP BY ALL
"""

# Each task holds one counter per item and window. An explicit partition count stops Spark from
# coalescing the partitions.
_SUM_WINDOWS = """
SELECT item_id, window_end, sum(cnt) AS cnt
FROM (SELECT /*+ REPARTITION({tasks}, item_id) */ * FROM {panes})
LATERAL VIEW explode(sequence(first_end, last_end, :slide)) AS window_end
GROUP BY item_id, window_end
"""

_RANK_COUNTS = """
WITH placed AS (
    SELECT item_id, window_end, cnt,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place
    FROM {counts}
)
SELECT item_id, window_end, cnt, CAST(place AS BIGINT) AS row_num
FROM placed
WHERE place <= :n
"""


def register_event_view(user_behavior: DataFrame, name: str = EVENT_VIEW) -> str:
    """Register a temp view of item, behaviour and event time over a batch or stream; return its name."""
    user_behavior.select("item_id", "behavior", "event_time").createOrReplaceTempView(
        name
    )
    return name


def count_panes(
    events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Count views per item and pane, with the end times of the pane's first and last windows."""
    return events.sparkSession.sql(
        _COUNT_PANES,
        {"size": duration_to_ms(size), "slide": duration_to_ms(slide)},
        events=events,
    )


def estimate_window_partitions(
    rows: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> int:
    """Estimate the partitions `aggregate_panes_to_windows` needs, from panes or events. Triggers a count."""
    return estimate_partition_count(
        rows.sparkSession,
        rows.count() * math.ceil(duration_to_ms(size) / duration_to_ms(slide)),
    )


def aggregate_panes_to_windows(
    panes: DataFrame, slide: str = WINDOW_SLIDE, tasks: int | None = None
) -> DataFrame:
    """Sum pane counts per item and sliding window in ``tasks`` partitions (default: the session setting)."""
    tasks = tasks or shuffle_partition_count(panes)
    return panes.sparkSession.sql(
        _SUM_WINDOWS, {"slide": duration_to_ms(slide)}, panes=panes, tasks=tasks
    )


def rank_counts(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest counts per window, ranked in ``row_num``."""
    return counts.sparkSession.sql(_RANK_COUNTS, {"n": n}, counts=counts)


def hot_items_sql(
    spark: SparkSession,
    view: str,
    n: int = 5,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Return the ``n`` most viewed items per sliding window from a batch event view."""
    events = spark.table(view)
    counts = aggregate_panes_to_windows(
        count_panes(events, size, slide),
        slide,
        estimate_window_partitions(events, size, slide),
    )
    return rank_counts(counts, n)
