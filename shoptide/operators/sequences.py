"""Event sequence matching: one event type followed by another within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, timestamp_micros, when

from shoptide.functions.events import EVENT_ORDER
from shoptide.functions.time import EVENT_TIME, epoch_us, duration_to_us
from shoptide.operators.timeline import KeyedTimeline, after, nearest


def followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_end: Column,
    within: str,
    order_by: Sequence[str] = EVENT_ORDER,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each start event with its ``deadline`` and its matching end event as ``follower``.

    ``follower`` is the first end event with the same key that sorts after the start event, as a
    struct of its event time and ``details``. It is null unless it occurs strictly before the
    deadline. Other events may occur in between, and one end event may match several start events.
    This is a forward as-of join that never enumerates the event pairs for a key.
    """
    end_event = when(is_end, struct(EVENT_TIME, *details))
    timeline = KeyedTimeline.of(events.filter(is_start | is_end), keys, order_by)
    is_before_deadline = col("follower")[EVENT_TIME] < col("deadline")
    return (
        timeline.add(follower=after(nearest(end_event)))
        .rows.filter(is_start)
        .withColumn("deadline", timestamp_micros(epoch_us() + duration_to_us(within)))
        .withColumn("follower", when(is_before_deadline, col("follower")))
    )
