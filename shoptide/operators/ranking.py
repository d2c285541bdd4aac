"""Per-group top-N rankings, leaderboards and ranking changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from shoptide.functions.time import duration_to_ms
from shoptide.operators.timeline import KeyedTimeline


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group by ascending ``order_by``, numbered in ``rank_col``.

    For small limits, Spark applies the limit within each input partition before the shuffle, so a
    hot group shuffles few rows. Large limits are not pushed down, so hot groups are sliced instead.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        window = Window.partitionBy(*groups).orderBy(*order_by)
        ranked = df.withColumn(rank_col, row_number().over(window))
    else:
        ranked = KeyedTimeline.of(df, groups, order_by).numbered(rank_col).rows
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def top_n(
    df: DataFrame,
    key: str,
    n: int,
    by: str = "cnt",
    groups: Sequence[str] = ("window_end",),
) -> DataFrame:
    """Return the ``n`` rows per group with the highest ``by``, breaking ties by ascending ``key``."""
    with_sort_key = df.withColumn("_descending", -col(by))
    ranked = top_n_per_group(with_sort_key, groups, ["_descending", key], n, "row_num")
    return ranked.drop("_descending")


def leaderboard(ranked: DataFrame, *keys: str) -> DataFrame:
    """Return one row per window, with its `top_n` rows collected into the sorted array ``top``."""
    entries = collect_list(struct("row_num", *keys, "cnt"))
    return ranked.groupBy("window_end").agg(sort_array(entries).alias("top"))


def changelog(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the additions (``is_add``) and retractions that turn ``previous`` into ``current``."""
    retractions = previous.withColumn("is_add", lit(False))
    return _drop_unchanged(
        current.withColumn("is_add", lit(True)).unionByName(retractions)
    )


def window_changelog(ranked: DataFrame, slide: str) -> DataFrame:
    """Return the `changelog` between consecutive windows' rankings, keyed by the later window."""

    def build_change(window_end: Column, is_add: bool) -> Column:
        return struct(window_end.alias("window_end"), lit(is_add).alias("is_add"))

    end = col("window_end")
    changes = inline(
        array(build_change(end, True), build_change(end + duration_to_ms(slide), False))
    )
    return _drop_unchanged(ranked.select(changes, *ranked.drop("window_end").columns))


def _drop_unchanged(changes: DataFrame) -> DataFrame:
    """Drop rows whose additions and retractions cancel out."""
    net_change = F.sum(when(col("is_add"), 1).otherwise(-1)).alias("_balance")
    return (
        changes.groupBy(*changes.drop("is_add").columns)
        .agg(net_change)
        .filter(col("_balance") != 0)
        .withColumn("is_add", col("_balance") > 0)
        .select(*changes.columns)
    )
