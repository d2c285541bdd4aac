"""Exact frequent itemset mining that supports arbitrarily large baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    lit,
    size,
    sort_array,
)

from shoptide.operators.skew import skew_join, shuffle_partition_count
from shoptide.operators.timeline import KeyedTimeline
from shoptide.sources.feeds import read_parquet
from shoptide.sources.scratch import materialize, materialize_with_metrics

# FP-growth recurses once per item in a basket and overflows the default stack at about 250 items.
MAX_BASKET_SIZE = 128


def frequent_itemsets(
    memberships: DataFrame, min_count: int, max_basket_size: int = MAX_BASKET_SIZE
) -> DataFrame:
    """Return itemsets of two or more items that occur in at least ``min_count`` baskets.

    ``memberships`` must have distinct rows of ``member`` (item) and ``group`` (basket). Infrequent
    items are pruned first. If no basket then exceeds ``max_basket_size``, FP-growth is used;
    otherwise itemsets are grown with joins, which never collect a basket into an array.
    Returns each itemset as a sorted ``set`` with its support ``count``.
    """
    frequent_items = (
        memberships.groupBy("member").count().filter(col("count") >= min_count)
    )
    memberships = materialize(
        skew_join(memberships, frequent_items, ["member"], "semi")
    )
    sizes, metrics = materialize_with_metrics(
        memberships.groupBy("group")
        .agg(count(lit(1)).alias("size"))
        .filter(col("size") > 1),
        longest=F.max("size"),
    )
    if metrics["rows"] < min_count:
        member_type = memberships.schema["member"].dataType.simpleString()
        return read_parquet(
            sizes.sparkSession, f"set array<{member_type}>, count bigint"
        )
    if metrics["longest"] > max_basket_size:
        return _grow_by_joins(memberships, sizes, min_count, max_basket_size)

    baskets = memberships.groupBy("group").agg(collect_list("member").alias("items"))
    # FP-growth rounds its minimum count up, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / metrics["rows"],
        numPartitions=shuffle_partition_count(baskets),
    )
    itemsets = fp_growth.fit(baskets.filter(size("items") > 1)).freqItemsets.filter(
        size("items") > 1
    )
    return itemsets.select(sort_array("items").alias("set"), col("freq").alias("count"))


def _grow_by_joins(
    memberships: DataFrame, sizes: DataFrame, min_count: int, max_basket_size: int
) -> DataFrame:
    """Extend frequent itemsets one item at a time, tracking the baskets each occurs in."""
    occurrences = skew_join(memberships, sizes, ["group"]).select(
        array("member").alias("set"), "group", "size"
    )
    levels = []
    while True:
        extended = materialize(
            _extend_itemsets(
                materialize(occurrences), memberships, min_count, max_basket_size
            )
        )
        frequent, metrics = materialize_with_metrics(
            extended.groupBy("set").count().filter(col("count") >= min_count)
        )
        levels.append(frequent)
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, levels)
        occurrences = skew_join(extended, frequent, ["set"], "semi")


def _extend_itemsets(
    occurrences: DataFrame, memberships: DataFrame, min_count: int, max_basket_size: int
) -> DataFrame:
    """Return all occurrences of the one-item extensions that could be frequent.

    A frequent extension must also occur outside the itemset's ``min_count - 1`` largest baskets.
    Oversized baskets among those are therefore skipped during candidate generation and only used
    to verify candidates from other baskets.
    """
    with_sort_key = occurrences.withColumn("smallness", -col("size"))
    ranked = materialize(
        KeyedTimeline.of(with_sort_key, ["set"], ["smallness", "group"])
        .numbered("place")
        .rows
    )
    is_skipped = (col("place") < min_count) & (col("size") > max_basket_size)
    candidate_occurrences = materialize(
        skew_join(ranked.filter(~is_skipped), memberships, ["group"]).filter(
            col("member") > element_at("set", -1)
        )
    )
    candidates = candidate_occurrences.select("set", "member").distinct()
    probes = skew_join(
        candidates,
        ranked.filter(is_skipped),
        ["set"],
        sample_from=candidate_occurrences,
    )
    verified = probes.join(memberships, ["group", "member"], "semi")
    return candidate_occurrences.unionByName(verified).select(
        array_append("set", col("member")).alias("set"), "group", "size"
    )
