"""Market basket analysis. A basket is the set of items one user bought on one local day."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shoptide.functions.events import BUY, has_behavior, all_not_null
from shoptide.functions.time import local_day
from shoptide.operators.cooccurrence import SMALL_GROUP_SIZE, top_cooccurring_members
from shoptide.operators.itemsets import frequent_itemsets
from shoptide.sources.scratch import materialize


def items_bought_together(
    user_behavior: DataFrame, n: int = 10, small_group_size: int = SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each item's top ``n`` co-purchased items: ``item_id, other_item_id, baskets, row_num``."""
    item_pairs = top_cooccurring_members(
        _get_basket_items(user_behavior).toDF("member", "group"), n, small_group_size
    )
    return item_pairs.toDF("item_id", "other_item_id", "baskets", "row_num")


def frequent_baskets(
    user_behavior: DataFrame, min_baskets: int = 3, min_support: float = 0.0001
) -> DataFrame:
    """Find frequent itemsets of two or more items: ``item_ids, baskets, support``."""
    purchases = materialize(_get_basket_items(user_behavior).distinct())
    basket_count = max(purchases.select("basket").distinct().count(), 1)
    min_count = max(min_baskets, math.ceil(basket_count * Fraction(str(min_support))))
    itemsets = frequent_itemsets(purchases.toDF("member", "group"), min_count).toDF(
        "item_ids", "baskets"
    )
    return itemsets.withColumn("support", col("baskets") / basket_count)


def _get_basket_items(user_behavior: DataFrame) -> DataFrame:
    purchases = user_behavior.filter(
        has_behavior(BUY) & all_not_null("user_id", "item_id", "event_time")
    )
    return purchases.select(
        "item_id", struct("user_id", local_day().alias("day")).alias("basket")
    )
