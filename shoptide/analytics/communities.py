"""Fraud ring detection and identity resolution using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_seconds, when

from shoptide.functions.events import ANONYMOUS, has_text, all_not_null
from shoptide.operators.cooccurrence import SMALL_GROUP_SIZE, build_cooccurrence_graph
from shoptide.operators.graphs import connected_components
from shoptide.operators.skew import skew_join


def click_fraud_rings(
    ad_clicks: DataFrame, min_slots: int = 3, small_group_size: int = SMALL_GROUP_SIZE
) -> DataFrame:
    """Find rings of accounts with synchronized clicks, which a per-user cap cannot detect.

    A slot is an (ad, second) pair. Users who share at least ``min_slots`` slots are linked, and each
    connected component is a ring. Returns ``user_id, ring_id, ring_size, links`` for every linked user.
    """
    slot = struct("ad_id", unix_seconds("event_time").alias("second"))
    clicks = ad_clicks.filter(all_not_null("user_id", "ad_id", "event_time"))
    graph = build_cooccurrence_graph(
        clicks.select(col("user_id").alias("member"), slot.alias("group")),
        min_slots,
        small_group_size,
    )
    members = connected_components(graph.edges).withColumnRenamed("node", "user_id")
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"), count(lit(1)).alias("ring_size")
    )
    return (
        skew_join(members, rings, ["component"])
        .join(graph.degrees.withColumnRenamed("member", "user_id"), "user_id")
        .select("user_id", "ring_id", "ring_size", "links")
    )


def visitor_identities(access_log: DataFrame) -> DataFrame:
    """Group signed-in users who are transitively connected by shared IP addresses.

    IPs are also graph nodes, so a shared gateway adds one edge per user rather than per user pair.
    Returns ``user_id``, the group's lowest user id as ``identity_id``, and the group's ``accounts``
    and ``addresses`` counts.
    """

    def make_node(column: str, is_address: bool):
        return struct(lit(is_address).alias("is_address"), col(column).alias("name"))

    is_signed_in = has_text("ip") & has_text("user_id") & (col("user_id") != ANONYMOUS)
    edges = access_log.filter(is_signed_in).select("user_id", "ip").distinct()
    nodes = connected_components(
        edges.select(
            make_node("user_id", False).alias("a"), make_node("ip", True).alias("b")
        )
    )
    is_user = ~col("node.is_address")
    node_name = col("node.name")
    identities = nodes.groupBy("component").agg(
        F.min(when(is_user, node_name)).alias("identity_id"),
        count_if(is_user).alias("accounts"),
        count_if(~is_user).alias("addresses"),
    )
    users = nodes.filter(is_user).select("component", node_name.alias("user_id"))
    return skew_join(users, identities, ["component"]).drop("component")
