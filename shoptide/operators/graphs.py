"""Graph algorithms on DataFrames.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
High-degree nodes are salted in joins and partially aggregated before all other shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from shoptide.operators.skew import HotKeys
from shoptide.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected edges ``a, b``.

    The component ID is an arbitrary node in the component. Each iteration contracts every node
    into the node with the lowest hash among itself and its neighbours. Reseeding the hash each time
    shrinks any graph by a constant factor, so even long chains need only a logarithmic number of
    iterations (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    contractions = []
    edges, metrics = materialize_with_metrics(edges)
    while not contractions or metrics["rows"]:
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        hot_keys = HotKeys.find(endpoints, ["node"], row_count=2 * metrics["rows"])
        labels = materialize(_min_rank_neighbours(endpoints, seed=len(contractions)))
        contractions.append((labels, hot_keys))
        contracted = _relabel(
            _relabel(edges, "a", labels, hot_keys), "b", labels, hot_keys
        )
        remaining_edges = contracted.filter(col("a") != col("b"))
        previous_edges = edges
        edges, metrics = materialize_with_metrics(
            remaining_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        delete_materialized(previous_edges)

    # Only a high-degree node can label many nodes, so the backward pass reuses the same hot keys.
    components, _ = contractions.pop()
    for labels, hot_keys in reversed(contractions):
        components = _relabel(
            labels.toDF("member", "leader"), "leader", components, hot_keys
        ).toDF("node", "leader")
    return materialize(components.toDF("node", "component"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``node, score`` for the weighted edges ``source, target, share``.

    Each source's shares must sum to 1. Dangling nodes distribute their score uniformly, so scores
    always sum to 1.
    """
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    nodes, metrics = materialize_with_metrics(nodes)
    node_count = max(metrics["rows"], 1)
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        "source", col("source").alias("target"), lit(0.0).alias("share")
    )
    edges = materialize(
        edges.select("source", "target", "share").unionByName(self_loops)
    )

    hot_keys = HotKeys.find(edges, ["source"])
    scores = nodes.withColumn("score", lit(1 / node_count))
    to_delete = []
    for _ in range(iterations):
        edges_by_target = hot_keys.join(edges, scores).groupBy("target")
        contributions, metrics = materialize_with_metrics(
            edges_by_target.agg(F.sum(col("score") * col("share")).alias("received")),
            passed_on=zeroifnull(F.sum("received")),
        )
        delete_materialized(*to_delete)
        to_delete = [contributions]
        base_score = (1 - damping * metrics["passed_on"]) / node_count
        scores = contributions.select(
            col("target").alias("source"),
            (base_score + damping * col("received")).alias("score"),
        )
    return scores.toDF("node", "score")


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``node, depth, via`` for every node reachable from ``start_nodes``.

    ``edges`` has the columns ``source, target``. ``via`` is the node's smallest predecessor on a
    shortest path.
    """
    null_node = lit(None).cast(start_nodes.schema["node"].dataType)
    frontier = visited = materialize(
        start_nodes.select("node", lit(0).alias("depth"), null_node.alias("via"))
    )
    hot_keys = HotKeys.find(edges, ["source"])
    depth = 0
    while True:
        depth += 1
        next_frontier = (
            hot_keys.join(edges, frontier.select(col("node").alias("source")))
            .groupBy(col("target").alias("node"))
            .agg(lit(depth).alias("depth"), F.min("source").alias("via"))
            .join(visited, "node", "anti")
        )
        frontier, metrics = materialize_with_metrics(next_frontier)
        if not metrics["rows"]:
            return visited
        visited = visited.unionByName(frontier)
        if depth % 8 == 0:
            visited = materialize(visited)


def _min_rank_neighbours(endpoints: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    return endpoints.groupBy("node").agg(
        F.min(least(rank_by_hash("a"), rank_by_hash("b")))["node"].alias("leader")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unmatched nodes unchanged."""
    joined = hot_keys.join(
        df.withColumnRenamed(column, "node"), labels.toDF("node", "_leader"), "left"
    )
    return joined.withColumn(column, coalesce("_leader", "node")).select(*df.columns)
