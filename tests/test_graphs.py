from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, explode, lit

from shoptide.analytics import baskets
from shoptide.operators import cooccurrence, graphs, itemsets
from shoptide.sources.feeds import USER_BEHAVIOR
from tests.compare import collect_sorted_rows
from tests.events import act, table

_SOURCE = random.Random(11)
GROUPS = [
    _SOURCE.sample(range(70), size) for size in [45, 30, 25, 20, 12, *[1, 2, 3, 4] * 25]
]
COOCCURRENCE_COUNTS = Counter(
    pair for group in GROUPS for pair in permutations(group, 2)
)


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.fixture
def memberships(spark):
    rows = [
        (member, group_id) for group_id, group in enumerate(GROUPS) for member in group
    ]
    return make_df(spark, rows + rows[:20], "member", "group")


def find_connected_components(edges) -> set[frozenset]:
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


@pytest.mark.parametrize("small_size", [1, 4, 64])
def test_top_cooccurring_members_are_independent_of_group_size_threshold(
    memberships, sliced, small_size
):
    expected = []
    for member in range(70):
        neighbors = sorted(
            (-n, other)
            for (source, other), n in COOCCURRENCE_COUNTS.items()
            if source == member
        )
        expected += [
            (member, other, -n, rank)
            for rank, (n, other) in enumerate(neighbors[:3], 1)
        ]

    assert collect_sorted_rows(
        cooccurrence.top_cooccurring_members(memberships, 3, small_size)
    ) == sorted(expected)


@pytest.mark.parametrize("small_size", [1, 4, 64])
def test_cooccurrence_graph_is_independent_of_group_size_threshold(
    memberships, sliced, small_size
):
    expected_edges = [pair for pair, count in COOCCURRENCE_COUNTS.items() if count >= 3]
    graph = cooccurrence.build_cooccurrence_graph(memberships, 3, small_size)

    assert collect_sorted_rows(graph.degrees) == sorted(
        Counter(member for member, _ in expected_edges).items()
    )
    assert {
        component
        for component in find_connected_components(collect_sorted_rows(graph.edges))
        if len(component) > 1
    } == find_connected_components(expected_edges)


def test_large_groups_avoid_pairwise_expansion(spark):
    num_members = 100_000
    memberships_df = (
        spark.range(num_members)
        .toDF("member")
        .withColumn("group", explode(lit([1, 2, 3])))
    )

    graph = cooccurrence.build_cooccurrence_graph(memberships_df, 3)
    assert collect_sorted_rows(graph.degrees.groupBy("links").count()) == [
        (num_members - 1, num_members)
    ]
    assert graph.edges.count() <= num_members + 1
    neighbors = cooccurrence.top_cooccurring_members(memberships_df, 1)
    assert collect_sorted_rows(neighbors.groupBy("other", "shared").count()) == [
        (0, 3, num_members - 1),
        (1, 3, 1),
    ]


@pytest.mark.parametrize("longest_list", [3, 128], ids=["by joins", "by FP-growth"])
def test_frequent_itemsets_match_brute_force(spark, longest_list):
    rng = random.Random(2)
    groups = [
        sorted(rng.sample(range(14), size)) for size in [10, 8, 7, 5, *[1, 2, 3] * 12]
    ]
    support_counts = Counter(
        s
        for group in groups
        for size in range(2, 11)
        for s in combinations(group, size)
    )
    rows = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    result = itemsets.frequent_itemsets(
        make_df(spark, rows, "member", "group"), 3, longest_list
    )

    assert collect_sorted_rows(result) == sorted(
        (list(itemset), n) for itemset, n in support_counts.items() if n >= 3
    )
    assert any(len(itemset) > 2 for itemset, _ in collect_sorted_rows(result))


@pytest.mark.parametrize("items", [itemsets.MAX_BASKET_SIZE, 3_000])
def test_frequent_itemsets_when_one_basket_contains_all_items(spark, items):
    bulk_purchases = [act(0, 0, item, "buy") for item in range(items)]
    pair_purchases = [
        act(0, 1 + item // 2 * 2 + buyer, item, "buy")
        for item in range(items)
        for buyer in (0, 1)
    ]
    result = baskets.frequent_baskets(
        table(spark, USER_BEHAVIOR, *bulk_purchases, *pair_purchases)
    )

    assert collect_sorted_rows(result, "item_ids", "baskets") == [
        ([item, item + 1], 3) for item in range(0, items, 2)
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((1_000, leaf) for leaf in range(1_001, 1_100)),
        (-5, -5),
    ]
    nodes = graphs.connected_components(make_df(spark, edges, "a", "b"))
    components = nodes.groupBy("component").agg(collect_list("node")).collect()

    assert {
        frozenset(members) for _, members in components
    } == find_connected_components(edges)
    assert nodes.count() == 401


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = make_df(spark, [("a", "b", 1.0)], "source", "target", "share")
    scores = dict(graphs.page_rank(edges, iterations=1).collect())

    assert scores == pytest.approx({"a": 0.075 + 0.85 * 0.25, "b": 0.075 + 0.85 * 0.75})


def test_breadth_first_search_follows_directed_edges_to_any_depth(spark):
    edges = make_df(
        spark,
        [*pairwise(range(12)), (11, 0), (99, 3), (0, -1), (-1, 2)],
        "source",
        "target",
    )
    visited_df = graphs.breadth_first_search(edges, make_df(spark, [(0,)], "node"))
    chain = [(node, node, node - 1) for node in range(3, 12)]

    assert collect_sorted_rows(visited_df) == [
        (-1, 1, 0),
        (0, 0, None),
        (1, 1, 0),
        (2, 2, -1),
        *chain,
    ]
