"""Exact counts of groups shared by two members, without enumerating the pairs in large groups.

Groups with at most ``max_small_size`` members are expanded into pairs directly, with bounded
fan-out. Larger groups are handled by *profile*: members of exactly the same large groups are
equivalent with respect to those groups, so their overlap is computed once per profile. Even a
single group holding a third of all rows produces just one profile.

Candidate pairs are generated only outside a profile's few largest groups (prefix filtering), since
any pair whose overlap exceeds those groups must also share another. The largest groups are then
checked for each candidate pair with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    xxhash64,
)

from shoptide.operators.ranking import top_n_per_group, top_n
from shoptide.operators.skew import skew_join
from shoptide.sources.scratch import materialize, materialize_with_metrics

SMALL_GROUP_SIZE = 64


@dataclass(frozen=True)
class CooccurrenceGraph:
    """A graph linking members that share a minimum number of groups.

    ``degrees`` holds each linked ``member`` and its degree as ``links``. ``edges`` (``a, b``) may
    omit links, but has the same connected components as the full graph.
    """

    degrees: DataFrame
    edges: DataFrame


@dataclass(frozen=True)
class _Overlaps:
    """Shared-group counts for member pairs and profile pairs.

    ``pairs`` (``member, other, shared, in_large``) holds the members that share a small group.
    ``profiles`` (``member, profile``) and ``profile_pairs`` (``profile, other_profile, in_large``)
    cover the large groups, and are None if there are none. A profile's ID is its smallest member.
    ``profile_pairs`` contains at least the pairs requested from `_compute_overlaps`.
    """

    pairs: DataFrame
    profiles: DataFrame | None = None
    profile_pairs: DataFrame | None = None


def top_cooccurring_members(
    memberships: DataFrame, n: int, max_small_size: int = SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each member's top ``n`` neighbours by shared groups: ``member, other, shared, row_num``.

    ``memberships`` has the columns ``member`` and ``group``; duplicates are ignored.
    """
    overlaps = _compute_overlaps(
        memberships, max_small_size, min_shared=2, lowest=n + 1
    )
    candidates = overlaps.pairs.drop("in_large")
    if overlaps.profiles is not None:
        # Keep n + 1 rows because a profile's top matches can include the member itself.
        def keep_top_matches(df: DataFrame, key: str) -> DataFrame:
            return top_n(df, key, n + 1, "in_large", ["profile"]).drop("row_num")

        lowest_members = top_n_per_group(
            overlaps.profiles, ["profile"], ["member"], n + 1, "place"
        )
        profile_matches = skew_join(
            materialize(keep_top_matches(overlaps.profile_pairs, "other_profile")),
            _rename_as_other(lowest_members.drop("place")),
            ["other_profile"],
        )
        large_group_pairs = skew_join(
            overlaps.profiles, keep_top_matches(profile_matches, "other"), ["profile"]
        )
        candidates = (
            large_group_pairs.filter(col("member") != col("other"))
            .select("member", "other", col("in_large").alias("shared"))
            .unionByName(candidates)
            .groupBy("member", "other")
            .agg(F.max("shared").alias("shared"))
        )
    return top_n(candidates, "other", n, "shared", ["member"])


def build_cooccurrence_graph(
    memberships: DataFrame, min_shared: int, max_small_size: int = SMALL_GROUP_SIZE
) -> CooccurrenceGraph:
    """Build the `CooccurrenceGraph` of members that share at least ``min_shared`` groups."""
    overlaps = _compute_overlaps(memberships, max_small_size, min_shared)
    is_linked_by_profile = col("in_large") >= min_shared
    direct_pairs = materialize(
        overlaps.pairs.filter((col("shared") >= min_shared) & ~is_linked_by_profile)
    )
    partial_degrees = direct_pairs.select("member", lit(1).alias("links"))
    edges = direct_pairs.select("member", "other")
    if overlaps.profiles is not None:
        profile_edges = overlaps.profile_pairs.filter(is_linked_by_profile)
        profile_sizes = overlaps.profiles.groupBy(
            col("profile").alias("other_profile")
        ).count()
        # Any linked profile is also linked to itself, so subtract 1 to exclude the member itself.
        neighbours = skew_join(profile_edges, profile_sizes, ["other_profile"]).groupBy(
            "profile"
        )
        member_degrees = skew_join(
            overlaps.profiles,
            neighbours.agg((F.sum("count") - 1).alias("links")),
            ["profile"],
        )
        partial_degrees = partial_degrees.unionByName(
            member_degrees.select("member", "links")
        )
        edges = edges.union(member_degrees.select("member", "profile"))
        edges = edges.union(profile_edges.select("profile", "other_profile"))
    degrees = partial_degrees.groupBy("member").agg(F.sum("links").alias("links"))
    return CooccurrenceGraph(degrees.filter(col("links") > 0), edges.toDF("a", "b"))


def _compute_overlaps(
    memberships: DataFrame, max_small_size: int, min_shared: int, lowest: int = 0
) -> _Overlaps:
    """Count shared groups for member pairs and profile pairs.

    Each profile is paired with all profiles that share at least ``min_shared`` groups with it, and
    with the first ``lowest`` profiles by ID in each of its largest groups.
    """
    memberships = materialize(memberships.select("member", "group").distinct())
    group_sizes = memberships.groupBy("group").count()
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(col("count") > max_small_size).select("group")
    )
    if not metrics["rows"]:
        return _Overlaps(_small_group_pairs(memberships).withColumn("in_large", lit(0)))

    large_memberships = skew_join(memberships, large_groups, ["group"], "semi")
    profiles = materialize(_fingerprint_group_sets(large_memberships))
    representatives = profiles.filter(col("member") == col("profile"))
    profile_groups = materialize(
        large_memberships.join(representatives, "member").select("profile", "group")
    )

    small_pairs = materialize(
        _small_group_pairs(skew_join(memberships, large_groups, ["group"], "anti"))
    )
    enriched = skew_join(small_pairs, profiles, ["member"], "left")
    enriched = materialize(
        skew_join(
            enriched,
            _rename_as_other(profiles),
            ["other"],
            "left",
            sample_from=small_pairs,
        )
    )
    required_pairs = enriched.select("profile", "other_profile").dropna()
    profile_pairs = _profile_pairs(
        profile_groups, required_pairs, min_shared - 1, lowest
    )
    pairs = skew_join(enriched, profile_pairs, ["profile", "other_profile"], "left")
    pairs = pairs.fillna(0, ["in_large"]).select(
        "member", "other", (col("shared") + col("in_large")).alias("shared"), "in_large"
    )
    return _Overlaps(pairs, profiles, profile_pairs)


def _profile_pairs(
    profile_groups: DataFrame, required_pairs: DataFrame, skip_count: int, lowest: int
) -> DataFrame:
    """Count shared large groups per profile pair as ``in_large``.

    Includes ``required_pairs`` and pairs that share a group outside the profile's ``skip_count``
    largest groups.
    """
    group_sizes = profile_groups.groupBy("group").agg(count(lit(1)).alias("crowd"))
    ranked = top_n(
        skew_join(profile_groups, group_sizes, ["group"]),
        "group",
        skip_count,
        "crowd",
        ["profile"],
    )
    largest = materialize(ranked.select("profile", "group"))
    others = _rename_as_other(profile_groups)
    if lowest:
        lowest_ids = top_n_per_group(
            others, ["group"], ["other_profile"], lowest, "place"
        )
        required_pairs = required_pairs.union(
            skew_join(largest, lowest_ids, ["group"]).select(*required_pairs.columns)
        )

    prefix_groups = profile_groups.join(largest, ["profile", "group"], "anti")
    prefix_matches = skew_join(
        prefix_groups, others, ["group"], sample_from=profile_groups
    )
    candidates = materialize(
        prefix_matches.select(*required_pairs.columns, lit(1).alias("met"))
        .union(required_pairs.withColumn("met", lit(0)))
        .groupBy(*required_pairs.columns)
        .agg(F.sum("met").alias("met"))
    )
    probes = skew_join(candidates, largest, ["profile"])
    verified = skew_join(probes, others, ["other_profile", "group"], "semi").select(
        *required_pairs.columns, lit(1)
    )
    return materialize(
        candidates.union(verified)
        .groupBy(*required_pairs.columns)
        .agg(F.sum("met").alias("in_large"))
    )


def _small_group_pairs(memberships: DataFrame) -> DataFrame:
    """Count shared groups per ordered member pair. Assumes all groups are small."""
    return (
        memberships.groupBy("group")
        .agg(collect_list("member").alias("members"))
        .select(explode("members").alias("member"), "members")
        .select("member", explode("members").alias("other"))
        .filter(col("member") != col("other"))
        .groupBy("member", "other")
        .agg(count(lit(1)).alias("shared"))
    )


def _fingerprint_group_sets(memberships: DataFrame) -> DataFrame:
    """Assign profiles by a 128-bit fingerprint of each member's groups to avoid collecting sets."""
    hashes = [
        bit_xor(xxhash64(lit(half), "group")).alias(half) for half in ("high", "low")
    ]
    fingerprints = materialize(memberships.groupBy("member").agg(*hashes))
    profile_ids = fingerprints.groupBy("high", "low").agg(
        F.min("member").alias("profile")
    )
    return skew_join(fingerprints, profile_ids, ["high", "low"]).select(
        "member", "profile"
    )


def _rename_as_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"member": "other", "profile": "other_profile"})
