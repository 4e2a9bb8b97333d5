"""Find families with duplicate or overlapping members, including likely duplicate household registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from keyloom.analytics.kinship import explode_memberships
from keyloom.plans.frames import checkpointed
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.salting import (
    salted_lookup_join,
    salted_grid_join,
    with_group_aggregates,
)
from keyloom.plans.slices import HotKeys, no_hot_keys_if_small

# Tolerance so that floating-point rounding does not drop candidate pairs at the threshold.
_EPSILON = 1e-9


def duplicate_families(member_sets: DataFrame) -> DataFrame:
    """Return families with identical non-empty member sets, using each group's lowest ID as ``canonical_id``."""
    non_empty = checkpointed(
        member_sets.filter("size(members) > 0").select("family_id", "members")
    )
    grouped = with_group_aggregates(
        non_empty, "members", "min(family_id) AS canonical_id", "count(*) AS n_copies"
    )
    return grouped.filter("n_copies > 1").selectExpr(
        "family_id",
        "canonical_id",
        "n_copies",
        "CAST(size(members) AS BIGINT) AS family_size",
    )


def find_overlapping_families(member_sets: DataFrame) -> DataFrame:
    """Return every pair of families that share a member, with the size of the overlap.

    Every generated pair contributes to the result. The join is salted to distribute the pairs for
    high-frequency members across tasks.
    """
    shared = _filter_shared_members(
        checkpointed(explode_memberships(member_sets).drop("head"))
    )
    pairs = salted_grid_join(
        _alias_join_side(shared, "a"),
        _alias_join_side(shared, "b"),
        "member_id",
        "n_families",
    )
    return _with_jaccard(pairs.filter("family_a < family_b"))


def find_similar_rosters(snapshots: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return pairs of families whose rosters have a Jaccard similarity of at least ``threshold``.

    A roster is the set of all members a family has ever listed. Candidates are generated by prefix and
    positional filtering: with members sorted by ascending frequency, the first shared member must be
    followed by enough members in both rosters to reach the required overlap. This keeps high-frequency
    members from generating candidates without missing any qualifying pair (Xiao, Wang, Lin and Yu,
    "Efficient similarity joins for near duplicate detection", 2008). Each candidate is then verified
    by computing its exact similarity.
    """
    rosters = checkpointed(
        snapshots.selectExpr("family_id", "explode(members) AS member_id").distinct()
    )
    sizes = rosters.groupBy("family_id").agg(expr("count(*) AS family_size"))
    hot_keys = no_hot_keys_if_small(rosters.sparkSession, rosters.count())
    shared = checkpointed(
        salted_lookup_join(
            _filter_shared_members(rosters, hot_keys),
            sizes,
            "family_id",
            hot_keys=hot_keys,
        )
    )
    ranked = with_running_aggregates(
        shared.withColumn("lot", xxhash64("member_id")),
        ["family_id"],
        ["n_families", "lot", "member_id"],
        {"remaining": RunningAggregate("sum", "1L")},
        hot_keys=hot_keys,
        descending=True,
    )

    lower_bound = threshold - _EPSILON
    min_overlap_ratio = lower_bound / (1 + lower_bound)
    smaller = _alias_join_side(
        ranked.filter(f"remaining >= {2 * min_overlap_ratio}D * family_size"),
        "a",
        "remaining",
    )
    larger = _alias_join_side(
        ranked.filter(f"remaining >= {lower_bound}D * family_size"), "b", "remaining"
    )
    prefix_matches = salted_grid_join(
        smaller, larger, "member_id", "n_families"
    ).filter(
        "(size_a < size_b OR size_a = size_b AND family_a < family_b)"
        f" AND least(remaining_a, remaining_b) >= {min_overlap_ratio}D * (size_a + size_b)"
    )
    candidates = checkpointed(
        prefix_matches.select("family_a", "family_b", "size_a", "size_b").distinct()
    )
    members_a, members_b = (
        shared.selectExpr(f"family_id AS family_{side}", "member_id") for side in "ab"
    )
    common_members = salted_lookup_join(candidates, members_a, "family_a").join(
        members_b, ["family_b", "member_id"]
    )
    similar_pairs = _with_jaccard(common_members).filter(col("jaccard") >= threshold)
    return similar_pairs.selectExpr(
        "least(family_a, family_b) AS family_a",
        "greatest(family_a, family_b) AS family_b",
        "jaccard",
    )


def _filter_shared_members(
    memberships: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Keep rows for members of multiple families, adding the family count as ``n_families``."""
    counted = with_group_aggregates(
        memberships, "member_id", "count(*) AS n_families", hot_keys=hot_keys
    )
    return counted.filter("n_families > 1")


def _alias_join_side(
    memberships: DataFrame, side: str, *extra_columns: str
) -> DataFrame:
    aliases = [
        f"family_id AS family_{side}",
        f"family_size AS size_{side}",
        *(f"{name} AS {name}_{side}" for name in extra_columns),
    ]
    return memberships.selectExpr("member_id", "n_families", *aliases)


def _with_jaccard(common_members: DataFrame) -> DataFrame:
    pairs = common_members.groupBy("family_a", "family_b", "size_a", "size_b").agg(
        expr("count(*) AS n_shared")
    )
    return pairs.selectExpr("*", "n_shared / (size_a + size_b - n_shared) AS jaccard")
