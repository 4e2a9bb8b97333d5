"""Graph analyses of members connected through shared families.

Every public function takes the current membership sets: ``family_id`` and the sorted ``members`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keyloom.operators.graph import (
    connected_components,
    member_components,
    relabel_nodes,
    shortest_paths,
)
from keyloom.plans.frames import checkpointed
from keyloom.plans.salting import salted_lookup_join, with_group_aggregates
from keyloom.plans.slices import HotKeys, no_hot_keys_if_small


def explode_memberships(sets: DataFrame) -> DataFrame:
    """Return one row per family and member, with the family's size and its lowest member id as ``head``."""
    return sets.selectExpr(
        "family_id",
        "CAST(size(members) AS BIGINT) AS family_size",
        "get(members, 0) AS head",
        "explode(members) AS member_id",
    )


def find_relatives(sets: DataFrame) -> DataFrame:
    """Return each member's family count and a sorted array of the other members of those families.

    Relatives are deduplicated during aggregation, including before the shuffle, so memory per member
    is bounded by the size of its result regardless of how much its families overlap.
    """
    distinct_sets = sets.groupBy("members").agg(expr("count(*) AS n_copies"))
    members = distinct_sets.selectExpr(
        "explode(members) AS member_id", "members", "n_copies"
    )
    member_pairs = members.selectExpr(
        "member_id", "n_copies", "explode(members) AS other"
    )
    return member_pairs.groupBy("member_id").agg(
        expr("sum(IF(other = member_id, n_copies, 0)) AS n_families"),
        expr("sort_array(collect_set(nullif(other, member_id))) AS relatives"),
    )


def find_family_components(sets: DataFrame) -> DataFrame:
    """Label each member with its connected component's lowest id, member count and family count."""
    memberships, hot_keys = _stored(explode_memberships(sets))
    members = checkpointed(
        member_components(
            memberships, "count_if(member_id = head) AS n_headed", hot_keys=hot_keys
        )
    )
    size_aggs = ["count(*) AS n_members", "sum(n_headed) AS n_families"]
    with_sizes = with_group_aggregates(
        members, "component_id", *size_aggs, hot_keys=hot_keys
    )
    return with_sizes.select("member_id", "component_id", "n_members", "n_families")


def compute_anchor_distances(sets: DataFrame) -> DataFrame:
    """Compute each member's shortest path to its component's anchor, the member in the most families."""
    memberships, hot_keys = _stored(explode_memberships(sets))
    members = checkpointed(
        member_components(memberships, "count(*) AS n_families", hot_keys=hot_keys)
    )
    anchor_agg = "min_by(member_id, struct(-n_families, member_id)) AS anchor_id"
    anchors = with_group_aggregates(
        members,
        "component_id",
        anchor_agg,
        "sum(n_families) AS weight",
        hot_keys=hot_keys,
    )
    with_anchors = salted_lookup_join(
        memberships, anchors, "member_id", hot_keys=hot_keys
    )
    return shortest_paths(
        with_anchors.select("member_id", "family_id", "anchor_id", "weight")
    )


def detect_communities(sets: DataFrame, *, cohesion: float = 0.05) -> DataFrame:
    """Split connected components into communities of families linked by shared members.

    Each family starts as its own community (``circle``). A member's ``home`` is the community containing
    the most of their families, with ties going to the larger one. Members whose home is elsewhere add to
    a community's affinity for that home, weighted by the fraction of their other families it contains,
    so a member of many unrelated families does not cause them to merge. Each community merges with its
    highest-affinity target if the affinity per membership is at least ``cohesion``. For a larger target,
    affinity is normalized by the geometric mean of both sizes to prevent runaway growth. Each community
    picks only one target, so a family bridging two dense groups joins one without merging the two.
    Merging repeats until no affinity meets the threshold.

    Returns each member with its ``circle_id`` (the community's lowest member id), ``circle_size``,
    ``n_families`` and ``n_inside`` (how many of those families are in the community).
    """
    places, hot_keys = _stored(
        explode_memberships(sets).selectExpr(
            "member_id",
            "family_id AS circle",
            "1L AS n_inside",
            "family_size AS volume",
        )
    )
    while not (merge_edges := _binding_pulls(places, cohesion, hot_keys)).isEmpty():
        merged = relabel_nodes(
            places, "circle", connected_components(merge_edges), hot_keys
        ).groupBy("member_id", "circle")
        places = checkpointed(merged.agg(expr("sum(n_inside) AS n_inside")))
        places = with_group_aggregates(
            places, "circle", "sum(n_inside) AS volume", hot_keys=hot_keys
        )
    community_aggs = ["min(member_id) AS circle_id", "count(*) AS circle_size"]
    communities = with_group_aggregates(
        checkpointed(_assign_home_communities(places)),
        "home",
        *community_aggs,
        hot_keys=hot_keys,
    )
    return communities.selectExpr(
        "member_id", "circle_id", "circle_size", "n_families", "n_at_home AS n_inside"
    )


def _stored(memberships: DataFrame) -> tuple[DataFrame, HotKeys | None]:
    """Checkpoint the memberships and let downstream joins skip hot key detection if the input is small."""
    memberships = checkpointed(memberships)
    return memberships, no_hot_keys_if_small(
        memberships.sparkSession, memberships.count()
    )


def _assign_home_communities(places: DataFrame) -> DataFrame:
    return places.groupBy("member_id").agg(
        expr("min_by(circle, struct(-n_inside, -volume, circle)) AS home"),
        expr("max(struct(n_inside, volume)).volume AS home_volume"),
        expr("sum(n_inside) AS n_families"),
        expr("max(n_inside) AS n_at_home"),
    )


def _binding_pulls(
    places: DataFrame, cohesion: float, hot_keys: HotKeys | None
) -> DataFrame:
    memberships_with_home = salted_lookup_join(
        places, _assign_home_communities(places), "member_id", hot_keys=hot_keys
    )
    return checkpointed(
        _find_merge_targets(memberships_with_home).filter(col("share") >= cohesion)
    )


def _find_merge_targets(memberships_with_home: DataFrame) -> DataFrame:
    """Return the highest-affinity merge target ``dst`` for each community ``src``, with the affinity as ``share``."""
    community_pairs = memberships_with_home.filter("home != circle").groupBy(
        "circle", "home"
    )
    # Sum integer thousandths so totals are independent of row order and tie-breaking is deterministic.
    weight_sql = "1000 * n_inside * n_at_home DIV (n_families - n_inside)"
    normalizer_sql = "sqrt(DOUBLE(volume) * greatest(volume, home_volume))"
    affinities = community_pairs.agg(
        expr(f"sum({weight_sql}) / (1000 * max({normalizer_sql})) AS share")
    )
    best_target_aggs = [
        expr("min_by(home, struct(-share, home)) AS dst"),
        expr("max(share) AS share"),
    ]
    return affinities.groupBy(col("circle").alias("src")).agg(*best_target_aggs)
