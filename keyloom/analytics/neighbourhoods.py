"""Exact counts of each member's relatives by distance, without enumerating member pairs.

The search runs on the bipartite member-family graph, where one hop between members takes two steps.
Three optimizations keep it small. First, members of exactly the same families (``twins``) have the same
relatives and are collapsed into one weighted node. Second, traversal stops at *hubs*, which are
high-degree member or family nodes. The graph beyond the hubs is searched once per *route*, that is, once
for all members that reach the same hubs at the same distances. Third, the members reachable from a node
are stored as 64-bit bitmaps and counted with ``bit_count``.

Each step fans rows out by node degree, so it first estimates the load to choose a partition count.
Bitmaps of nodes with many neighbours are split into buckets (``lane``) to spread the fan-out across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    sha1,
    shiftright,
    size,
    to_json,
)

from keyloom.plans.frames import checkpointed, partitioned, union_all
from keyloom.plans.salting import salted_lookup_join, salted_grid_join
from keyloom.plans.slices import get_max_slice_rows

Links = tuple[DataFrame, DataFrame]
"""Outgoing edges of members and of families: ``node``, its ``degree``, and the ``target`` node's columns."""

# Rows here hold only a few numbers, so this many count as one record when sizing partitions.
_ROWS_PER_RECORD = 5
# Relative width of a row that also includes a hub or a route.
_SEARCH_ROW_WIDTH = 2
_NEIGHBOURS_PER_LANE = 8


def count_relatives_by_distance(sets: DataFrame, max_distance: int = 3) -> DataFrame:
    """Count each member's relatives at each distance from 1 to ``max_distance`` hops, as ``n_step1`` and so on.

    ``sets`` contains each family's ``family_id`` and current ``members``.
    """
    families = sets.groupBy("members").agg(F.min("family_id").alias("family_id"))
    memberships = checkpointed(
        families.selectExpr("family_id", "explode(members) AS member_id")
    )
    member_nodes = checkpointed(_group_equivalent_members(memberships))
    links = _build_links(memberships, member_nodes)

    hub_threshold = math.isqrt(get_max_slice_rows(sets.sparkSession))
    reachable = _find_reachable_without_hubs(links, hub_threshold, max_distance)
    if not union_all(links).filter(col("degree") > hub_threshold).isEmpty():
        reachable = _with_hub_routes(
            checkpointed(reachable), links, hub_threshold, max_distance
        )

    cumulative_aggs = [
        f"sum(IF(distance = {n}, n_people, 0))" for n in range(1, max_distance + 1)
    ]
    distance_aggs = (
        f"{current} - {previous} AS n_step{n}"
        for n, (previous, current) in enumerate(
            pairwise(["1", *cumulative_aggs]), start=1
        )
    )
    counts = reachable.groupBy("node").agg(*map(expr, distance_aggs))
    return member_nodes.join(counts, "node").selectExpr(
        "explode(twins) AS member_id", *counts.columns[1:]
    )


def _group_equivalent_members(memberships: DataFrame) -> DataFrame:
    """Collapse members with identical families (``twins``) into one ``node`` whose ``weight`` is the group size."""
    # Identify a member's set of families by a 128-bit hash, since the set may be too large to collect.
    fingerprints = memberships.groupBy("member_id").agg(
        expr("bit_xor(xxhash64(1, family_id)) AS high"),
        expr("bit_xor(xxhash64(2, family_id)) AS low"),
        expr("count(*) AS degree"),
    )
    groups = fingerprints.groupBy("high", "low", "degree").agg(
        collect_list("member_id").alias("twins")
    )
    weighted_groups = groups.withColumn("weight", size("twins")).sortWithinPartitions(
        "weight"
    )
    return weighted_groups.selectExpr(
        "monotonically_increasing_id() AS node", "weight", "degree", "twins"
    )


def _build_links(memberships: DataFrame, member_nodes: DataFrame) -> Links:
    """Build edges in both directions between member and family nodes. Families get negative ids and zero weight."""
    representatives = member_nodes.selectExpr(
        "twins[0] AS member_id", "struct(node, weight, degree) AS person"
    )
    members_by_family = salted_lookup_join(
        memberships, representatives, "member_id"
    ).groupBy("family_id")
    family_sql = "struct(-1 - monotonically_increasing_id() AS node, 0 AS weight, BIGINT(size(people)) AS degree) AS family"
    family_nodes = checkpointed(
        members_by_family.agg(collect_list("person").alias("people")).selectExpr(
            family_sql, "people"
        )
    )
    edges = family_nodes.selectExpr("family", "explode(people) AS person")
    return (
        edges.selectExpr("person.node", "person.degree", "family AS target"),
        edges.selectExpr("family.node", "family.degree", "person AS target"),
    )


def _build_bitmaps(edges: DataFrame, *keys: str) -> DataFrame:
    """Encode each key's ``target`` member nodes as ``bits`` per ``word``. Nodes in a word have the same weight."""
    word_sql = (
        "struct(shiftright(target.node, 6) AS number, target.weight AS weight) AS word"
    )
    return edges.selectExpr(
        *keys, word_sql, "shiftleft(1L, INT(target.node & 63)) AS bits"
    )


def _bucket_count_sql(degree_col: str) -> str:
    return f"ceil({degree_col} / {_NEIGHBOURS_PER_LANE})"


def _assign_buckets(bitmaps: DataFrame) -> DataFrame:
    """Assign each bitmap to a bucket (``lane``) by word number, replacing the ``degree`` column."""
    return bitmaps.selectExpr(
        "node",
        f"pmod(word.number, {_bucket_count_sql('degree')}) AS lane",
        "word",
        "bits",
    )


def _union_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return _with_people_count(
        bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))
    )


def _with_people_count(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.withColumn("n_people", expr("BIGINT(word.weight) * bit_count(bits)"))


def _estimate_load(df: DataFrame, fanout_sql: str) -> int:
    """Estimate the output size, in equivalent records, if each row of ``df`` produces ``fanout_sql`` rows."""
    return (df.selectExpr(f"sum({fanout_sql})").first()[0] or 0) // _ROWS_PER_RECORD


def _find_reachable_without_hubs(
    links: Links, hub_threshold: int, max_distance: int
) -> DataFrame:
    """Return bitmaps of the members within each ``distance`` of each ``node``, using only paths that avoid hubs."""

    def propagate_bitmaps(edges: DataFrame, bitmaps: DataFrame, load: int) -> DataFrame:
        neighbour_bitmaps = bitmaps.selectExpr(
            "node AS neighbour", "lane", "word", "bits"
        )
        join_keys = ["neighbour", "lane"]
        bucketed_edges = edges.filter(col("target.degree") <= hub_threshold).selectExpr(
            "node",
            "degree",
            "target.node AS neighbour",
            f"explode(sequence(0, {_bucket_count_sql('target.degree')} - 1)) lane",
        )
        return _assign_buckets(
            partitioned(bucketed_edges, load, *join_keys)
            .hint("shuffle_hash")
            .join(neighbour_bitmaps, join_keys)
        )

    def merge_by_node(bitmaps: DataFrame, load: int) -> DataFrame:
        return _union_bitmaps(
            partitioned(bitmaps, load, "node", "lane"), "node", "lane"
        )

    member_edges, family_edges = (
        edges.filter(col("degree") <= hub_threshold) for edges in links
    )
    direct_member_bitmaps = _assign_buckets(
        _build_bitmaps(family_edges, "node", "degree")
    )
    member_fanout = family_edges.selectExpr("target.node", "degree")
    base_load = _estimate_load(member_fanout, "degree")
    bitmaps_by_distance = []
    for distance in range(1, max_distance + 1):
        family_bitmaps, load = direct_member_bitmaps, base_load
        if bitmaps_by_distance:
            # Each of a member's bitmaps is propagated to every member of each of their families.
            bitmap_counts = (
                bitmaps_by_distance[-1]
                .groupBy("node")
                .agg(expr("count(*) AS n_bitmaps"))
            )
            load += _estimate_load(
                member_fanout.join(bitmap_counts, "node"), "degree * n_bitmaps"
            )
            previous_bitmaps = partitioned(
                bitmaps_by_distance[-1], load, "node", "lane"
            )
            family_bitmaps = direct_member_bitmaps.union(
                propagate_bitmaps(family_edges, previous_bitmaps, load)
            )
        member_bitmaps = merge_by_node(
            propagate_bitmaps(member_edges, merge_by_node(family_bitmaps, load), load),
            load,
        )
        member_bitmaps = member_bitmaps.withColumn("distance", lit(distance))
        bitmaps_by_distance.append(
            checkpointed(member_bitmaps) if distance < max_distance else member_bitmaps
        )
    return union_all(bitmaps_by_distance).drop("lane")


def _breadth_first_search(
    seeds: DataFrame,
    links: Links,
    max_steps: int,
    expand_frontier: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> list[DataFrame]:
    """Return the member and family nodes that each ``source`` reaches from its seeds, with the minimum ``steps``.

    Members are reached on even steps and families on odd steps, so each step updates only one visited set.
    Visited nodes are partitioned by ``source`` and bitmap word ``number``.
    """
    visited = [seeds.filter("node >= 0"), seeds.filter("node < 0")]
    for step in range(1, max_steps + 1):
        src_side, dst_side = (step - 1) % 2, step % 2
        frontier = visited[src_side].filter(
            f"steps = {step - 1} AND (degree > 1 OR steps = 0)"
        )
        fanout = frontier.select("degree").union(visited[dst_side].selectExpr("1L"))
        load = _estimate_load(fanout, f"{_SEARCH_ROW_WIDTH} * degree")
        neighbours = expand_frontier(
            frontier.select("source", "node", "degree"), links[src_side], load
        )
        merged = union_all(
            [
                visited[dst_side],
                neighbours.selectExpr("source", "target.*", f"{step} AS steps"),
            ]
        )
        merged = partitioned(
            merged.withColumn("number", shiftright("node", 6)), load, "source", "number"
        )
        min_distances = merged.groupBy(
            "source", "number", "node", "weight", "degree"
        ).agg(expr("min(steps) AS steps"))
        visited[dst_side] = (
            checkpointed(min_distances) if 1 < step < max_steps - 1 else min_distances
        )
    return visited


def _with_hub_routes(
    local_bitmaps: DataFrame, links: Links, hub_threshold: int, max_distance: int
) -> DataFrame:
    """Add counts of members reachable through hubs, subtracting those already counted in ``local_bitmaps``."""

    def expand_through_hubs(
        frontier: DataFrame, edges: DataFrame, load: int
    ) -> DataFrame:
        return salted_grid_join(frontier, edges, "node", "degree", load)

    max_steps = 2 * max_distance
    routes = checkpointed(_find_hub_routes(links, hub_threshold, max_steps))
    seeds = routes.dropDuplicates(["route"]).selectExpr(
        "route AS source", "inline(hubs)"
    )
    visited_members, _ = _breadth_first_search(
        seeds, links, max_steps, expand_through_hubs
    )
    distances_sql = (
        f"explode(sequence(greatest(INT(steps / 2), 1), {max_distance})) AS distance"
    )
    # The grouping keys include the search's partition columns, so building the bitmaps needs no extra shuffle.
    word_groups = visited_members.selectExpr("*", distances_sql).groupBy(
        "source", "number", "weight", "distance"
    )
    merged_bitmaps = word_groups.agg(
        expr("bit_or(shiftleft(1L, INT(node & 63))) AS bits")
    )
    route_bitmaps = checkpointed(
        _with_people_count(
            merged_bitmaps.selectExpr(
                "source route", "distance", "struct(number, weight) word", "bits"
            )
        )
    )

    routes = routes.select("node", "route")
    join_key_sql = "struct(route, distance, word) AS stop"
    counts_via_hubs = salted_lookup_join(
        routes,
        route_bitmaps.groupBy("route", "distance").agg(
            expr("sum(n_people) AS n_people")
        ),
        "route",
    )
    load = _estimate_load(local_bitmaps, "1L")
    local_with_routes = (
        partitioned(local_bitmaps, load, "node")
        .join(routes, "node")
        .selectExpr("*", join_key_sql)
    )
    load = _SEARCH_ROW_WIDTH * (load + _estimate_load(route_bitmaps, "1L"))
    bitmap_pairs = salted_lookup_join(
        local_with_routes,
        route_bitmaps.selectExpr(join_key_sql, "bits far_bits"),
        "stop",
        n_rows=load,
    )
    overlap_correction = bitmap_pairs.withColumn(
        "n_people", expr("-BIGINT(word.weight) * bit_count(bits & far_bits)")
    )
    return union_all(
        df.select("node", "distance", "n_people")
        for df in (local_bitmaps, counts_via_hubs, overlap_correction)
    )


def _find_hub_routes(links: Links, hub_threshold: int, max_steps: int) -> DataFrame:
    """Find the first ``hubs`` on each member's paths, with their ``steps``, by searching outwards from the hubs."""

    def expand_avoiding_hubs(
        frontier: DataFrame, edges: DataFrame, load: int
    ) -> DataFrame:
        return partitioned(frontier, load, "node").join(
            edges.filter(col("target.degree") <= hub_threshold), "node"
        )

    hubs = (
        union_all(links)
        .filter(col("target.degree") > hub_threshold)
        .select("target")
        .distinct()
    )
    # The search expects families at odd steps, so family seeds start at 1. The offset is subtracted below.
    seeds = hubs.selectExpr(
        "target AS source", "target.*", "INT(target.node < 0) AS steps"
    )
    visited_members, _ = _breadth_first_search(
        checkpointed(seeds), links, max_steps, expand_avoiding_hubs
    )
    hub_distances = visited_members.selectExpr(
        "node", "struct(source.*, steps - INT(source.node < 0) AS steps) AS hub"
    )
    hub_distances = checkpointed(hub_distances.filter(col("hub.steps") < max_steps))
    hubs_by_node = partitioned(
        hub_distances, _estimate_load(hub_distances, f"{_SEARCH_ROW_WIDTH}L"), "node"
    ).groupBy("node")
    return hubs_by_node.agg(expr("sort_array(collect_list(hub)) AS hubs")).withColumn(
        "route", sha1(to_json("hubs"))
    )
