"""Connected components and shortest paths between members linked through families."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from keyloom.plans.frames import checkpointed, union_all
from keyloom.plans.salting import salted_lookup_join, with_group_aggregates
from keyloom.plans.slices import (
    HotKeys,
    find_hot_keys,
    no_hot_keys_if_small,
    get_max_slice_rows,
)
from keyloom.session import get_shuffle_task_count

_DISTANCE_SCHEMA = "member_id STRING, hops BIGINT"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``src``-``dst`` edge list with the minimum node of its ``component``.

    Uses randomized contraction: in each iteration, every node merges into the neighbour with the lowest
    hash. This removes a constant fraction of the nodes on average, regardless of topology, so even a
    long path takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Once the remaining edges fit in one slice, a single task computes
    their components. Nodes that have only self-loops are excluded.
    """
    max_local_edges = get_max_slice_rows(edges.sparkSession)
    edges = checkpointed(_normalize_edges(edges))
    contractions = []
    while edges.count() > max_local_edges:
        contraction = checkpointed(_find_min_neighbours(edges, draw=len(contractions)))
        hot_keys = find_hot_keys(
            edges.selectExpr("explode(array(src, dst)) AS node"), ["node"]
        )
        edges = checkpointed(
            _normalize_edges(
                relabel_nodes(
                    relabel_nodes(edges, "src", contraction, hot_keys),
                    "dst",
                    contraction,
                    hot_keys,
                )
            )
        )
        contractions.append(contraction)

    node_type = edges.schema["src"].dataType
    schema = StructType(
        [StructField("node", node_type), StructField("component", node_type)]
    )
    labels = edges.groupBy().applyInArrow(_label_components_locally, schema)
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = checkpointed(relabel_nodes(contraction, "component", labels))
    return with_group_aggregates(labels, "component", "min(node) AS least").selectExpr(
        "node", "least AS component"
    )


def relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = salted_lookup_join(df, lookup, column, "left", hot_keys=hot_keys)
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def member_components(
    links: DataFrame, *aggregates: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Assign each ``member_id`` a ``component_id``, the minimum member ID in its connected component.

    ``links`` maps every family member to the family's ``head`` (its minimum member ID) and is read
    several times. Only members of multiple families connect heads, so the graph to solve is far smaller
    than the membership table. Aliased SQL ``aggregates`` over each member's links are added as columns.
    """
    initial_labels = links.groupBy("member_id").agg(
        *map(expr, ["min(head) AS component_id", *aggregates])
    )
    head_edges = salted_lookup_join(
        links, initial_labels, "member_id", hot_keys=hot_keys
    ).selectExpr("head src", "component_id dst")
    return relabel_nodes(
        initial_labels, "component_id", connected_components(head_edges), hot_keys
    )


def shortest_paths(memberships: DataFrame) -> DataFrame:
    """Return each member's distance in ``hops`` from its anchor, and its lowest-ID shortest-path predecessor.

    ``memberships`` has ``member_id``, ``family_id``, and the component's ``anchor_id`` and membership
    count, ``weight``. Families are partitioned once into blocks of about one slice, using as few blocks
    per component as needed. In each iteration, every block runs a full breadth-first search from the
    members whose distance decreased, and boundary members (those in multiple blocks) propagate the
    updates. A single-block component takes one iteration, and a larger one takes at most one per hop.
    """
    spark = memberships.sparkSession
    memberships = checkpointed(memberships)
    n_rows = memberships.count()
    block_size = get_max_slice_rows(spark)
    hot_keys = no_hot_keys_if_small(spark, n_rows)
    n_blocks = max(get_shuffle_task_count(spark), n_rows // block_size)
    salt = pmod(xxhash64("family_id"), ceil(col("weight") / block_size))
    partitioned = memberships.withColumn(
        "block", pmod(xxhash64("anchor_id", salt), lit(n_blocks))
    )
    member_blocks = (
        partitioned.filter(col("weight") > block_size)
        .select("member_id", "block")
        .distinct()
    )
    boundary_members = checkpointed(
        with_group_aggregates(
            member_blocks, "member_id", "count(*) n", hot_keys=hot_keys
        ).filter("n > 1")
    )
    blocks = (
        partitioned.select("block", "member_id", "family_id")
        .repartition(get_shuffle_task_count(spark), "block")
        .persist()
    )
    seeds = partitioned.filter("member_id = anchor_id").selectExpr(
        "block AS target", "member_id AS seed", "0L AS hops"
    )
    iteration_results = []
    best_distances = spark.createDataFrame([], _DISTANCE_SCHEMA).limit(0)
    try:
        while not iteration_results or not seeds.isEmpty():
            cogrouped = blocks.groupBy("block").cogroup(seeds.groupBy("target"))
            iteration_results.append(
                checkpointed(
                    _get_min_distances(
                        cogrouped.applyInArrow(_search_block, _DISTANCE_SCHEMA)
                    )
                )
            )
            boundary_distances = iteration_results[-1].join(
                boundary_members, "member_id", "semi"
            )
            candidates = boundary_distances.join(
                best_distances.toDF("member_id", "before"), "member_id", "left"
            )
            updates = boundary_members.join(
                candidates.filter("before IS NULL OR hops < before"), "member_id"
            )
            seeds = checkpointed(
                updates.selectExpr("block AS target", "member_id AS seed", "hops")
            )
            best_distances = checkpointed(
                _get_min_distances(best_distances.union(boundary_distances))
            )
    finally:
        blocks.unpersist()

    with_distances = checkpointed(
        salted_lookup_join(
            memberships,
            _get_min_distances(union_all(iteration_results)),
            "member_id",
            hot_keys=hot_keys,
        )
    )
    with_nearest_member = with_group_aggregates(
        with_distances,
        "family_id",
        "min(struct(hops, member_id)) door",
        hot_keys=hot_keys,
    )
    members = with_nearest_member.groupBy("member_id", "anchor_id", "hops")
    return members.agg(
        expr("min(door.member_id) FILTER (WHERE door.hops < hops) AS via_member")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, draw: int) -> DataFrame:
    def build_priority_sql(node: str) -> str:
        return f"struct(xxhash64({draw}, {node}) AS lot, {node} AS owner)"

    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node",
        f"least({build_priority_sql('src')}, {build_priority_sql('dst')}) AS offer",
    )
    return candidates.groupBy("node").agg(expr("min(offer).owner AS component"))


def _label_components_locally(edges: pa.Table) -> pa.Table:
    """Run union-find: link each root to its minimum adjacent root and compress paths until no edge spans two trees."""
    nodes = pc.unique(
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("src", "dst")
    )
    root = np.arange(len(nodes))
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return pa.table({"node": nodes, "component": nodes.take(root)})


def _get_min_distances(distances: DataFrame) -> DataFrame:
    return distances.groupBy("member_id").agg(F.min("hops").alias("hops"))


def _search_block(memberships: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run a multi-source BFS level by level. Each seed enters the frontier at the level equal to its distance."""
    members, families = (
        memberships[name].combine_chunks().dictionary_encode()
        for name in ("member_id", "family_id")
    )
    get_families = _build_neighbour_lookup(members, families)
    get_members = _build_neighbour_lookup(families, members)
    seeds = seeds.sort_by("hops")
    pending_seeds = pc.index_in(seeds["seed"], members.dictionary).to_numpy()
    pending_hops = seeds["hops"].to_numpy()
    hops = np.full(len(members.dictionary), -1)
    family_visited = np.zeros(len(families.dictionary), bool)
    frontier, level = pending_seeds[:0], 0
    while len(frontier) or len(pending_seeds):
        level = level + 1 if len(frontier) else pending_hops[0]
        n_ready = np.searchsorted(pending_hops, level, "right")
        frontier = np.union1d(frontier, pending_seeds[:n_ready])
        pending_seeds = pending_seeds[n_ready:]
        pending_hops = pending_hops[n_ready:]
        frontier = frontier[hops[frontier] < 0]
        hops[frontier] = level
        adjacent_families = np.unique(get_families(frontier))
        frontier = get_members(adjacent_families[~family_visited[adjacent_families]])
        family_visited[adjacent_families] = True
    return pa.table({"member_id": members.dictionary, "hops": hops}).filter(hops >= 0)


def _build_neighbour_lookup(
    sources: pa.DictionaryArray, targets: pa.DictionaryArray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps source dictionary indices to the indices of all adjacent targets."""
    source_indices = sources.indices.to_numpy()
    neighbours = targets.indices.to_numpy()[np.argsort(source_indices)]
    degrees = np.bincount(source_indices)
    end_offsets = np.cumsum(degrees)

    def get_neighbours(nodes: np.ndarray) -> np.ndarray:
        sizes = degrees[nodes]
        return neighbours[
            np.repeat(end_offsets[nodes] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]

    return get_neighbours
