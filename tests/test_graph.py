"""Tests for connected components, shortest paths, neighbourhoods and community detection on edge-case graphs."""

import itertools
import random

import pytest

from keyloom.analytics import kinship, neighbourhoods, overlaps
from keyloom.operators.graph import connected_components
from keyloom.plans.frames import checkpointed, partitioned
from keyloom.plans.slices import SLICE_ROWS
from keyloom.queries import kinship as kinship_queries
from keyloom.queries.kinship_sql import KINSHIP_COMPONENTS
from keyloom.session import TASK_ROWS_CONF, settings
from tests.support import assert_same_rows, run_duckdb_query, max_rows_per_task, rows_of


def create_families_df(spark, families):
    rows = [(f"f{i:04d}", sorted(members)) for i, members in enumerate(families)]
    return spark.createDataFrame(rows, "family_id STRING, members ARRAY<STRING>")


def generate_random_families(seed):
    rng = random.Random(seed)
    people = [f"p{i}" for i in range(70)]
    hubs = [[], [], ["hub"], ["other hub"]]
    return [
        {*rng.sample(people, rng.choice([1, 1, 2, 2, 3, 5])), *rng.choice(hubs)}
        for _ in range(50)
    ]


def test_connected_components_contracts_long_paths_with_joins(spark):
    nodes = random.Random(1).sample(range(10**6), 3000)
    paths = [nodes[:2000], nodes[2000:2998], nodes[2998:]]
    edges_df = spark.createDataFrame(
        [edge for path in paths for edge in zip(path, path[1:])], "src INT, dst INT"
    )
    with settings(spark, {SLICE_ROWS: 200}):
        labels_df = connected_components(edges_df)
    assert_same_rows(
        labels_df.collect(), [(node, min(path)) for path in paths for node in path]
    )


def test_anchor_distances_have_no_hop_limit(spark):
    people = [f"p{i:04d}" for i in range(1500)]
    distances_df = kinship.compute_anchor_distances(
        create_families_df(spark, zip(people, people[1:]))
    )
    tail_rows = [
        (person, people[1], hops, people[hops])
        for hops, person in enumerate(people[2:], start=1)
    ]
    assert_same_rows(
        distances_df.collect(),
        [
            (people[0], people[1], 1, people[1]),
            (people[1], people[1], 0, None),
            *tail_rows,
        ],
    )


def test_anchor_distances_are_unchanged_when_component_spans_blocks(spark):
    tail = ["hub", *(f"t{i}" for i in range(11))]
    families_df = create_families_df(
        spark,
        [
            *generate_random_families(seed=4),
            *zip(tail, tail[1:]),
            ["apart", "from all"],
        ],
    )
    single_block_rows = kinship.compute_anchor_distances(families_df).collect()
    with settings(spark, {SLICE_ROWS: 5}):
        multi_block_rows = kinship.compute_anchor_distances(families_df).collect()
    assert max(row.hops for row in multi_block_rows) > 10
    assert_same_rows(multi_block_rows, single_block_rows)


def test_relatives_by_distance_match_breadth_first_search(spark, any_slices):
    families = generate_random_families(seed=2)
    expected = []
    for person in set().union(*families):
        reachable = [{person}]
        for _ in range(4):
            reachable.append(
                set().union(*(family for family in families if family & reachable[-1]))
            )
        expected.append(
            (
                person,
                *(
                    len(current - previous)
                    for previous, current in zip(reachable, reachable[1:])
                ),
            )
        )
    assert_same_rows(
        neighbourhoods.count_relatives_by_distance(
            create_families_df(spark, families), 4
        ).collect(),
        expected,
    )


def test_well_connected_graph_checkpoints_far_fewer_rows_than_related_pairs(
    spark, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        neighbourhoods,
        "checkpointed",
        lambda df: checkpoints.append(checkpointed(df)) or checkpoints[-1],
    )
    rng = random.Random(5)
    families = [[f"p{i}" for i in rng.sample(range(1000), 5)] for _ in range(1000)]
    counts_df = neighbourhoods.count_relatives_by_distance(
        create_families_df(spark, families)
    )
    (n_pairs,) = counts_df.selectExpr("sum(n_step1 + n_step2 + n_step3)").first()
    assert sum(df.count() for df in checkpoints) < n_pairs / 20


def test_counting_relatives_bounds_rows_per_task(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        neighbourhoods,
        "checkpointed",
        lambda df: checkpoints.append(checkpointed(df)) or checkpoints[-1],
    )
    n_people = 2000
    ring = [[f"p{i}", f"p{(i + 1) % n_people}"] for i in range(n_people)]
    with settings(spark, {TASK_ROWS_CONF: 200}):
        counts_df = neighbourhoods.count_relatives_by_distance(
            create_families_df(spark, ring)
        )
        assert rows_of(counts_df.groupBy("n_step1", "n_step2", "n_step3").count()) == [
            (2, 2, 2, n_people)
        ]
    assert (
        max(max_rows_per_task(df) for df in checkpoints if "bits" in df.columns) < 1000
    )


def test_large_family_fan_out_is_distributed_across_tasks(spark, monkeypatch):
    shuffle_inputs = []
    monkeypatch.setattr(
        neighbourhoods,
        "partitioned",
        lambda df, *args: shuffle_inputs.append(df) or partitioned(df, *args),
    )
    large_family = [f"p{i}" for i in range(200)]
    pairs = [[person, f"{person}-{i}"] for person in large_family for i in range(10)]
    with settings(
        spark, {TASK_ROWS_CONF: 2000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        grouped = neighbourhoods.count_relatives_by_distance(
            create_families_df(spark, [large_family, *pairs]), 2
        ).groupBy("n_step1", "n_step2")
        assert sorted(rows_of(grouped.count())) == [(1, 208, 2000), (209, 1990, 200)]
        assert max_rows_per_task(shuffle_inputs[-1]) < 4000


def test_relatives_reached_through_hubs_are_distributed_across_tasks(
    spark, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        neighbourhoods,
        "checkpointed",
        lambda df: checkpoints.append(checkpointed(df)) or checkpoints[-1],
    )
    grid = [[f"p{row}-{column}" for column in range(12)] for row in range(12)]
    with settings(spark, {TASK_ROWS_CONF: 200, SLICE_ROWS: 100}):
        counts_df = neighbourhoods.count_relatives_by_distance(
            create_families_df(spark, [*grid, *zip(*grid)]), 1
        )
        assert rows_of(counts_df.groupBy("n_step1").count()) == [(22, 144)]
    (hub_relatives_df,) = (
        df for df in checkpoints if {"route", "bits"} <= set(df.columns)
    )
    assert max_rows_per_task(hub_relatives_df) < hub_relatives_df.count() / 4


def test_high_degree_member_avoids_pairwise_expansion(spark):
    n_families = 30_000
    families_df = spark.range(n_families).selectExpr(
        "STRING(id) AS family_id", "array('hub', concat('p', id)) AS members"
    )
    counts_df = (
        neighbourhoods.count_relatives_by_distance(families_df)
        .groupBy("n_step1", "n_step2", "n_step3")
        .count()
    )
    assert sorted(rows_of(counts_df)) == [
        (1, n_families - 1, 0, n_families),
        (n_families, 0, 0, 1),
    ]
    assert overlaps.find_similar_rosters(families_df).isEmpty()


def test_large_family_avoids_pairwise_expansion(spark):
    n_members = 20_000
    families = [
        [f"p{i}" for i in range(n_members)],
        *([f"p{i}", f"q{i}"] for i in range(n_members)),
    ]
    grouped = neighbourhoods.count_relatives_by_distance(
        create_families_df(spark, families)
    ).groupBy("n_step1", "n_step2", "n_step3")
    assert sorted(rows_of(grouped.count())) == [
        (1, n_members - 1, n_members - 1, n_members),
        (n_members, n_members - 1, 0, n_members),
    ]


@pytest.mark.parametrize("threshold", [0.25, 0.5, 2 / 3])
def test_similar_rosters_match_brute_force_jaccard(spark, threshold):
    families = generate_random_families(seed=3)
    pairs = [
        (f"f{i:04d}", f"f{j:04d}", len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(families), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert expected
    assert_same_rows(
        overlaps.find_similar_rosters(
            create_families_df(spark, families), threshold
        ).collect(),
        expected,
    )


def test_bridge_family_does_not_merge_dense_communities(spark):
    groups = [[f"{prefix}{i}" for i in range(6)] for prefix in "abc"]
    families = [
        family for group in groups for family in itertools.combinations(group, 4)
    ]
    communities_df = kinship.detect_communities(
        create_families_df(spark, [*families, ["a5", "b5"], ["b4", "c4"], ["alone"]])
    )
    expected = [
        (person, group[0], len(group))
        for group in [*groups, ["alone"]]
        for person in group
    ]
    assert_same_rows(
        communities_df.select("member_id", "circle_id", "circle_size").collect(),
        expected,
    )


def test_hub_does_not_merge_unrelated_families_into_one_community(spark, any_slices):
    families = [["hub", f"a{i}", f"b{i}"] for i in range(40)]
    communities_df = kinship.detect_communities(
        create_families_df(spark, [*families, ["a0", "b0", "c0"]])
    ).select("circle_id", "circle_size")
    assert_same_rows(
        communities_df.distinct().collect(),
        [("a0", 4), *((f"a{i}", 2) for i in range(1, 40))],
    )


def test_communities_converge_subdivide_components_and_cover_most_memberships(
    spark, data_root, monkeypatch
):
    merge_candidates = []
    original_binding_pulls = kinship._binding_pulls
    monkeypatch.setattr(
        kinship,
        "_binding_pulls",
        lambda *args: merge_candidates.append(original_binding_pulls(*args))
        or merge_candidates[-1],
    )
    data_dir = data_root / "sf0.01"
    _, rows = run_duckdb_query(KINSHIP_COMPONENTS, data_dir)
    components = {member: (component, size) for member, component, size, _ in rows}
    communities = kinship_queries.kinship_communities(spark, str(data_dir)).collect()
    assert [df.isEmpty() for df in merge_candidates[-2:]] == [False, True]
    assert sorted(row.member_id for row in communities) == sorted(components)
    assert all(
        components[row.member_id] == components[row.circle_id] for row in communities
    )
    assert (
        max(row.circle_size for row in communities)
        < max(size for _, size in components.values()) / 2
    )
    assert sum(row.n_inside for row in communities) > 0.85 * sum(
        row.n_families for row in communities
    )
