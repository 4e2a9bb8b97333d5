"""Tests that top-k search is exact and that pivot bounds prune candidates."""

import math
import random

import numpy as np
import pytest

from keyloom.llm import queries, queries_sql
from keyloom.llm.pivot_search import (
    scan_top_k_by_bound,
    quantise_embeddings,
    compute_score_upper_bounds,
    search_top_k,
)
from tests.support import assert_matches_sql, assert_same_rows, rows_of

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(vectors, k):
    def clamped_dot(a, b):
        return max(-(2**63), min(sum(x * y for x, y in zip(a, b)), 2**63 - 1))

    for query_id, query in vectors.items():
        ranked = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert assert_matches_sql(
        queries.nearest_vectors(spark, str(data_dir)),
        queries_sql.NEAREST_VECTORS,
        data_dir,
    )


@pytest.mark.parametrize("block_rows", [25, 4096])
def test_top_k_handles_ties_duplicates_mixed_norms_and_dimensions_and_overflow(
    spark, block_rows
):
    rng = random.Random(1)
    embeddings = [
        [rng.randrange(-3, 4) * rng.choice([1e-3, 0.5, 40.0]) for _ in range(4)]
        for _ in range(60)
    ]
    embeddings += [embeddings[0]] * 30 + [
        [],
        [0.0] * 4,
        [1.0] * 7,
        [1e9, 1.0],
        [-1e12, 3.0],
        [-1e12, 5.0],
    ]
    vectors = quantise_embeddings(
        spark.createDataFrame(list(enumerate(embeddings, start=-9)), SCHEMA)
    )
    expected = {
        vec_id: [math.floor(1024 * x) for x in row]
        for vec_id, row in enumerate(embeddings, start=-9)
    }
    assert_same_rows(
        search_top_k(vectors, vectors, 5, 6, block_rows).collect(),
        brute_force_top_k(expected, 5),
    )


def test_drops_invalid_vectors_and_deduplicates_rows(spark):
    rows = [(1, [1.0]), (2, [0.5]), (2, [0.5]), (2, [0.25]), (None, [9.0]), (3, None)]
    rows += [(4, [None]), (5, [math.nan]), (6, [1.0, -math.inf])]
    vectors = quantise_embeddings(
        spark.createDataFrame(rows, SCHEMA).selectExpr(
            "*", "0 AS vector", "0 AS score", "0 AS rank"
        )
    )
    assert sorted(rows_of(search_top_k(vectors, vectors))) == [
        (1, 1, 2, 2**19),
        (2, 1, 1, 2**19),
    ]
    assert search_top_k(vectors, vectors.limit(0)).isEmpty()
    assert search_top_k(vectors.limit(0), vectors.limit(0)).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_pivot_bounds_prune_most_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16)) * 1000
    matrix = np.floor(
        centroids[rng.integers(40, size=4000)] + rng.normal(size=(4000, 16)) * 30
    )
    pivot_distances = np.linalg.norm(matrix[:32, None] - matrix, axis=2)
    squared_norms = (matrix**2).sum(axis=1)
    upper_bounds = compute_score_upper_bounds(
        pivot_distances, squared_norms, pivot_distances[:, 100], squared_norms[100]
    )
    top_ids, _, n_scored = scan_top_k_by_bound(
        matrix[100], matrix, np.arange(4000), upper_bounds, 10
    )
    assert (
        top_ids.tolist()
        == np.argsort(-(matrix @ matrix[100]), kind="stable")[:10].tolist()
    )
    assert n_scored < len(matrix) / 2
