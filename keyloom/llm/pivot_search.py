"""Exact top-k inner-product search, pruned with a table of pivot distances.

By the triangle inequality, the distance between two vectors is at least the difference of their
distances to any pivot (Micó, Oncina and Vidal, 1994). The tightest such bound, combined with the two
norms, gives an upper bound on their inner product. Candidates are scored in descending order of upper
bound until every remaining bound is below the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from keyloom.llm import arrays
from keyloom.llm.corpus import deduplicate_by_id
from keyloom.llm.staging import materialize
from keyloom.session import get_shuffle_task_count

# Number of vectors sampled per pivot. Pivot selection only affects how many candidates are pruned.
_SAMPLES_PER_PIVOT = 16
# Upper bounds are inflated by this fraction of the squared norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id LONG, vec_id LONG, score LONG"


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    typed_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    finite_df = typed_df.filter(forall("embedding", lambda x: F.abs(x) < math.inf))
    vectors = finite_df.select(
        "vec_id", transform("embedding", lambda x: floor(x * scale)).alias("vector")
    )
    return deduplicate_by_id(vectors, "vec_id", "vector")


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    n_pivots: int = 48,
    block_rows: int = 4096,
) -> DataFrame:
    """Find each query's top ``k`` ``vectors`` by inner product, excluding the vector with the query's id.

    Both inputs must be in the format returned by :func:`quantise_embeddings`. Ties are broken by lowest
    ``vec_id``, a query with fewer than ``k`` candidates returns them all, and an empty input returns no
    rows. Shorter vectors are zero-padded. Scores are clamped to the int64 range.

    Both inputs are partitioned into blocks of about ``block_rows`` and searched one pair of blocks at a
    time, so neither has to fit in memory. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``.
    """
    if min(k, n_pivots, block_rows) < 1:
        raise ValueError("k, n_pivots and block_rows must be positive")
    shapes = [
        df.agg(count("*"), F.max(F.size("vector"))).first() for df in (queries, vectors)
    ]
    n_dims = max(size or 1 for _, size in shapes)
    block_counts = {
        name: max(1, math.ceil(n_rows / block_rows))
        for name, (n_rows, _) in zip(("asking", "asked"), shapes)
    }
    pivots = _select_pivots(vectors, n_pivots, n_dims)

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_col: str
    ) -> GroupedData:
        schema = "vec_id LONG, vector ARRAY<LONG>, distances ARRAY<DOUBLE>"
        distances_df = materialize(
            df.select("vec_id", "vector").mapInArrow(
                partial(_with_pivot_distances, pivots), schema
            )
        )
        blocked_df = distances_df.withColumn(
            block_col, pmod(F.hash("vec_id"), block_counts[block_col])
        )
        replicated_df = blocked_df.withColumn(
            other_col, explode(sequence(lit(0), lit(block_counts[other_col] - 1)))
        )
        return replicated_df.repartition(
            get_shuffle_task_count(df.sparkSession), *block_counts
        ).groupBy(*block_counts)

    cogrouped = group_by_block_pair(queries, "asking", "asked").cogroup(
        group_by_block_pair(vectors, "asked", "asking")
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: _search_block(left, right, k, n_dims), _RESULT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def scan_top_k_by_bound(
    query: np.ndarray,
    matrix: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` ``candidates`` (row indices into ``matrix``), their scores, and the number scored.

    Ties are broken by lowest row index. Rows are scored in growing batches to amortise NumPy overhead.
    """
    pending = candidates[np.argsort(-upper_bounds[candidates])]
    top_rows = pending[:0]
    scores = np.zeros(0, np.int64)
    n_scored = 0
    while len(pending):
        batch_rows, pending = np.split(pending, [max(k, n_scored)])
        n_scored += len(batch_rows)
        batch_scores = np.clip(matrix[batch_rows] @ query, _LONG.min, _LONG.max).astype(
            np.int64
        )
        if len(top_rows) == k:
            batch_rows = batch_rows[batch_scores >= scores[-1]]
            batch_scores = batch_scores[batch_scores >= scores[-1]]
        top_rows = np.concatenate([top_rows, batch_rows])
        scores = np.concatenate([scores, batch_scores])
        order = np.lexsort((-top_rows, scores))[::-1][:k]
        top_rows, scores = top_rows[order], scores[order]
        pending = pending[upper_bounds[pending] >= scores[-1]]
    return top_rows, scores, n_scored


def compute_score_upper_bounds(
    distance_table: np.ndarray, norms: np.ndarray, distances: np.ndarray, norm: float
) -> np.ndarray:
    """Compute upper bounds on a query's inner products from its pivot ``distances``.

    ``distance_table`` has one row per pivot. The vector ``norms`` and the query's ``norm`` are squared.
    """
    min_distances = np.abs(distance_table - distances[:, None]).max(axis=0)
    return np.maximum(
        ((norms + norm) * (1 + _ROUNDING_TOLERANCE) - min_distances**2) / 2, _LONG.min
    )


def _search_block(queries: pa.Table, block: pa.Table, k: int, n_dims: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(block):
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        n_pivots = len(block["distances"][0])
        distance_table = np.ascontiguousarray(
            _to_padded_matrix(block["distances"], n_pivots).T
        )
        query_matrix, matrix = (
            _to_padded_matrix(table["vector"], n_dims) for table in (queries, block)
        )
        query_norms, norms = (
            (vectors.astype(float) ** 2).sum(axis=1)
            for vectors in (query_matrix, matrix)
        )
        # Doubles are exact as long as no partial sum can reach 2^53. Otherwise, fall back to Python integers.
        dtype = float if query_norms.max() * norms.max() < 2.0**104 else object
        query_matrix, matrix = query_matrix.astype(dtype), matrix.astype(dtype)
        query_rows = zip(
            queries["vec_id"].to_numpy(),
            query_matrix,
            query_norms,
            _to_padded_matrix(queries["distances"], n_pivots),
        )
        for query_id, query, norm, distances in query_rows:
            upper_bounds = compute_score_upper_bounds(
                distance_table, norms, distances, norm
            )
            top_rows, scores, _ = scan_top_k_by_bound(
                query, matrix, np.flatnonzero(ids != query_id), upper_bounds, k
            )
            results.append(
                np.stack([np.full(len(top_rows), query_id), ids[top_rows], scores])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _select_pivots(vectors: DataFrame, n_pivots: int, n_dims: int) -> np.ndarray:
    """Select pivots from a bounded sample by farthest-first traversal, starting at the origin."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(n_pivots * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    points = np.vstack([np.zeros(n_dims), _to_padded_matrix(sample["vector"], n_dims)])
    pivots = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(n_pivots, len(points))):
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_pivot_distances(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        yield batch.append_column(
            "distances",
            arrays.lists(distances.ravel(), np.arange(len(batch) + 1) * len(pivots)),
        )


def _to_padded_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    values, bounds = arrays.flatten_values(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    matrix = np.zeros((len(column), width), values.dtype)
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    return matrix
