"""Salted equi-joins that distribute hot keys across tasks.

Spark's built-in skew join optimization misses two cases: it skips joins where one side is an
aggregate, and it detects skew from input size, which does not reflect the join's output cardinality.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from keyloom.plans.frames import partitioned
from keyloom.plans.slices import HotKeys, find_hot_keys, get_max_slice_rows
from keyloom.session import get_shuffle_task_count


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot_keys: HotKeys | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    Hot-key rows are salted by a hash of their content, and their lookup rows are replicated for every salt.
    If ``n_rows`` is given, :func:`~keyloom.plans.frames.partitioned` sizes the join for that row count.
    """

    def partition_and_join(
        left_df: DataFrame, right_df: DataFrame, *on: str
    ) -> DataFrame:
        return (left_df if n_rows is None else partitioned(left_df, n_rows, *on)).join(
            right_df, list(on), how
        )

    if hot_keys is None:
        hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return partition_and_join(df, lookup_df, key)
    n_salts = (
        when(hot_keys.include([key]), get_shuffle_task_count(df.sparkSession))
        .otherwise(1)
        .cast("long")
    )
    salted_df = df.withColumn("_lane", pmod(xxhash64(*df.columns), n_salts))
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), n_salts - 1))
    )
    return partition_and_join(salted_df, replicated_df, key, "_lane").drop("_lane")


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add aliased per-key SQL aggregates to each row, like a window but without sending a hot key to one task."""
    return salted_lookup_join(
        df, df.groupBy(key).agg(*map(expr, aggregates)), key, hot_keys=hot_keys
    )


def salted_grid_join(
    left_df: DataFrame, right_df: DataFrame, key: str, count_col: str, n_rows: int = 0
) -> DataFrame:
    """Inner-join on a ``key`` that may be skewed on both sides, using a square grid of salts.

    Both sides must have the key's row count in ``count_col``. Each left row is replicated across one grid
    row and each right row across one grid column, so every pair matches exactly once. Rare keys get a 1x1
    grid and are not replicated. If ``n_rows`` is given, the task count is sized for that row count.
    """
    spark = left_df.sparkSession
    n_tasks = get_shuffle_task_count(spark, n_rows)
    grid_size = least(
        ceil(col(count_col) / math.isqrt(get_max_slice_rows(spark))),
        lit(2 * math.isqrt(n_tasks)),
    )

    def add_salts(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted_df = df.withColumn(hashed_col, pmod(xxhash64(*df.columns), grid_size))
        replicated_df = salted_df.withColumn(
            exploded_col, explode(sequence(lit(0), grid_size - 1))
        )
        return replicated_df.drop(count_col).repartition(
            n_tasks, key, "_row", "_column"
        )

    joined_df = add_salts(left_df, "_row", "_column").join(
        add_salts(right_df, "_column", "_row"), [key, "_row", "_column"]
    )
    return joined_df.drop("_row", "_column")
