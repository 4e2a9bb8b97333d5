"""Helpers to union, repartition and checkpoint DataFrames and to run Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from keyloom.session import (
    settings,
    get_shared_dir,
    get_shuffle_task_count,
    get_rows_per_task,
)

# Approximate size of a compressed record in a file or shuffle.
_STORED_ROW_BYTES = 40


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and skipping ``None``."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def partitioned(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, using the estimated row count ``n_rows`` to keep task size bounded.

    AQE coalesces partitions by compressed size, down to one per core, without accounting for a later explode
    or sort. Spark therefore chooses the partition count only when one task per core is enough.
    """
    spark = df.sparkSession
    if _fits_default_parallelism(spark, n_rows):
        return df.repartition(*keys)
    return df.repartition(get_shuffle_task_count(spark, n_rows), *keys)


def scoped_task_sizing(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that keeps task size bounded for actions over roughly ``n_rows`` rows.

    Unlike :func:`partitioned`, this also covers scans and aggregation shuffles, which can only be sized through
    the session config. The overrides are visible to other threads using the session until the block exits.
    """
    if _fits_default_parallelism(spark, n_rows):
        return nullcontext()
    task_bytes = get_rows_per_task(spark) * _STORED_ROW_BYTES
    conf_overrides = {
        "spark.sql.shuffle.partitions": get_shuffle_task_count(spark, n_rows),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes // 8,
        "spark.sql.files.maxPartitionBytes": task_bytes,
    }
    return settings(spark, conf_overrides)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently so that straggler tasks in one do not block the others."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


def _fits_default_parallelism(spark: SparkSession, n_rows: int) -> bool:
    return n_rows <= get_rows_per_task(spark) * spark.sparkContext.defaultParallelism
