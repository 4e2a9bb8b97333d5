"""Staging tables in the shared folder, and row numbering that avoids sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
)

from keyloom.session import scratch_folder, settings
from keyloom.sources import files

Stage = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_ENTRIES = 2_000_000
_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are never read again once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 22,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 4096,
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder, retained until the application ends.

    Besides truncating the lineage, this enables skew-join handling when joining with an aggregate:
    Spark only splits hot keys when both sides are shuffled for the join itself.
    """
    return _write(df)[0]


@contextmanager
def workspace() -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    staged_folders = []

    def stage(df: DataFrame) -> DataFrame:
        staged_df, folder = _write(df)
        staged_folders.append(folder)
        return staged_df

    try:
        yield stage
    finally:
        for folder in staged_folders:
            folder.remove()


def broadcast_if_small(df: DataFrame, *array_cols: str) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small. Otherwise, leave it to a shuffle join.

    Size is counted as rows plus array elements. All columns must be numeric except ``array_cols``,
    whose elements must be small.
    """
    (n_entries,) = df.agg(F.sum(sum(map(size, array_cols), lit(1)))).first()
    return broadcast(df) if (n_entries or 0) <= _MAX_BROADCAST_ENTRIES else df


def with_row_number(
    df: DataFrame, key_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 0-based row number within each non-null ``key_col`` value, ordered by ``order_cols``.

    Rows are range-partitioned, so a key may span several partitions. Each partition numbers its own
    rows, and the window function only processes one count per key and partition.
    """
    sorted_df = df.repartitionByRange(key_col, *order_cols).sortWithinPartitions(
        key_col, *order_cols
    )
    indexed_df = materialize(
        sorted_df.select(
            col(key_col).alias("key"),
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("place"),
            struct("*").alias("row"),
        )
    )
    partition_stats = indexed_df.groupBy("key", "range").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    n_preceding = F.sum("size").over(Window.partitionBy("key").orderBy("range")) - col(
        "size"
    )
    offsets = materialize(
        partition_stats.select(
            "key", "range", (n_preceding - col("first")).alias("shift")
        )
    )
    return indexed_df.join(offsets, ["key", "range"]).select(
        "row.*", (col("place") + col("shift")).alias(output_col)
    )


def _write(df: DataFrame) -> tuple[DataFrame, files.WrittenFolder]:
    spark = df.sparkSession
    path = files.join(scratch_folder(spark, "corpus"), "rows")
    with settings(spark, _STAGING_CONF):
        folder = files.write_once(df, path)
    return spark.read.schema(df.schema).parquet(path), folder
