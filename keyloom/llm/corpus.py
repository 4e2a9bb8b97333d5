"""Document loading and normalization shared by all operators: one row and one text per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, max_by, struct

from keyloom.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the largest ``order_column`` value for each id.

    The id column is checked for duplicates first, to avoid shuffling full rows when ids are unique.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").count() == 0:
        return df
    deduplicated = df.groupBy(id_column).agg(
        max_by(struct("*"), struct(order_column)).alias("winner")
    )
    return deduplicated.select("winner.*")


def select_text_bytes(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return each document's id and its ``text`` as non-null UTF-8 bytes."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return deduplicate_by_id(
        documents.select(col(id_column).cast("long"), text.alias("text")),
        id_column,
        "text",
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
