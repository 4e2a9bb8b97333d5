"""Deduplicate captured records across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.tables import KeyedTable

DEDUP_KEYS = ["seq", "source"]


class DeliveryLog:
    """Tracks the ``seq`` values a job has delivered. Each write label ends with the current high-water mark.

    As long as records arrive in order, batches do not scan the table, however large it grows.
    A batch that overlaps earlier ones reads only the Parquet pages in its own ``seq`` range.
    """

    def __init__(self, path: str):
        self._table = KeyedTable(path, DEDUP_KEYS, ranged=True)

    def without_repeats(
        self, df: DataFrame, label: str, min_seq: int, max_seq: int
    ) -> DataFrame:
        """Drop rows with ``seq`` in ``[min_seq, max_seq]`` that were delivered by a batch before ``label``."""
        spark = df.sparkSession
        if not self.overlaps(spark, label, min_seq):
            return df
        log_df = self._table.lookup(
            spark, before=self._write_label(spark, label, max_seq)
        )
        return df.join(
            log_df.filter(f"seq BETWEEN {min_seq} AND {max_seq}"),
            DEDUP_KEYS,
            "left_anti",
        ).select(df.columns)

    def overlaps(self, spark: SparkSession, label: str, min_seq: int) -> bool:
        """Return whether a batch before ``label`` delivered a row with ``seq >= min_seq``."""
        high_water_mark = self.last_seq(spark, label)
        return high_water_mark is not None and high_water_mark >= min_seq

    def last_seq(self, spark: SparkSession, label: str) -> int | None:
        """Return the maximum ``seq`` delivered by any batch before ``label``."""
        label_parts = (
            write_label.rpartition(".") for write_label in self._table.labels(spark)
        )
        return max(
            (int(seq) for batch_label, _, seq in label_parts if batch_label != label),
            default=None,
        )

    def record(self, df: DataFrame, label: str, max_seq: int) -> None:
        """Mark the rows in ``df`` as delivered by batch ``label``. Their ``seq`` must not exceed ``max_seq``."""
        self._table.upsert(
            df.select(*DEDUP_KEYS), self._write_label(df.sparkSession, label, max_seq)
        )

    def _write_label(self, spark: SparkSession, label: str, max_seq: int) -> str:
        high_water_mark = self.last_seq(spark, label)
        return f"{label}.{max_seq if high_water_mark is None else max(max_seq, high_water_mark)}"
