"""Track a job's committed offsets under its consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from keyloom.operators.records import REJECT_REASON
from keyloom.plans.frames import union_all
from keyloom.sources.tables import KeyedTable
from keyloom.streaming.repeats import DEDUP_KEYS, DeliveryLog
from keyloom.streaming.settings import JobSettings


def positions_table(settings: JobSettings) -> KeyedTable:
    """Return a job's offsets table: the ``consumer_offsets`` columns followed by ``n_rows`` and ``n_rejected``."""
    return KeyedTable(
        settings.state_path("positions"), ["consumer_group", "topic", "partition_id"]
    )


class PositionTracker:
    """Commits a job's offsets after each batch. ``n_rows`` includes duplicates; ``n_rejected`` does not."""

    def __init__(self, settings: JobSettings):
        self._group = settings.group
        self._table = positions_table(settings)
        self._rejected = DeliveryLog(settings.state_path("rejected"))

    def save(
        self,
        decoded_df: DataFrame,
        label: str,
        rejected_seq_range: tuple[int, int] | None,
    ) -> None:
        """Commit the offsets and counts for batch ``label``. Call only after its output has been written.

        ``rejected_seq_range`` is the minimum and maximum ``seq`` of the rejected records, if any.
        """
        spark = decoded_df.sparkSession
        is_rejected = isnotnull(REJECT_REASON)
        # Aggregate each partition to one row for its valid records and one per distinct rejected record.
        reject_key_cols = [
            when(is_rejected, col(name)).alias(name) for name in DEDUP_KEYS
        ]
        stats_df = decoded_df.groupBy("topic", "partition_id", *reject_key_cols).agg(
            expr("max(record_offset) + 1 AS next_offset"),
            expr("count(*) AS n_rows"),
            F.max(is_rejected.cast("long")).alias("n_rejected"),
        )
        if rejected_seq_range is not None:
            min_seq, max_seq = rejected_seq_range
            rejected_df = (
                decoded_df.filter(is_rejected)
                .select("topic", "partition_id", *DEDUP_KEYS)
                .distinct()
            )
            self._rejected.record(rejected_df, label, max_seq)
            if self._rejected.overlaps(spark, label, min_seq):
                new_df = self._rejected.without_repeats(
                    rejected_df, label, min_seq, max_seq
                )
                stats_df = union_all(
                    [
                        stats_df.drop("n_rejected"),
                        new_df.withColumn("n_rejected", lit(1).cast("long")),
                    ]
                )
        combined_df = union_all([stats_df, self._table.lookup(spark, before=label)])
        totals_df = combined_df.groupBy(
            lit(self._group).alias("consumer_group"), "topic", "partition_id"
        ).agg(
            expr("max(next_offset) AS next_offset"),
            expr("current_timestamp() AS committed_at"),
            expr("sum(n_rows) AS n_rows"),
            expr("coalesce(sum(n_rejected), 0) AS n_rejected"),
        )
        self._table.replace(totals_df, label)
