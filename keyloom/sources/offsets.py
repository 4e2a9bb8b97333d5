"""Start positions and offset helpers for reading topics."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

OFFSETS_SCHEMA = "topic STRING, partition_id BIGINT, next_offset BIGINT"
CONSUMER_OFFSETS_SCHEMA = (
    f"consumer_group STRING, {OFFSETS_SCHEMA}, committed_at TIMESTAMP"
)


@dataclass(frozen=True)
class StartPosition:
    """A start position in a topic. Use :data:`EARLIEST`, :data:`LATEST` or one of the factory methods."""

    mode: Literal["earliest", "latest", "offsets", "seq"]
    offsets: DataFrame | None = None
    seq: int | None = None

    @classmethod
    def at_offsets(cls, offsets_df: DataFrame) -> StartPosition:
        """Start each partition at its minimum ``next_offset``. Unlisted partitions start at the earliest offset."""
        by_partition = offsets_df.groupBy(
            "topic", expr("CAST(partition_id AS BIGINT) AS partition_id")
        )
        return cls(
            "offsets",
            offsets=by_partition.agg(
                expr("CAST(min(next_offset) AS BIGINT) AS next_offset")
            ),
        )

    @classmethod
    def of_group(cls, consumer_offsets_df: DataFrame, group: str) -> StartPosition:
        """Start at a consumer group's committed offsets."""
        return cls.at_offsets(
            consumer_offsets_df.filter(col("consumer_group") == group)
        )

    @classmethod
    def at_seq(cls, seq: int) -> StartPosition:
        """Start a captured topic at the given arrival sequence number."""
        return cls("seq", seq=seq)


EARLIEST = StartPosition("earliest")
LATEST = StartPosition("latest")


def end_offsets(df: DataFrame) -> DataFrame:
    """Return the end offset (last record offset + 1) of each partition."""
    return df.groupBy("topic", "partition_id").agg(
        expr("max(record_offset) + 1 AS next_offset")
    )


def filter_from_position(df: DataFrame, start: StartPosition) -> DataFrame:
    """Filter a batch or streaming DataFrame to records at or after ``start``."""
    if start.mode == "latest":
        raise ValueError("The latest position must be resolved to offsets first")
    if start.mode == "seq":
        return df.filter(col("seq") >= start.seq)
    if start.mode == "offsets":
        joined_df = df.join(start.offsets, ["topic", "partition_id"], "left")
        return joined_df.filter(
            "next_offset IS NULL OR record_offset >= next_offset"
        ).select(*df.columns)
    return df
