"""Batch jobs that repartition archived topics and reset consumer group offsets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    struct,
)

from keyloom.functions.hashing import default_partition
from keyloom.operators.ordering import PARTITION
from keyloom.plans.frames import checkpointed, union_all
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.sources.tables import KeyedTable
from keyloom.sources.topics import RECORD_COLUMNS, FolderTopic

_POSITION_KEY = ["consumer_group", *PARTITION]
_SOURCE_PARTITION_COLUMNS = ["source_table", *PARTITION]


def offsets_table(path: str) -> KeyedTable:
    """Return the offsets table written by these jobs, which uses the ``consumer_offsets`` schema."""
    return KeyedTable(path, _POSITION_KEY)


def run_repartition_job(
    spark: SparkSession,
    archive: FolderTopic,
    offsets: DataFrame,
    output: FolderTopic,
    table: str,
    partitions: int,
) -> None:
    """Rewrite an archive into ``partitions`` partitions and store the translated consumer offsets in ``table``.

    Keys are assigned by the default producer partitioner, so producers can keep writing to the new topic.
    Null-key records are assigned by their old partition. Offsets start at 0 in arrival order, and duplicates
    count once. Each consumer group in ``offsets`` resumes at its first unread record, so it skips none but
    may reprocess some. The job is idempotent.
    """
    if partitions < 1:
        raise ValueError("A topic needs at least one partition")
    new_partition = coalesce(
        default_partition(col("record_key"), partitions),
        pmod("partition_id", partitions),
    )
    reassigned = archive.read(spark).withColumns(
        {"old": struct("partition_id", "record_offset"), "partition_id": new_partition}
    )
    numbered = with_running_aggregates(
        reassigned,
        PARTITION,
        ["seq"],
        {"record_offset": RunningAggregate("sum", "1L")},
        distinct=True,
    )
    records = checkpointed(
        numbered.withColumn("record_offset", col("record_offset") - 1)
    )
    output.append(records.select(*RECORD_COLUMNS), "repartitioned")

    consumer_groups = offsets.groupBy("consumer_group", "topic").agg(
        F.max("committed_at").alias("committed_at")
    )
    old_offsets = offsets.selectExpr(
        "consumer_group", "topic", "partition_id AS old_partition", "next_offset"
    )
    offset_mapping = records.selectExpr(
        *PARTITION, "record_offset", "old", "old.partition_id AS old_partition"
    )
    offset_mapping = offset_mapping.join(consumer_groups, "topic").join(
        old_offsets, ["consumer_group", "topic", "old_partition"], "left"
    )
    is_unread = "next_offset IS NULL OR old.record_offset >= next_offset"
    resume_offset = expr(
        f"coalesce(min(record_offset) FILTER (WHERE {is_unread}), max(record_offset) + 1) AS next_offset"
    )
    default_offsets = consumer_groups.join(
        records.select("topic").distinct(), "topic"
    ).selectExpr(
        "*",
        f"explode(sequence(0L, {partitions - 1}L)) AS partition_id",
        "0L AS next_offset",
    )
    grouped_offsets = union_all(
        [offset_mapping.groupBy(*_POSITION_KEY).agg(resume_offset), default_offsets]
    ).groupBy(*_POSITION_KEY)
    offsets_table(table).replace(
        grouped_offsets.agg(
            *(F.max(name).alias(name) for name in ("next_offset", "committed_at"))
        )
    )


def run_rewind_job(
    records: DataFrame, timestamp: datetime, consumer_group: str, table: str
) -> DataFrame:
    """Store the offsets from which ``consumer_group`` replays all records at or after ``timestamp``.

    ``records`` spans several topics, identified by ``source_table``. Timestamps are out of order, so a
    replay can include older records. Returns each partition's ``next_offset``, the number of records from
    that offset onward (``n_replayed``), and how many of those are older or have no timestamp (``n_older``).
    """
    flagged = records.select(
        *_SOURCE_PARTITION_COLUMNS,
        "seq",
        "record_offset",
        (col("record_ts") >= timestamp).alias("is_due"),
    )
    resume_offset = expr(
        "coalesce(min(record_offset) FILTER (WHERE is_due), max(record_offset) + 1) AS next_offset"
    )
    start_offsets = checkpointed(
        flagged.groupBy(*_SOURCE_PARTITION_COLUMNS).agg(resume_offset)
    )
    grouped_offsets = start_offsets.groupBy(
        lit(consumer_group).alias("consumer_group"), *PARTITION
    )
    min_offset = F.min("next_offset").alias("next_offset")
    offsets_table(table).replace(
        grouped_offsets.agg(min_offset, current_timestamp().alias("committed_at"))
    )

    replayed = (
        flagged.join(start_offsets, _SOURCE_PARTITION_COLUMNS)
        .filter("record_offset >= next_offset")
        .distinct()
    )
    by_partition = union_all([replayed, start_offsets]).groupBy(*start_offsets.columns)
    return by_partition.agg(
        expr("count(seq) AS n_replayed"),
        expr("count(seq) - count_if(is_due) AS n_older"),
    )
