"""Tests for repartitioning a topic and rewinding consumer group offsets."""

import random
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from keyloom.analytics.topic_health import pooled
from keyloom.functions.hashing import murmur2
from keyloom.jobs import maintenance
from keyloom.queries import operations
from keyloom.sources.offsets import (
    CONSUMER_OFFSETS_SCHEMA,
    StartPosition,
    filter_from_position,
)
from keyloom.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    timestamp_from_millis,
    append_to_topic,
    create_records_df,
    record,
)


def hash_of(key):
    def multiply(value):
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(key)
    for start in range(0, len(key), 4):
        word = int.from_bytes(key[start : start + 4], "little")
        full_word_state = multiply(state) ^ multiply(
            multiply(word) ^ multiply(word) >> 24
        )
        state = full_word_state if start + 4 <= len(key) else multiply(state ^ word)
    state = multiply(state ^ state >> 13)
    return state ^ state >> 15


def test_murmur2_matches_kafka_default_partitioner_hash(spark):
    keys = [b"abc", *(random.Random(size).randbytes(size) for size in range(14))]
    hashes = [
        row[0]
        for row in spark.createDataFrame(zip(keys), "key BINARY")
        .select(murmur2(col("key")))
        .collect()
    ]
    assert hashes == list(map(hash_of, keys))
    assert hashes[0] == 479470107


def test_repartition_preserves_arrival_order_and_skips_no_unconsumed_records(
    spark, awkward_dir, tiny_slices
):
    rows_by_seq = {
        row["seq"]: row
        for row in pq.read_table(awkward_dir / "family_log.parquet").to_pylist()
    }
    offsets = pq.read_table(awkward_dir / "consumer_offsets.parquet").to_pylist()
    committed = {
        (row["consumer_group"], row["topic"], row["partition_id"]): row["next_offset"]
        for row in offsets
    }
    partitions = defaultdict(list)
    for seq, row in sorted(rows_by_seq.items()):
        key = row["record_key"]
        target = (row["partition_id"] if key is None else hash_of(key) % 2**31) % 16
        status = (
            "again"
            if any(prior_row[-1] == "unread" for prior_row in partitions[target])
            else "done"
        )
        if row["record_offset"] >= committed.get(
            ("membership", "families", row["partition_id"]), 0
        ):
            status = "unread"
        key_text = None if key is None else key.decode(errors="replace")
        partitions[target].append(
            (seq, "families", key_text, target, len(partitions[target]), status)
        )
    expected = [row for rows in partitions.values() for row in rows]
    assert {row[-1] for row in expected} == {"done", "again", "unread"}
    assert_same_rows(
        operations.topic_repartition_job(spark, str(awkward_dir)).collect(), expected
    )


def test_repartition_writes_offsets_for_every_group_and_partition_idempotently(
    spark, tmp_path
):
    archive = append_to_topic(
        tmp_path / "old",
        [record(seq, None, b"\xff", seq, partition=3) for seq in (5, 6, 6, 7)],
    )
    committed = [
        ("slow", "topic", 3, 6, timestamp_from_millis(0)),
        ("done", "topic", 3, 99, timestamp_from_millis(0)),
        ("other", "elsewhere", 0, 0, timestamp_from_millis(0)),
    ]
    offsets = spark.createDataFrame(committed, CONSUMER_OFFSETS_SCHEMA)
    output = FolderTopic(str(tmp_path / "new"))
    for _ in range(2):
        maintenance.run_repartition_job(
            spark, archive, offsets, output, tmp_path / "offsets", partitions=2
        )
    expected = [
        (seq, "topic", 1, seq - 5, timestamp_from_millis(seq), None, b"\xff")
        for seq in (5, 6, 7)
    ]
    assert_same_rows(output.read_output(spark).collect(), expected)
    new_offsets = maintenance.offsets_table(tmp_path / "offsets").read(spark)
    assert new_offsets.dtypes == offsets.dtypes
    expected = [("slow", 0, 0), ("slow", 1, 1), ("done", 0, 0), ("done", 1, 3)]
    assert_same_rows(new_offsets.drop("topic", "committed_at").collect(), expected)


def test_rewind_starts_at_first_record_at_or_after_timestamp_despite_late_records(
    spark, tmp_path
):
    events = [
        (1, 999, 0),
        (2, 1000, 0),
        (3, None, 0),
        (4, 5, 0),
        (5, 2000, 0),
        (6, 999, 1),
    ]
    records = create_records_df(
        spark,
        [record(seq, "k", "x", ts, partition) for seq, ts, partition in events] * 2,
    )
    rewind_ts = datetime.fromtimestamp(1, timezone.utc)
    report = maintenance.run_rewind_job(
        pooled({"log": records}), rewind_ts, "again", tmp_path
    )
    assert_same_rows(
        report.collect(), [("log", "topic", 0, 2, 4, 2), ("log", "topic", 1, 7, 0, 0)]
    )
    start = StartPosition.of_group(
        maintenance.offsets_table(tmp_path).read(spark), "again"
    )
    assert {row.seq for row in filter_from_position(records, start).collect()} == {
        2,
        3,
        4,
        5,
    }
