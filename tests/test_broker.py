"""Tests for broker topics that need no running broker: connector options, row formats and arrival order."""

import json
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import spark_partition_id

from keyloom.jobs import delivery, sums
from keyloom.queries import operations, get_reference_sql
from keyloom.queries.joins import latest_product_job, mirrored_join_job
from keyloom.queries.membership import membership_job
from keyloom.queries.topics import computed_column_job
from keyloom.sources.broker import BrokerTopic, from_broker_rows, to_broker_rows
from keyloom.sources.offsets import EARLIEST, LATEST, OFFSETS_SCHEMA, StartPosition
from keyloom.sources.topics import FolderTopic
from keyloom.streaming import runner
from keyloom.streaming.settings import JobSettings
from tests.support import (
    assert_same_rows,
    append_to_topic,
    run_duckdb_query,
    read_topic_messages,
    record,
    rows_of,
)


@dataclass(frozen=True)
class FakeConnectorSource(BrokerTopic):
    """Streams the directory ``name`` using the Kafka connector's schema, which has no arrival sequence column."""

    def stream(self, spark, start=EARLIEST):
        columns = [
            "record_key key",
            "record_value value",
            "topic",
            "INT(partition_id) partition",
        ]
        df = (
            FolderTopic(self.name)
            .stream(spark)
            .selectExpr(*columns, "record_offset offset", "record_ts timestamp")
        )
        return from_broker_rows(df)


def test_read_and_write_options():
    topic = BrokerTopic(
        "broker:9092", "notes", "mirror", options={"maxOffsetsPerTrigger": "500"}
    )
    assert topic.read_options(LATEST) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "notes",
        "startingOffsets": "latest",
        "kafka.group.id": "mirror",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.read_options(EARLIEST)["startingOffsets"] == "earliest"
    assert {
        "topic": "notes",
        "kafka.acks": "all",
    }.items() <= topic.write_options().items()
    with pytest.raises(ValueError, match="offsets instead"):
        topic.read_options(StartPosition.at_seq(5))


def test_partitions_without_saved_offset_start_at_earliest(spark):
    start = StartPosition.at_offsets(
        spark.createDataFrame([("notes", 1, 2**33), ("other", 0, 5)], OFFSETS_SCHEMA)
    )
    options = BrokerTopic("broker:9092", "notes", partitions=3).read_options(start)
    assert json.loads(options["startingOffsets"]) == {
        "notes": {"0": -2, "1": 2**33, "2": -2}
    }


def test_broker_rows_are_partitioned_by_key_and_sorted_by_seq(spark):
    records_df = spark.range(0, 300, 1, 4).selectExpr(
        "-id AS seq",
        "BINARY(STRING(id % 3)) AS record_key",
        "BINARY(STRING(-id)) AS record_value",
        "current_timestamp() AS record_ts",
    )
    rows = to_broker_rows(records_df).withColumn("task", spark_partition_id()).collect()
    for key in (b"0", b"1", b"2"):
        key_rows = [row for row in rows if row.key == key]
        assert len({row.task for row in key_rows}) == 1
        assert [int(row.value) for row in key_rows] == sorted(
            -n for n in range(300) if n % 3 == int(key)
        )


def test_stateless_job_assigns_seq_to_live_records_without_ranking(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(runner, "with_replay_rank")
    offsets = [(0, 7), (0, 9), (1, 2**40), (1, 2**40 + 1), (2, 7)]
    records = [
        record(offset, "k", {"a": n, "b": 0}, -n, partition)
        for n, (partition, offset) in enumerate(offsets)
    ]
    source = FakeConnectorSource("", append_to_topic(tmp_path / "live", records).path)
    output = FolderTopic(str(tmp_path / "output"))
    sums.start_computed_column_job(
        spark, source, output, JobSettings(tmp_path / "checkpoint")
    ).awaitTermination()
    assert [
        json.loads(value)["c"] for _, value in read_topic_messages(spark, output, "seq")
    ] == list(range(5))
    assert output.read(spark).select("seq").distinct().count() == 5


def test_copy_job_converts_live_topic_to_archivable_capture(spark, tmp_path):
    source = FakeConnectorSource(
        "",
        append_to_topic(
            tmp_path / "live", [record(7, "k", "x", 5), record(8, "k", "y", 1)]
        ).path,
    )
    with pytest.raises(ValueError, match="copy job"):
        delivery.start_archive_job(
            spark, source, tmp_path / "archive", JobSettings(tmp_path / "unused")
        )
    capture = FolderTopic(str(tmp_path / "capture"))
    delivery.start_copy_job(
        spark, {"notes": source}, capture, JobSettings(tmp_path / "copy")
    ).awaitTermination()
    assert rows_of(
        capture.read(spark)
        .filter("seq IS NOT NULL")
        .orderBy("seq")
        .select("record_offset")
    ) == [(7,), (8,)]


def test_deployment_output_matches_individual_jobs_from_starting_offsets(
    spark, awkward_dir, tmp_path
):
    jobs = {
        "membership": (membership_job, ["family_log"]),
        "mirror": (mirrored_join_job, ["left_text_log", "right_text_log"]),
        "products": (latest_product_job, ["factor_a_log", "factor_b_log"]),
        "sums": (computed_column_job, ["operand_log"]),
    }
    expected = []
    for group, (query, tables) in jobs.items():
        unread_ctes = ", ".join(
            f"""{table} AS (
                SELECT log.* FROM main.{table} log
                LEFT JOIN (FROM consumer_offsets WHERE consumer_group = '{group}') USING (topic, partition_id)
                WHERE record_offset >= coalesce(next_offset, 0) OR '{group}' IN ('products', 'sums'))"""
            for table in tables
        )
        sql = f"WITH {unread_ctes} SELECT '{group}', seq, out_key, out_value FROM ({get_reference_sql(query)})"
        expected += run_duckdb_query(sql, awkward_dir)[1]
    assert_same_rows(
        operations.live_broker_jobs(spark, str(awkward_dir)).drop("topic").collect(),
        expected,
    )
    assert not spark.streams.active
