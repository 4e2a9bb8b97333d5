"""Tests for the streaming jobs that consume topics. The malformed records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.analytics import topic_health
from keyloom.jobs import delivery, families, sums
from keyloom.jobs.replay import replay_in_steps
from keyloom.jobs.sql import TopicCatalog
from keyloom.operators.products import decode_operands
from keyloom.sources.offsets import EARLIEST, LATEST, OFFSETS_SCHEMA, StartPosition
from keyloom.sources.topics import FolderTopic
from keyloom.streaming.settings import JobSettings
from tests.support import (
    timestamp_from_millis,
    append_to_topic,
    create_records_df,
    read_topic_messages,
    record,
    rows_of,
    snapshot,
)

HOUR_MS = 3_600_000


@pytest.fixture
def output(tmp_path):
    return FolderTopic(str(tmp_path / "output"))


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def settings(tmp_path):
    return JobSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends one batch of records to each input topic and returns the topics."""
    return lambda *batches: [
        append_to_topic(tmp_path / f"input-{index}", records)
        for index, records in enumerate(batches)
    ]


def test_computed_column_job_appends_sums_and_quarantines_invalid_records(
    spark, arrive, output, settings
):
    values = [
        {"a": 1, "b": 2},
        {"a": -5, "b": 5, "z": 9},
        {"a": 1},
        {"a": 2**63 - 1, "b": 1},
        b"{\xff",
        None,
    ]
    inputs = arrive(
        [record(seq, "k" if seq else None, value) for seq, value in enumerate(values)]
    )
    sums.start_computed_column_job(spark, *inputs, output, settings).awaitTermination()
    assert read_topic_messages(spark, output, "seq") == [
        (None, '{"a":1,"b":2,"c":3}'),
        ("k", '{"a":-5,"b":5,"c":0}'),
        ("k", '{"a":1,"b":null,"c":null}'),
        ("k", '{"a":9223372036854775807,"b":1,"c":null}'),
    ]
    quarantined_df = (
        settings.quarantine_topic.read_output(spark)
        .orderBy("seq")
        .select("record_value", "reject_reason")
    )
    assert rows_of(quarantined_df) == [(b"{\xff", "not_object"), (None, "null_value")]


def test_computed_column_job_preserves_binary_keys(spark, arrive, output, settings):
    inputs = arrive([record(1, b"\xff", {}), record(2, b"\xfe", {})])
    sums.start_computed_column_job(spark, *inputs, output, settings).awaitTermination()
    assert rows_of(output.read(spark).orderBy("seq").select("record_key")) == [
        (b"\xff",),
        (b"\xfe",),
    ]


@pytest.mark.parametrize(
    ("value", "message"),
    [({"a": "x"}, "offset 1: bad_a"), ({"a": 2**62, "b": 2**62}, f"{2**62} overflows")],
)
def test_strict_job_fails_without_writing_output(
    spark, arrive, output, settings, tmp_path, value, message
):
    inputs = arrive([record(0, "k", {"a": 1, "b": 1}), record(1, "k", value)])
    with pytest.raises(StreamingQueryException, match=message):
        sums.start_computed_column_job(
            spark, *inputs, output, replace(settings, strict=True)
        ).awaitTermination()
    assert not list(tmp_path.glob("output/[!_]*"))


def test_latest_start_position_is_pinned_on_first_run(spark, arrive, output, settings):
    for records, start in (
        ([record(1, "k", "history")], LATEST),
        ([record(2, "k", "new"), record(0, "k", "new partition", partition=1)], LATEST),
        ([record(1, "k", "history")], EARLIEST),
    ):
        (topic,) = arrive(records)
        delivery.start_copy_job(
            spark, {"notes": topic}, output, replace(settings, start=start)
        ).awaitTermination()
    assert read_topic_messages(spark, output, "seq") == [
        ("k", "new partition"),
        ("k", "new"),
    ]


def test_explicit_offsets_are_pinned_on_first_run(spark, arrive, output, settings):
    for seqs, next_offset in (([1, 2], 2), ([3], 99)):
        (topic,) = arrive([record(seq, "k", str(seq)) for seq in seqs])
        start = StartPosition.at_offsets(
            spark.createDataFrame([("topic", 0, next_offset)] * 2, OFFSETS_SCHEMA)
        )
        delivery.start_copy_job(
            spark, {"notes": topic}, output, replace(settings, start=start)
        ).awaitTermination()
    assert read_topic_messages(spark, output, "seq") == [("k", "2"), ("k", "3")]


def test_two_jobs_can_append_to_one_topic(spark, arrive, output, tmp_path):
    inputs = arrive([record(1, "k", {"a": 1, "b": 1})])
    for name in ("one", "other"):
        sums.start_computed_column_job(
            spark, *inputs, output, JobSettings(tmp_path / name)
        ).awaitTermination()
    assert len(read_topic_messages(spark, output)) == 2


def test_single_record_batches_preserve_totals_across_compactions(
    spark, arrive, table, settings
):
    for seq in range(15):
        (topic,) = arrive(
            [record(seq // 2, "k", {"a": seq // 2, "b": 1}, seq // 2 % 2 * HOUR_MS)]
        )
    query = sums.start_hourly_totals_job(
        spark, replace(topic, files_per_batch=1), table, settings
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 14
    totals_df = sums.hourly_totals_table(table).read(spark)
    assert sorted(rows_of(totals_df)) == [
        (timestamp_from_millis(0), 4, 0, 16, 7),
        (timestamp_from_millis(HOUR_MS), 4, 0, 20, 8),
    ]


def test_interrupted_replay_resumes_from_failed_step(
    spark, arrive, output, settings, tmp_path
):
    captures = arrive([record(seq, "k", {"a": seq, "b": 0}) for seq in (3, 0, 2, 1)])
    input_counts = []

    def start_job(topic):
        input_counts.append(topic.read(spark).count())
        if len(input_counts) == 2:
            raise OSError("interrupted")
        return sums.start_computed_column_job(spark, topic, output, settings)

    with pytest.raises(OSError, match="interrupted"):
        replay_in_steps(spark, captures, start_job, tmp_path / "steps", 2)
    replay_in_steps(spark, captures, start_job, tmp_path / "steps", 2)
    assert input_counts == [2, 4, 4]
    assert sorted(row.seq for row in output.read_output(spark).collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_dead_letters_are_deduplicated(spark, table):
    topics = {
        "operands": decode_operands(
            create_records_df(spark, [record(1, "k", "{")] * 2 + [record(2, "k", {})])
        )
    }
    for _ in range(2):
        topic_health.store_dead_letters(topics, table)
    dead_letters_df = topic_health.dead_letter_table(table).read(spark)
    assert rows_of(
        dead_letters_df.select("source_table", "record_offset", "record_value")
    ) == [("operands", 1, b"{")]


def test_upsert_sink_rejects_null_keys_and_retains_tombstones(
    spark, arrive, table, settings
):
    for records in (
        [record(5, "gone", None), record(6, None, {"n": 1}), record(7, "live", {})],
        [record(1, "gone", {"n": 1}), record(8, "live", {"n": "x"})],
    ):
        delivery.start_upsert_sink_job(
            spark, *arrive(records), table, settings, schema="n BIGINT"
        ).awaitTermination()
    assert rows_of(delivery.upsert_table(table).read(spark)) == [("live", None, 7)]
    reasons_df = (
        settings.quarantine_topic.read_output(spark)
        .orderBy("seq")
        .select("reject_reason")
    )
    assert rows_of(reasons_df) == [("null_key",), ("bad_n",)]


def test_late_snapshot_merges_two_sessions(spark, arrive, table, settings):
    def run_sessions_job(*snapshots):
        families.start_edit_sessions_job(
            spark, *arrive(snapshots), table, settings
        ).awaitTermination()
        return sorted(
            rows_of(families.sessions_table(table).read(spark).drop("family_id", "seq"))
        )

    assert (
        len(run_sessions_job(snapshot(1, "f", "A", 0), snapshot(2, "f", "C", HOUR_MS)))
        == 2
    )
    assert run_sessions_job(snapshot(3, "f", "B", HOUR_MS // 2)) == [
        (timestamp_from_millis(0), timestamp_from_millis(HOUR_MS), 3, ["C"])
    ]


def test_archive_is_partitioned_by_event_date(spark, arrive, table, settings, tmp_path):
    inputs = arrive(
        [
            record(1, "k", "x", 25 * HOUR_MS),
            record(2, "k", "late", 0),
            record(3, None, None),
        ]
    )
    delivery.start_archive_job(spark, *inputs, table, settings).awaitTermination()
    assert sorted(path.name for path in tmp_path.glob("table/event_date=*")) == [
        "event_date=1970-01-01",
        "event_date=1970-01-02",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]
    assert FolderTopic(table).read(spark).count() == 3


def test_streaming_sql_writes_aggregation_as_upserts(spark, arrive, output, settings):
    catalog = TopicCatalog(spark)
    catalog.register_sink("newest", output, "account STRING, a BIGINT", key="account")
    query = "SELECT max_by(a, struct(event_time, seq)) AS a, key_text AS account FROM factors GROUP BY key_text"
    for records in (
        [record(1, "k", {"a": 1}, 5)],
        [record(2, "k", {"a": 2}, 9), record(3, "k", {"a": 3}, 7)],
    ):
        catalog.register_table("factors", *arrive(records), "a BIGINT")
        catalog.stream_into("newest", query, settings).awaitTermination()
    assert read_topic_messages(spark, output, "record_ts") == [
        ("k", '{"a":1}'),
        ("k", '{"a":2}'),
    ]
    with pytest.raises(ValueError, match="lacks the sink's columns"):
        catalog.insert_into("newest", "SELECT a FROM factors")
