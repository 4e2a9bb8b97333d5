"""Tests for the command-line interface."""

import pytest

from keyloom.cli import main
from keyloom.jobs.families import size_counts_table
from keyloom.queries import all_queries
from keyloom.sources.broker import BrokerTopic
from keyloom.sources.offsets import OFFSETS_SCHEMA
from keyloom.sources.topics import FolderTopic
from tests.support import (
    append_to_topic,
    read_topic_messages,
    record,
    rows_of,
    snapshot,
)


def run_job(name, tmp_path, *inputs):
    path_args = [
        "--output",
        str(tmp_path / "output"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    main(["job", name, "--input", *(topic.path for topic in inputs), *path_args])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(all_queries())


def test_default_query_writes_latest_event_products(spark, awkward_dir, tmp_path):
    main(["query", "--data", str(awkward_dir), "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "user_id",
        "click_k",
        "purchase_k",
        "product",
    ]


def test_job_writes_to_topic_and_validates_input_count(spark, tmp_path):
    topic_a = append_to_topic(tmp_path / "a", [record(1, "k", {"a": 6})])
    topic_b = append_to_topic(tmp_path / "b", [record(2, "k", {"b": 7})])
    run_job("latest-product", tmp_path, topic_a, topic_b)
    assert read_topic_messages(spark, FolderTopic(str(tmp_path / "output"))) == [
        ("k", '{"product":42}')
    ]
    with pytest.raises(SystemExit, match="takes 2 input"):
        run_job("latest-product", tmp_path, topic_a)


def test_job_writes_to_table(spark, tmp_path):
    run_job(
        "family-sizes",
        tmp_path,
        append_to_topic(tmp_path / "families", [snapshot(1, "f", "AB")]),
    )
    assert rows_of(size_counts_table(tmp_path / "output").read(spark)) == [(2, 1)]


def test_broker_job_with_saved_offsets_passes_all_partitions_and_options(
    spark, tmp_path, monkeypatch
):
    def fake_stream(topic, spark, start):
        raise ConnectionError(topic.read_options(start))

    monkeypatch.setattr(BrokerTopic, "stream", fake_stream)
    spark.createDataFrame([("in", 0, 7)], OFFSETS_SCHEMA).write.parquet(
        str(tmp_path / "offsets")
    )
    command = [
        "job",
        "computed-column",
        "--brokers",
        "broker:9092",
        "--input",
        "in",
        "--output",
        "out",
    ]
    command += [
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--start",
        str(tmp_path / "offsets"),
    ]
    with pytest.raises(SystemExit, match="needs --partitions for in"):
        main(command)
    with pytest.raises(ConnectionError) as exc_info:
        main([*command, "--partitions", "in=2", "--option", "maxOffsetsPerTrigger=9"])
    expected = {
        "startingOffsets": '{"in": {"0": 7, "1": -2}}',
        "maxOffsetsPerTrigger": "9",
    }
    assert expected.items() <= exc_info.value.args[0].items()
