"""Tests for job chaining, where one job's output records and offsets feed another. All records are synthetic."""

import json
from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.analytics import topic_health
from keyloom.jobs import sums
from keyloom.sources.offsets import StartPosition, filter_from_position
from keyloom.sources.topics import FolderTopic
from keyloom.streaming.positions import positions_table
from keyloom.streaming.settings import JobSettings
from tests.support import append_to_topic, remove_last_commit, record, rows_of


def run(spark, start_job, base_dir, batches, settings):
    inputs = [
        append_to_topic(base_dir / f"input-{index}", records)
        for index, records in enumerate(batches)
    ]
    output = FolderTopic(str(base_dir / "output"))
    start_job(spark, *inputs, output, settings).awaitTermination()
    return output


def test_offsets_commit_after_output_and_feed_lag_report_and_start_position(
    spark, tmp_path
):
    @dataclass(frozen=True)
    class UnreachableTopic(FolderTopic):
        def append(self, records, label=None):
            raise OSError("the output is unreachable")

    settings = JobSettings(tmp_path / "checkpoint", group="sums")
    malformed = record(5, "k", "{")
    run(
        spark,
        sums.start_computed_column_job,
        tmp_path,
        [[record(1, "k", {}), malformed, malformed]],
        settings,
    )
    topic = append_to_topic(tmp_path / "input-0", [malformed, record(9, "k", {})])
    with pytest.raises(StreamingQueryException, match="unreachable"):
        sums.start_computed_column_job(
            spark, topic, UnreachableTopic(""), settings
        ).awaitTermination()
    offsets_df = positions_table(settings).read(spark)
    lag_df = topic_health.consumer_lag(
        topic_health.pooled({"operands": topic.read(spark)}), offsets_df
    )
    assert rows_of(lag_df.select("consumer_group", "next_offset", "n_pending")) == [
        ("sums", 6, 1)
    ]
    assert rows_of(
        filter_from_position(
            topic.read(spark), StartPosition.of_group(offsets_df, "sums")
        ).select("seq")
    ) == [(9,)]

    for _ in range(2):
        run(spark, sums.start_computed_column_job, tmp_path, [[]], settings)
        remove_last_commit(settings.checkpoint)
    assert rows_of(positions_table(settings).read(spark).drop("committed_at")) == [
        ("sums", "topic", 0, 10, 5, 1)
    ]
