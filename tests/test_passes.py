"""Tests that jobs avoid redundant scans of a batch. All records are synthetic."""

import pytest

from keyloom.jobs import sums
from keyloom.operators import membership
from keyloom.plans import slices
from keyloom.queries import membership_sql
from keyloom.queries.membership import membership_job
from keyloom.sources.topics import FolderTopic
from keyloom.streaming import runner
from keyloom.streaming.positions import PositionTracker
from keyloom.streaming.settings import JobSettings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_topic,
    record,
    snapshot,
)


@pytest.fixture
def searches(monkeypatch):
    """Record the DataFrame and key columns passed to each `find_hot_keys` call."""
    calls, original_find = [], slices.find_hot_keys
    for module in (slices, runner):
        monkeypatch.setattr(
            module,
            "find_hot_keys",
            lambda *args: calls.append(args) or original_find(*args),
        )
    return calls


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that is incremented on every row read."""
    n_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.sparkSession.createDataFrame(
            df.rdd.map(lambda row: n_read.add(1) or row), df.schema
        ),
        n_read,
    )


def test_position_tracker_scans_batch_once_for_counts_and_once_for_rejects(
    spark, tmp_path, monkeypatch
):
    read_counts = []
    original_save = PositionTracker.save

    def save_spy(self, records, *args):
        records, n_read = with_read_counter(records)
        original_save(self, records, *args)
        read_counts.append(n_read.value)

    monkeypatch.setattr(PositionTracker, "save", save_spy)
    settings = JobSettings(tmp_path / "checkpoint", group="sums")
    output = FolderTopic(str(tmp_path / "output"))
    for records in ([record(0, "k", "{")], [record(1, "k", {})]):
        sums.start_computed_column_job(
            spark, append_to_topic(tmp_path / "input", records), output, settings
        ).awaitTermination()
    assert read_counts == [2, 1]


def test_membership_job_samples_and_groups_snapshots_once(
    spark, tmp_path, tiny_slices, searches, monkeypatch
):
    group_counts = []
    original_current_sets = membership.current_sets

    def current_sets_spy(df, order):
        group_counts.append(
            len(set(df.selectExpr("family_id", "spark_partition_id()").collect()))
        )
        return original_current_sets(df, order)

    monkeypatch.setattr(membership, "current_sets", current_sets_spy)
    records = [
        snapshot(seq, f"f{seq % 4}", ["hub", f"m{seq % 3}"], seq % 7 or None)
        for seq in range(16)
    ]
    records += [
        snapshot(16, None, "A"),
        snapshot(17, "f0", "", 9),
        record(18, "f1", None),
    ]
    for batch in (records[:10], records[5:]):
        append_to_topic(tmp_path / "family_log.parquet", batch)
    assert_matches_sql(
        membership_job(spark, str(tmp_path)), membership_sql.MEMBERSHIP_JOB, tmp_path
    )
    assert ([keys for _, keys in searches], group_counts) == ([["family_id"]], [4])


def test_trimmed_transitions_produce_same_deltas(spark):
    rows = [
        ("f", 1, None, ["a", "b", "c"]),
        ("f", 2, 5, ["b"]),
        ("f", 3, 1, []),
        (None, 4, 1, ["a"]),
    ]
    snapshots = spark.createDataFrame(
        rows * 2, "family_id STRING, seq LONG, record_ts LONG, members ARRAY<STRING>"
    )
    transitions = membership.compute_transitions(snapshots, hot_keys=slices.HotKeys())
    trimmed = membership.trim_for_deltas(transitions)
    assert_same_rows(
        membership.membership_deltas(trimmed).collect(),
        membership.membership_deltas(transitions).collect(),
    )
