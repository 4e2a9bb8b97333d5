"""Task count scales with input size while rows per task stay bounded. The test records are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from keyloom.operators import membership
from keyloom.plans.frames import checkpointed, scoped_task_sizing
from keyloom.plans.slices import SLICE, SLICE_ROWS, slice_hot_keys
from keyloom.queries import membership as queries
from keyloom.queries import membership_sql
from keyloom.session import TASK_ROWS_CONF, settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_topic,
    max_rows_per_task,
    snapshot,
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {TASK_ROWS_CONF: 200, SLICE_ROWS: 100}):
        yield


@pytest.fixture
def families(tmp_path):
    """Return a topic of 300 families that each replace one of their three members."""
    family_members = [
        (family_index, names) for names in ("abc", "abd") for family_index in range(300)
    ]
    records = [
        snapshot(seq, f"f{n}", [f"{name}{n}" for name in names], seq)
        for seq, (n, names) in enumerate(family_members)
    ]
    return append_to_topic(tmp_path / "family_log.parquet", records)


@pytest.fixture
def merged(monkeypatch):
    """Record the maximum number of deltas one task must sort in each call to winning_entries."""
    max_task_sizes = []
    original_merge = membership.winning_entries
    monkeypatch.setattr(
        membership,
        "winning_entries",
        lambda deltas_df: max_task_sizes.append(max_rows_per_task(deltas_df))
        or original_merge(deltas_df),
    )
    return max_task_sizes


def count_rows_per_file(table_dir):
    """Return the row count of each Parquet file in a table, showing how many rows each task wrote."""
    return [pq.read_metadata(path).num_rows for path in table_dir.rglob("*.parquet")]


def test_last_write_wins_has_bounded_task_size(spark, tmp_path, families):
    entries_df = queries.last_write_wins(spark, str(tmp_path))
    assert_matches_sql(entries_df, membership_sql.LAST_WRITE_WINS, tmp_path)
    assert max_rows_per_task(entries_df) < 300


def test_large_hot_key_has_bounded_slice_size(spark):
    slices = slice_hot_keys(spark.range(10_000), [], ["id"])
    assert (
        max(row["count"] for row in slices.rows.groupBy(SLICE).count().collect()) < 300
    )


def test_member_groups_history_has_bounded_task_size(spark, tmp_path, families):
    history_df = queries.member_groups_history(spark, str(tmp_path))
    assert_matches_sql(history_df, membership_sql.MEMBER_GROUPS_HISTORY, tmp_path)
    assert max_rows_per_task(history_df) < 400


def test_repair_job_builds_state_with_bounded_task_size(
    spark, tmp_path, families, merged
):
    append_to_topic(
        tmp_path / "family_log.parquet",
        [snapshot(600, "f0", ["a0"], 0), snapshot(601, "f0", ["a0"], 601)],
    )
    repaired_df = queries.membership_repair_job(spark, str(tmp_path))
    assert (
        len(
            assert_matches_sql(
                repaired_df, membership_sql.MEMBERSHIP_REPAIR_JOB, tmp_path
            )
        )
        == 2
    )
    assert max(merged) < 500


def test_membership_job_merges_family_deltas_before_shuffle(
    spark, tmp_path, families, monkeypatch
):
    shuffle_row_counts = []
    original_merge = membership.winning_entries

    def count_and_merge(deltas_df):
        shuffle_row_counts.append(
            deltas_df.select(*membership.ENTRY_KEY, spark_partition_id())
            .distinct()
            .count()
        )
        return original_merge(deltas_df)

    monkeypatch.setattr(membership, "winning_entries", count_and_merge)
    assert_matches_sql(
        queries.membership_job(spark, str(tmp_path)),
        membership_sql.MEMBERSHIP_JOB,
        tmp_path,
    )
    assert shuffle_row_counts == [1200]


def test_final_entries_match_merged_deltas_with_nulls_and_duplicates(spark):
    rows = [
        ("f", None, None, ["a", "b"]),
        ("g", None, 5, ["a", "c"]),
        ("g", 0, 4, ["d"]),
        ("h", 0, None, ["a", "e"]),
    ]
    rows += [("h", 1, None, ["e"]), ("i", 2, 1, []), (None, 3, 1, ["a"])]
    snapshots_df = spark.createDataFrame(
        rows * 2, "family_id STRING, seq LONG, record_ts LONG, members ARRAY<STRING>"
    )
    transitions_df = checkpointed(membership.compute_transitions(snapshots_df))
    expected = membership.winning_entries(
        membership.membership_deltas(transitions_df)
    ).collect()
    assert len(expected) == 8
    assert_same_rows(
        membership.compute_final_entries(transitions_df).collect(), expected
    )
    assert membership.compute_final_entries(transitions_df.limit(0)).collect() == []


def test_scoped_task_sizing_applies_to_aggregations_and_restores_settings(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), scoped_task_sizing(spark, 10_000):
        assert (
            max_rows_per_task(
                spark.range(10_000).groupBy(expr("md5(STRING(id))")).count()
            )
            < 400
        )
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
