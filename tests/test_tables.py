"""Tests for keyed tables and upsert topics."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, expr

from keyloom.operators.upserts import compact_topic, merge_into
from keyloom.session import settings
from keyloom.sources.tables import KeyedTable
from tests.support import create_records_df, record, rows_of


@pytest.fixture
def changes(spark):
    def create_changes_df(*rows):
        values = ", ".join(
            f"({key!r}, {number}, {is_deleted})" for key, number, is_deleted in rows
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values} AS changes(key, number, is_deleted)"
        )

    return create_changes_df


def count_scanned_rows(executed_df):
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_last_write_wins_and_delete_removes_key(spark, tmp_path, changes):
    table = KeyedTable(tmp_path, ["key"])
    table.upsert(changes(("a", 9, False), ("b", 1, False), ("c", 1, False)))
    table.upsert(changes(("a", 2, False), ("b", 0, True)))
    assert sorted(rows_of(table.read(spark))) == [("a", 2), ("c", 1)]
    assert rows_of(
        table.lookup(spark, spark.sql("SELECT explode(array('b', 'c', 'c')) AS key"))
    ) == [("c", 1)]


def test_missing_table_lookup_returns_none_and_read_raises(spark, tmp_path):
    table = KeyedTable(tmp_path / "missing", ["key"])
    assert table.lookup(spark) is None
    with pytest.raises(FileNotFoundError):
        table.read(spark)


def test_labeled_writes_are_idempotent_and_support_time_travel(
    spark, tmp_path, changes
):
    table = KeyedTable(tmp_path, ["key"])
    assert table.replace(changes(("a", 1, False)), "first")
    assert table.replace(changes(("b", 2, False)), "second")
    assert not table.replace(changes(("c", 3, False)), "second")
    assert rows_of(table.read(spark)) == [("b", 2)]
    assert rows_of(table.lookup(spark, before="second")) == [("a", 1)]
    assert table.lookup(spark, before="first") is None


def test_failed_write_leaves_table_unchanged(spark, tmp_path, changes):
    table = KeyedTable(tmp_path, ["key"])
    table.replace(changes(("a", 1, False)))
    failing_df = spark.range(9).selectExpr(
        "STRING(id) AS key", "IF(id < 8, 1, raise_error('interrupted')) AS number"
    )
    with pytest.raises(PySparkException, match="interrupted"):
        table.replace(failing_df)
    assert rows_of(table.read(spark)) == [("a", 1)]


def test_compaction_keeps_ranked_tombstones_and_removes_only_current_run_dirs(
    spark, tmp_path, changes
):
    KeyedTable(tmp_path, ["key"], ["number"]).upsert(
        changes(("gone", 50, True)), "earlier-run"
    )
    table = KeyedTable(tmp_path, ["key"], ["number"], compact_after=3)
    for batch_id in range(10):
        table.upsert(
            changes(("gone", batch_id, False), ("kept", batch_id % 7, False)),
            f"batch-{batch_id}",
        )
        previous_df = table.lookup(spark, before=f"batch-{batch_id}")
        assert rows_of(previous_df) == (
            [("kept", min(batch_id - 1, 6))] if batch_id else []
        )
    assert rows_of(table.read(spark)) == [("kept", 6)]
    dir_names = [path.name for path in tmp_path.iterdir()]
    assert len(dir_names) <= 6
    assert table.superseded(spark) == [str(tmp_path / "0000000000.changes.earlier-run")]


def test_point_lookups_and_upserts_avoid_full_table_scan_and_rewrite(
    spark, tmp_path, changes
):
    table = KeyedTable(tmp_path, ["key"], compact_after=4)
    table.upsert(
        spark.range(500_000).selectExpr("STRING(id) AS key", "INT(id) AS number"),
        "large",
    )
    for number in range(6):
        table.upsert(changes(("7", number, False), (str(100 + number), 0, True)))
    assert not list(tmp_path.glob("*.full.*"))
    assert len(list(tmp_path.iterdir())) <= 6

    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.exchange.reuse": False}
    ):
        result_df = table.lookup(
            spark, spark.sql("SELECT explode(array('7', '100', '499999')) AS key")
        )
        assert sorted(rows_of(result_df)) == [("499999", 499_999), ("7", 5)]
    assert count_scanned_rows(result_df) < 0.05 * 500_000


@pytest.mark.parametrize("keys", ["array('a', 'a')", "array('a', NULL)"])
def test_merge_rejects_duplicate_and_null_keys(spark, tmp_path, keys):
    table = KeyedTable(tmp_path, ["key"])
    with pytest.raises(ValueError, match="unique and not null"):
        merge_into(table, spark.range(1).select(explode(expr(keys)).alias("key"), "id"))
    assert not table.exists(spark)


def test_topic_compaction_drops_only_expired_tombstones(spark):
    records = [
        record(1, "old delete", "x", 0),
        record(2, "old delete", None, 9),
        record(3, "recent delete", None, 10),
        record(4, "undated delete", None),
        record(5, "live", "x", 0),
        record(6, "live", "", 20, partition=1),
    ]
    compacted_df = compact_topic(
        create_records_df(spark, records), timedelta(milliseconds=10)
    )
    assert sorted(rows_of(compacted_df)) == [
        tuple(records[i].values()) for i in (2, 3, 5)
    ]
    assert sorted(
        rows_of(compact_topic(compacted_df, timedelta(milliseconds=10)))
    ) == sorted(rows_of(compacted_df))
