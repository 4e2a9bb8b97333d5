"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from keyloom.analytics import estimates
from keyloom.jobs import key_sketches
from keyloom.queries import operations, operations_sql
from keyloom.sources.topics import FolderTopic
from keyloom.streaming.settings import JobSettings
from tests.support import run_duckdb_query, rows_of


@pytest.fixture(params=["typical", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.01" if request.param == "typical" else awkward_dir)


def assert_counts_are_close(result_df, sql, data_dir, n_key_columns):
    columns, exact_rows = run_duckdb_query(sql, data_dir)
    estimated = {row[:n_key_columns]: row[n_key_columns:] for row in rows_of(result_df)}
    assert result_df.columns == columns
    assert estimated == {
        row[:n_key_columns]: pytest.approx(row[n_key_columns:], rel=0.05, abs=2)
        for row in exact_rows
    }


def test_distinct_keys(spark, folder):
    result_df = operations.approx_distinct_keys(spark, folder)
    assert_counts_are_close(result_df, operations_sql.TRUE_DISTINCT_KEYS, folder, 2)


def test_active_members(spark, folder):
    result_df = operations.approx_active_members(spark, folder)
    assert_counts_are_close(result_df, operations_sql.TRUE_ACTIVE_MEMBERS, folder, 1)


def test_join_key_overlap(spark, folder):
    result_df = operations.approx_join_key_overlap(spark, folder)
    assert_counts_are_close(result_df, operations_sql.TRUE_JOIN_KEY_OVERLAP, folder, 1)


def test_hot_keys(spark, folder):
    hot_keys = {
        row[:2]: row[2:] for row in rows_of(operations.approx_hot_keys(spark, folder))
    }
    assert hot_keys
    for source, key, n_rows, total in run_duckdb_query(
        operations_sql.TRUE_KEY_COUNTS, folder
    )[1]:
        if (source, key) in hot_keys:
            assert n_rows >= 0.005 * total
            assert hot_keys.pop((source, key)) == (
                pytest.approx(n_rows, abs=0.0025 * total),
                total,
            )
        else:
            assert n_rows < 0.01 * total
    assert not hot_keys


def test_lateness_quantiles(spark, folder):
    lateness = dict(run_duckdb_query(operations_sql.TRUE_LATENESS, folder)[1])
    rows = rows_of(operations.approx_lateness_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (source, percentile)
        for source in sorted(lateness)
        for percentile in (50, 90, 99)
    ]
    for source, percentile, n_late, value in rows:
        values = lateness[source]
        target_rank = percentile / 100 * n_late
        tolerance = 0.005 * n_late + 1
        assert n_late == len(values)
        assert value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, value) + tolerance
        )


def generate_keyed_records(spark, start, end, key_expr="id"):
    return spark.range(start, end, 1, 4).selectExpr(
        "id AS seq",
        f"BINARY(STRING({key_expr})) AS record_key",
        "timestamp_seconds(0) AS record_ts",
    )


def test_overlap_estimate_is_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    (estimate,) = rows_of(
        estimates.estimate_key_overlap(
            generate_keyed_records(spark, 0, 400_000),
            generate_keyed_records(spark, 300_000, 600_000),
        )
    )
    assert estimate == pytest.approx((400_000, 300_000, 100_000), rel=0.05)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.append(
        generate_keyed_records(
            spark,
            0,
            500_000,
            "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 220 = 1 THEN -2 ELSE id END",
        )
    )
    job = key_sketches.start_hot_keys_job(
        spark, {"topic": topic}, tmp_path / "table", JobSettings(tmp_path / "job")
    )
    job.awaitTermination()
    hot_keys_df = key_sketches.estimate_hot_keys(
        spark, tmp_path / "table", share=0.0075
    )
    assert rows_of(hot_keys_df) == [
        ("topic", "-1", pytest.approx(5000, abs=1250), 500_000)
    ]
