"""Tests for staging tables and row numbering."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import spark_partition_id

from keyloom.llm.staging import with_row_number, materialize, workspace
from keyloom.session import settings, get_shared_dir
from tests.support import assert_same_rows


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace() as stage:
        temporary_df = stage(spark.range(5))
        materialized_df = materialize(temporary_df.filter("id > 2"))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (temporary_df, materialized_df)
        ]
    assert all(
        path.is_relative_to(urlparse(get_shared_dir(spark)).path) for path in paths
    )
    assert [path.exists() for path in paths] == [False, True]
    assert materialized_df.count() == 2


def test_row_numbering_splits_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 10 = 0, id % 7, 3) AS key", "-id AS place"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = (
            with_row_number(skewed_df, "key", ["place"], "number")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    sorted_values = {
        key: sorted(row.place for row in result if row.key == key) for key in range(7)
    }
    expected = [
        (key, value, row_number)
        for key in sorted_values
        for row_number, value in enumerate(sorted_values[key])
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert len(result) == 3000
    assert len({row.task for row in result if row.key == 3}) > 1
