"""Tests for session settings and the shared directory."""

from types import SimpleNamespace

import pytest

from keyloom.session import scratch_folder, settings, get_shared_dir
from keyloom.sources import files


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = scratch_folder(spark, "test")
    second_dir = scratch_folder(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))
    with pytest.raises(FileExistsError):
        files.create_temp_dir(spark, first_dir)


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_on_exit(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.keyloom.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.keyloom.example", None) is None
