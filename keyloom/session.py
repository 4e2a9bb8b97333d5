"""Spark session setup, configuration helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from keyloom.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
TASK_ROWS_CONF = "spark.keyloom.taskRows"
_DEFAULT_TASK_ROWS = 200_000


def get_session(app_name: str = "keyloom") -> SparkSession:
    """Return the active session, or create one using the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that folder would
    exist on one machine only, so there the setting is required.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    scratch_dir = files.join(
        get_shared_dir(spark), f"keyloom-{purpose}-{uuid.uuid4().hex}"
    )
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for a shuffle of known size."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def get_shuffle_task_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the session's shuffle parallelism, scaled up if ``n_rows`` requires more tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        n_rows // get_rows_per_task(spark),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
