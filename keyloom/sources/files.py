"""File system utilities for any Hadoop-compatible storage.

Like Spark's streaming checkpoints, they rely on atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def join(directory: str, *parts: str) -> str:
    """Join ``directory`` and ``parts`` into a path."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file at or under ``path``, listing files lazily."""
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        file_statuses = fs.listFiles(hadoop_path, True)
        while file_statuses.hasNext():
            yield file_statuses.next().getLen()


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


class WrittenFolder:
    """A handle to a directory created by :func:`write_once` in this run. Only these can be deleted."""

    def __init__(self, system: JavaObject, hadoop_path: JavaObject, schema: StructType):
        self.schema = schema
        self._system = system
        self._location = hadoop_path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)


def write_once(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> WrittenFolder | None:
    """Atomically write ``df`` as a Parquet directory.

    If ``path`` exists, a previous attempt has committed, so skip the write and return ``None``.
    """
    fs, hadoop_path = _open(df.sparkSession, path)
    if fs.exists(hadoop_path):
        return None
    staging_path = _new_staging_path(path)
    df.write.options(**(options or {})).parquet(
        staging_path, partitionBy=list(partition_by) or None
    )
    _rename(df.sparkSession, staging_path, path)
    return WrittenFolder(fs, hadoop_path, df.schema)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = _new_staging_path(path)
    fs, hadoop_path = _open(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _new_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path``. The underscore prefix hides it from Spark readers."""
    return join(
        path.rstrip("/").rpartition("/")[0] or ".", f"_draft-{uuid.uuid4().hex}"
    )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _open(spark, source)
    if not fs.rename(hadoop_path, _open(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
