"""A merge-on-read table with a primary key, stored as versioned Parquet directories.

Plain Parquet supports neither row updates nor atomic overwrites. Each write therefore adds a
version containing either a delta or a full snapshot, and readers merge the versions by key.
An interrupted write leaves the table unchanged. Concurrent writers are not supported.

Files are sorted by a hash of the first key column and use small pages, so point lookups skip
nearly all pages. Compaction is size-tiered: it merges only versions of similar size, which limits
write amplification.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from keyloom.functions.text import quoted
from keyloom.operators.latest import latest_per_key
from keyloom.plans.frames import union_all
from keyloom.sources import files

DELETED = "is_deleted"
"""Optional boolean column in upserts. If true, the row is a tombstone that deletes its key."""

# A "since<number>" version holds the compacted changes of all versions starting at that number.
_FOLDER_NAME = re.compile(r"(\d+)\.(full|changes|since\d+)\.(.+)")
_BUCKET = "_bucket"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}
# Rewrite cost is roughly constant for versions up to this size.
_SMALL_FOLDER_BYTES = 2**18
# Maximum number of lookup keys pushed down to Parquet as equality predicates.
_MAX_PUSHDOWN_KEYS = 512


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.label}"


class KeyedTable:
    """A persistent table with one row per key.

    Args:
        path: Root directory of the table.
        keys: Primary key columns. Each write must contain at most one row per key.
        rank: Ordering columns. The row with the highest values is kept for each key, regardless of
            write order. If omitted, or on a tie, the last write wins.
        compact_after: Number of active versions at which an upsert triggers compaction.
        ranged: Whether the first key column is an integer used for range scans. If so, it is not hashed.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        rank: Sequence[str] = (),
        compact_after: int = 12,
        ranged: bool = False,
    ):
        self.path = str(path)
        self.keys = list(keys)
        self.rank = list(rank)
        self._compact_after = compact_after
        first_key = quoted(self.keys[0]) if self.keys else "0"
        self._bucket_sql = (
            first_key if ranged else f"xxhash64(CAST({first_key} AS STRING))"
        )
        self._written: dict[_Version, files.WrittenFolder] = {}

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has any committed versions."""
        return bool(self._versions(spark))

    def labels(self, spark: SparkSession) -> list[str]:
        """List the labels of recent writes, oldest first. The last two writes are always included."""
        return [version.label for version in self._versions(spark)]

    def n_stored_rows(self, spark: SparkSession) -> int:
        """Count the physical rows across all active versions, without merging them."""
        return sum(
            self._read(spark, version).count()
            for version in _active_versions(self._versions(spark))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        df = self.lookup(spark)
        if df is None:
            raise FileNotFoundError(
                f"Nothing has been written to the table at {self.path}"
            )
        return df

    def lookup(
        self,
        spark: SparkSession,
        keys_df: DataFrame | None = None,
        before: str | None = None,
    ) -> DataFrame | None:
        """Return the table's rows, or ``None`` if it has not been written yet.

        Args:
            keys_df: Keys to look up, with some or all of the key columns. Only matching rows are returned.
            before: A write label. If that write has been committed, read the snapshot preceding it.
        """
        versions = _active_versions(_versions_before(self._versions(spark), before))
        return (
            _drop_tombstones(self._merge(spark, versions, keys_df))
            if versions
            else None
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> bool:
        """Apply the inserts, updates and deletes in ``df``. Skip and return ``False`` if ``label`` already exists."""
        return self._write(df, "changes", label)

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table with ``df``. Skip and return ``False`` if ``label`` already exists."""
        return self._write(df, "full", label)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the version directories no longer needed for reads or for replaying the last write.

        A writer deletes only its own versions, so those from earlier runs must be cleaned up separately.
        """
        versions = self._versions(spark)
        earlier = _versions_before(versions, versions[-1].label) if versions else []
        return [
            files.join(self.path, version.name)
            for version in sorted({*earlier} - {*_active_versions(earlier)})
        ]

    @property
    def _bucket(self) -> Column:
        return expr(self._bucket_sql).alias(_BUCKET)

    def _write(self, df: DataFrame, kind: str, label: str | None) -> bool:
        spark = df.sparkSession
        versions = self._versions(spark)
        if any(version.label == label for version in versions):
            return False
        active_versions = _active_versions(versions)
        version_number = versions[-1].number + 1 if versions else 0
        if kind == "changes" and len(active_versions) >= self._compact_after:
            self._compact(spark, active_versions, version_number)
            version_number += 1
        self._add(df, _Version(version_number, kind, label or uuid.uuid4().hex))
        # Retain the previously active versions for in-flight readers and for replaying this write.
        for version in [
            v for v in self._written if v in versions and v not in active_versions
        ]:
            self._written.pop(version).remove()
        return True

    def _compact(
        self, spark: SparkSession, active_versions: list[_Version], version_number: int
    ) -> None:
        """Compact the newest versions, starting at the first that is at most twice the total size of later ones."""
        paths = (files.join(self.path, version.name) for version in active_versions)
        sizes = [
            max(sum(files.file_sizes(spark, path)), _SMALL_FOLDER_BYTES)
            for path in paths
        ]
        start_idx = next(
            i
            for i in range(len(sizes))
            if i >= len(sizes) - 2 or sizes[i] <= 2 * sum(sizes[i + 1 :])
        )
        merged_df = self._merge(spark, active_versions[start_idx:]).repartitionByRange(
            self._bucket
        )
        # Retain tombstones while they may mask rows in older versions or outrank late-arriving rows.
        compacted_df = (
            merged_df if start_idx or self.rank else _drop_tombstones(merged_df)
        )
        kind = (
            f"since{active_versions[start_idx - 1].number + 1}" if start_idx else "full"
        )
        self._add(
            compacted_df, _Version(version_number, kind, active_versions[-1].label)
        )

    def _add(self, df: DataFrame, version: _Version) -> None:
        sorted_df = df.select("*", self._bucket).sortWithinPartitions(_BUCKET)
        written_dir = files.write_once(
            sorted_df, files.join(self.path, version.name), options=_SMALL_PAGE_OPTIONS
        )
        if written_dir is not None:
            self._written[version] = written_dir

    def _versions(self, spark: SparkSession) -> list[_Version]:
        matches = map(_FOLDER_NAME.fullmatch, files.list_names(spark, self.path))
        return sorted(
            _Version(int(match[1]), match[2], match[3]) for match in matches if match
        )

    def _read(self, spark: SparkSession, version: _Version) -> DataFrame:
        reader = (
            spark.read.schema(self._written[version].schema)
            if version in self._written
            else spark.read
        )
        df = reader.parquet(files.join(self.path, version.name)).withColumn(
            "_version", lit(version.number)
        )
        return df if _BUCKET in df.columns else df.select("*", self._bucket)

    def _merge(
        self,
        spark: SparkSession,
        versions: list[_Version],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        df = union_all(self._read(spark, version) for version in versions)
        if keys_df is not None:
            keys_df = keys_df.distinct()
            df = self._near(df, keys_df)
            df = df.join(
                keys_df,
                [df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns],
                "left_semi",
            )
        df = df.drop(_BUCKET)
        if len(versions) > 1:
            df = latest_per_key(df, self.keys, [*self.rank, "_version"])
        return df.drop("_version")

    def _near(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Push down a bucket filter to prune Parquet pages, unless there are too many lookup keys."""
        if self.keys[0] not in keys_df.columns:
            return df
        buckets = keys_df.select(self._bucket).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
        if len(buckets) > _MAX_PUSHDOWN_KEYS:
            return df
        # Parquet prunes pages by each equality predicate, but uses only the min/max range of a long IN list.
        return df.filter(
            " OR ".join(f"{_BUCKET} = {bucket}L" for (bucket,) in buckets) or "false"
        )


def _versions_before(versions: list[_Version], label: str | None) -> list[_Version]:
    return list(takewhile(lambda version: version.label != label, versions))


def _active_versions(versions: list[_Version]) -> list[_Version]:
    """Return the versions not superseded by a later snapshot or compaction."""
    active = []
    for version in versions:
        since = {"full": 0, "changes": version.number}.get(
            version.kind, version.kind.removeprefix("since")
        )
        active = [*(v for v in active if v.number < int(since)), version]
    return active


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)
        if DELETED in df.columns
        else df
    )
