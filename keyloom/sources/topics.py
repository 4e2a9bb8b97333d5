"""Topics: partitioned logs of records with a binary key, a binary value and a timestamp."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyloom.sources import files
from keyloom.sources.offsets import (
    EARLIEST,
    StartPosition,
    end_offsets,
    filter_from_position,
)

RECORD_SCHEMA = (
    "seq BIGINT, topic STRING, partition_id BIGINT, record_offset BIGINT,"
    " record_ts TIMESTAMP, record_key BINARY, record_value BINARY"
)
"""Schema of a captured record. ``seq`` is the arrival sequence number and is comparable across topics."""

RECORD_COLUMNS = tuple(field.split()[0] for field in RECORD_SCHEMA.split(", "))

_MIN_BYTES_PER_TASK = 2**17
_ROW_GROUP_BYTES = 2**27


class Topic(Protocol):
    """Storage-independent interface for a job's sources and sinks."""

    records_arrival: ClassVar[bool]
    """Whether the source provides ``seq``. If not, the job assigns it in each batch."""

    def resolve(self, spark: SparkSession, start: StartPosition) -> StartPosition:
        """Resolve ``start`` to a position that is stable across restarts."""

    def stream(self, spark: SparkSession, start: StartPosition = EARLIEST) -> DataFrame:
        """Read the topic as a stream of :data:`RECORD_SCHEMA` rows from a resolved position."""

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append records. Skip and return ``False`` if the write ``label`` is known to be committed."""

    def spread(self, df: DataFrame) -> DataFrame:
        """Return the topic's records with enough partitions to parallelize expensive decoding."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Appends are atomic and idempotent per label.

    Attributes:
        path: A directory, read recursively, or a single file.
        name: Topic name. If set, reads filter out rows from other topics.
            Otherwise, the topic of written records defaults to the directory name.
        files_per_batch: Maximum number of files per micro-batch, oldest first. Defaults to all
            available files. Jobs that depend on arrival order run the same number of batches,
            but split them at ``seq`` boundaries shared by all inputs.
        name_files: Whether streaming reads add a ``file`` column with each record's source file path.
    """

    path: str
    name: str | None = None
    files_per_batch: int | None = None
    name_files: bool = False

    records_arrival: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the captured records as a batch."""
        return self._own(
            spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(str(self.path))
        )

    def read_output(self, spark: SparkSession) -> DataFrame:
        """Read the appended records, including any extra columns added by the writer."""
        return self._own(
            spark.read.option("recursiveFileLookup", True).parquet(str(self.path))
        )

    def resolve(self, spark: SparkSession, start: StartPosition) -> StartPosition:
        """Resolve the ``latest`` position to the topic's current end offsets."""
        return (
            StartPosition.at_offsets(end_offsets(self.read(spark)))
            if start.mode == "latest"
            else start
        )

    def stream(self, spark: SparkSession, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream records beginning at ``start``, regardless of file age."""
        reader = spark.readStream.schema(RECORD_SCHEMA).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        df = reader.parquet(str(self.path))
        if self.name_files:
            df = df.withColumn("file", col("_metadata.file_path"))
        return filter_from_position(self._own(df), start)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Write records to a subdirectory named ``label``, unless it already exists."""
        topic_name = self.name or str(self.path).rstrip("/").rpartition("/")[2]
        output_df = (
            df
            if "topic" in df.columns and not self.name
            else df.withColumn("topic", lit(topic_name))
        )
        return (
            files.write_once(
                output_df, files.join(self.path, label or uuid.uuid4().hex)
            )
            is not None
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` if the topic consists of a few small files that would leave cores idle.

        No shuffle is added if Spark can already split the input across all cores.
        """
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        sizes = list(islice(files.file_sizes(df.sparkSession, self.path), n_cores))
        n_partitions = min(n_cores, sum(sizes) // _MIN_BYTES_PER_TASK)
        needs_repartition = (
            2 * len(sizes) < n_partitions and sum(sizes) < n_cores * _ROW_GROUP_BYTES
        )
        return df.repartition(n_partitions) if needs_repartition else df

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.name is None else df.filter(col("topic") == self.name)
