"""Streaming job settings, query startup, and the metadata persisted on a job's first run."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyloom import session
from keyloom.sources import files
from keyloom.sources.offsets import EARLIEST, OFFSETS_SCHEMA, StartPosition
from keyloom.sources.topics import FolderTopic, Topic

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class JobSettings:
    """Options shared by all streaming jobs.

    Attributes:
        checkpoint: The job's dedicated checkpoint folder on shared storage. Reusing it resumes the job.
        start: The starting position. Only applies to the first run; restarts reuse the saved position.
        interval: The trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available data and stops.
        strict: Whether to fail the job on an invalid record, an overflow or out-of-order delivery.
        quarantine: The path for invalid records. Defaults to ``quarantine`` under the checkpoint.
        state: The path for the job's state tables. Defaults to ``state`` under the checkpoint.
        group: The consumer group under which the job commits its offsets after each batch.
        step_rows: The approximate number of captured records an order-dependent job processes per step.
            A larger backlog is split into ``seq`` ranges, and a restart resumes at the first unfinished one.
        state_store: Whether the product, mirrored-join and membership jobs use Spark's state store
            instead of state tables. This cannot be changed for an existing checkpoint.
    """

    checkpoint: str
    start: StartPosition = EARLIEST
    interval: str | None = None
    strict: bool = False
    quarantine: str | None = None
    state: str | None = None
    group: str | None = None
    step_rows: int | None = None
    state_store: bool = False

    @property
    def quarantine_topic(self) -> FolderTopic:
        """The topic that stores invalid records with their raw bytes, input name and reject reason."""
        return FolderTopic(self.quarantine or files.join(self.checkpoint, "quarantine"))

    @property
    def state_folder(self) -> str:
        """The folder containing the job's state tables."""
        return self.state or files.join(self.checkpoint, "state")

    @property
    def stream_folder(self) -> str:
        """The Structured Streaming checkpoint location, which includes the state store."""
        return files.join(self.checkpoint, "stream")

    def state_path(self, name: str) -> str:
        """Return the path of the named state table."""
        return files.join(self.state_folder, name)


def open_streams(
    spark: SparkSession, topics: Mapping[str, Topic], settings: JobSettings
) -> tuple[str, dict[str, DataFrame]]:
    """Return the persistent job ID and a stream per topic, using the start positions saved on the first run."""
    metadata_path = files.join(settings.checkpoint, "job.json")
    if not files.exists(spark, metadata_path):
        job_id = uuid.uuid4().hex[:12]
        start_positions = {
            name: topic.resolve(spark, settings.start) for name, topic in topics.items()
        }
        for name, start in start_positions.items():
            if start.mode == "offsets":
                files.write_once(start.offsets, _offsets_path(settings, job_id, name))
        serialized_starts = {
            name: {"mode": start.mode, "seq": start.seq}
            for name, start in start_positions.items()
        }
        files.write_text(
            spark,
            metadata_path,
            json.dumps(
                {
                    "id": job_id,
                    "starts": serialized_starts,
                    "state_store": settings.state_store,
                }
            ),
        )

    metadata = json.loads(files.read_text(spark, metadata_path))
    if list(metadata["starts"]) != list(topics):
        raise ValueError(
            f"{settings.checkpoint} belongs to a job with the inputs {list(metadata['starts'])}"
        )
    if metadata.get("state_store", False) != settings.state_store:
        raise ValueError(
            f"{settings.checkpoint} belongs to a job that keeps its state elsewhere"
        )
    streams = {}
    for name, topic in topics.items():
        start = StartPosition(**metadata["starts"][name])
        if start.mode == "offsets":
            reader = spark.read.schema(OFFSETS_SCHEMA)
            start = StartPosition(
                "offsets", reader.parquet(_offsets_path(settings, metadata["id"], name))
            )
        streams[name] = topic.stream(spark, start)
    return metadata["id"], streams


def batch_label(job_id: str, batch_id: int) -> str:
    """Return the label that identifies a micro-batch's writes. It is stable across replays."""
    return f"{job_id}-{batch_id:010d}"


def start_writing(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], bool],
    job_id: str,
    settings: JobSettings,
    *,
    mode: str = "update",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to a topic's ``append`` or a table's ``upsert``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state while computing a batch, so a replayed batch must be evaluated even
        # if its output has already been written.
        if not write_fn(batch_df, batch_label(job_id, batch_id)):
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    return start_query(
        stream_df.sparkSession, writer, settings, large_state=large_state
    )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: JobSettings,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Start ``writer`` with the job's checkpoint and trigger.

    ``large_state`` enables the RocksDB state store, which the stateful operators require when
    applied to a streaming DataFrame. The session configuration is left unchanged.
    """
    trigger = (
        {"availableNow": True}
        if settings.interval is None
        else {"processingTime": settings.interval}
    )
    writer = writer.option("checkpointLocation", settings.stream_folder).trigger(
        **trigger
    )
    with session.settings(
        spark,
        (
            {
                _STATE_STORE_PROVIDER_CONF: _ROCKSDB_PROVIDER,
                _CHANGELOG_CHECKPOINTING_CONF: True,
            }
            if large_state
            else {}
        ),
    ):
        return writer.start()


def _offsets_path(settings: JobSettings, job_id: str, input_name: str) -> str:
    return files.join(settings.checkpoint, "start", f"{job_id}-{input_name}")
