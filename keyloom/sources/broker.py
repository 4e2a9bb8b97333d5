"""Read and write Kafka topics using Spark's Kafka connector.

The connector is not bundled with PySpark. Submit with
``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<your Spark version>``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from keyloom.sources.offsets import EARLIEST, StartPosition

_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Writes are at-least-once: a replayed micro-batch resends its records.

    Attributes:
        servers: Comma-separated ``host:port`` list of bootstrap servers.
        name: Topic name.
        group: Consumer group ID. Spark tracks offsets in the job's checkpoint.
        partitions: Partition count. Required only if the starting offsets omit some partitions.
        options: Additional connector options, such as ``maxOffsetsPerTrigger`` or ``kafka.*`` settings.
    """

    servers: str
    name: str
    group: str | None = None
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    records_arrival: ClassVar[bool] = False

    def resolve(self, spark: SparkSession, start: StartPosition) -> StartPosition:
        """Return ``start`` unchanged, since the connector checkpoints its initial offsets."""
        return start

    def stream(self, spark: SparkSession, start: StartPosition = EARLIEST) -> DataFrame:
        """Subscribe to the topic, beginning at ``start``."""
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_broker_rows(reader.options(**self.read_options(start)).load())

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Write records to the topic, preserving ``seq`` order within each key."""
        to_broker_rows(df).write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()
        return True

    def spread(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since the connector splits large partitions using ``minPartitions``."""
        return df

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector options for reading from ``start``."""
        group_options = {} if self.group is None else {"kafka.group.id": self.group}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(start),
            **group_options,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing without losing or reordering records on retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def _starting_offsets(self, start: StartPosition) -> str:
        if start.mode == "seq":
            raise ValueError(
                "A broker does not record arrival order; start it at offsets instead"
            )
        if start.mode != "offsets":
            return start.mode
        offsets_df = start.offsets.filter(col("topic") == self.name).select(
            "partition_id", "next_offset"
        )
        offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | dict(
            offsets_df.collect()
        )
        return json.dumps({self.name: offsets}) if offsets else "earliest"


def from_broker_rows(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema. ``seq`` is null until a job assigns it."""
    return df.selectExpr(
        "CAST(NULL AS BIGINT) AS seq",
        "topic",
        "CAST(`partition` AS BIGINT) AS partition_id",
        "`offset` AS record_offset",
        "`timestamp` AS record_ts",
        "key AS record_key",
        "value AS record_value",
    )


def to_broker_rows(df: DataFrame) -> DataFrame:
    """Map records to the Kafka sink schema, ordering each key by ``seq`` if that column is present.

    Kafka preserves per-key order only for records sent by a single producer, so this is
    the only step that cannot split a key across tasks.
    """
    if "seq" in df.columns:
        null_key_salt = when(isnull("record_key"), col("seq"))
        df = df.repartition("record_key", null_key_salt).sortWithinPartitions("seq")
    return df.selectExpr(
        "record_key AS key", "record_value AS value", "record_ts AS `timestamp`"
    )
