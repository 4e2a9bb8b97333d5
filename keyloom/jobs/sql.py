"""Query topics with SQL: register them as tables and insert query results into named sinks."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyloom.operators.latest import latest_per_key
from keyloom.operators.ordering import with_output_seq
from keyloom.operators.records import (
    REJECT_REASON,
    ValidatedRows,
    as_table,
    from_records,
    assign_record_positions,
    to_records,
)
from keyloom.operators.upserts import check_primary_key
from keyloom.plans.frames import checkpointed, union_all
from keyloom.sources import files
from keyloom.sources.tables import DELETED, KeyedTable
from keyloom.sources.topics import RECORD_SCHEMA, FolderTopic, Topic
from keyloom.streaming.runner import Input, MicroBatch, start_job, start_stream_job
from keyloom.streaming.settings import JobSettings

_LOG = logging.getLogger(__name__)

_METADATA_COLUMNS = {
    "seq": "seq",
    "event_time": "record_ts",
    "partition_id": "partition_id",
}


class _SourceTable(NamedTuple):
    topic: Topic
    schema: str
    metadata: Mapping[str, str]
    newest_by: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return ["key_text", *StructType.fromDDL(self.schema).names, *self.metadata]

    def decode(self, records: DataFrame) -> ValidatedRows:
        return as_table(
            records,
            self.schema,
            metadata=self.metadata,
            require_key=bool(self.newest_by),
        )

    def retained(self, rows: DataFrame) -> DataFrame:
        return (
            latest_per_key(rows, ["key_text"], self.newest_by)
            if self.newest_by
            else rows
        )

    def store(self, path: str) -> KeyedTable:
        return KeyedTable(
            path,
            ["key_text"] if self.newest_by else ["key_text", "_record"],
            self.newest_by,
        )


class _Sink(NamedTuple):
    topic: Topic
    columns: StructType
    key: str
    primary_key: bool

    def encode(self, rows: DataFrame) -> DataFrame:
        missing = [name for name in self.columns.names if name not in rows.columns]
        if missing:
            raise ValueError(f"The query lacks the sink's columns {missing}")
        return to_records(
            rows.to(self.columns),
            self.key,
            [name for name in self.columns.names if name != self.key],
        )


class TopicCatalog:
    """A catalog of source tables and sinks backed by JSON topics. Tables are exposed as session temporary views.

    Args:
        quarantine: Topic to which batch inserts write malformed records and rows with a null primary key.
            If omitted, only their count is logged. Streaming queries use the quarantine in their settings.
        strict: Whether to fail a batch query on these records instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        quarantine: Topic | None = None,
        strict: bool = False,
    ):
        self._spark = spark
        self._quarantine = quarantine
        self._strict = strict
        self._tables: dict[str, _SourceTable] = {}
        self._sinks: dict[str, _Sink] = {}

    def register_table(
        self,
        name: str,
        topic: Topic,
        schema: str,
        metadata: Mapping[str, str] | None = None,
        newest_by: Sequence[str] = (),
    ) -> None:
        """Register a topic's valid records as a table with ``key_text``, the ``schema`` fields and metadata columns.

        Args:
            metadata: Maps table column names to record columns. The default columns are ``seq``,
                ``event_time`` and ``partition_id``.
            newest_by: Ordering columns used to keep only the latest row per key. When set, null keys are
                rejected. This bounds the state of a streaming query that only needs the latest rows.
        """
        self._tables[name] = _SourceTable(
            topic,
            schema,
            _METADATA_COLUMNS if metadata is None else metadata,
            newest_by,
        )

    def register_sink(
        self, name: str, topic: Topic, schema: str, key: str, primary_key: bool = False
    ) -> None:
        """Register a sink with ``schema``. Column ``key`` becomes the record key, and the rest form a JSON object.

        With ``primary_key``, the key must be unique and non-null, and the topic is a changelog of upserts and deletes.
        """
        columns = StructType.fromDDL(schema)
        if key not in columns.names:
            raise ValueError(f"The key {key} is not among the sink's columns")
        self._sinks[name] = _Sink(topic, columns, key, primary_key)

    def sql(self, query: str) -> DataFrame:
        """Run SQL over the current contents of the registered topics. See :meth:`rejects` for excluded records."""
        tables = {
            name: self._tables[name].retained(validated.accepted)
            for name, validated in self._read().items()
        }
        return self._run(self._spark, query, tables)

    def rejects(self) -> DataFrame:
        """Return the rejected records of all tables, with the table name as ``source`` and a rejection reason."""
        return union_all(
            validated.rejected.select(lit(name).alias("source"), "*")
            for name, validated in self._read().items()
        )

    def insert_into(self, sink: str, query: str | DataFrame) -> None:
        """Append the rows of a SQL query or a DataFrame to a sink. Columns are matched by name."""
        target = self._sinks[sink]
        records = target.encode(self.sql(query) if isinstance(query, str) else query)
        records = checkpointed(
            records.withColumn("place", monotonically_increasing_id())
        )
        if isinstance(query, str) and self._tables and not self._strict:
            self._set_aside(self.rejects())
        if target.primary_key:
            records, null_key_records = _validate_primary_key(
                records, sink, self._strict
            )
            self._set_aside(null_key_records)
        numbered = with_output_seq(
            records, ["place"], _get_end_seq(self._spark, target.topic)
        )
        target.topic.append(assign_record_positions(numbered).drop("place"))

    def stream_into(
        self, sink: str, query: str, settings: JobSettings, *, by_key: bool = False
    ) -> StreamingQuery:
        """Stream the results of a SQL query to a sink as records arrive.

        A sink with a primary key is a materialized view of any batch query, including rankings and joins.
        Each micro-batch reruns the query over the retained rows, then appends an upsert for every
        changed row and a delete for every key that is no longer in the result.

        Other sinks accept any query that Spark can stream in update mode. An aggregation then appends a
        key's updated row after each batch that affects it.

        Args:
            by_key: Set only if each result row depends solely on records whose key equals its primary key.
                Each batch then reads and recomputes only the keys it contains.
        """
        target = self._sinks[sink]
        inputs = {
            name: Input(table.topic, table.decode)
            for name, table in self._tables.items()
        }
        if target.primary_key:
            return self._maintain(sink, query, inputs, settings, by_key)

        def apply_query(rows: DataFrame) -> DataFrame:
            tables = {name: rows.filter(col("source") == name) for name in inputs}
            retained = {
                name: table.retained(tables[name])
                for name, table in self._tables.items()
            }
            return target.encode(self._run(self._spark, query, retained))

        def publish(batch: MicroBatch, records: DataFrame) -> None:
            numbered = batch.number(
                records.withColumn("place", monotonically_increasing_id()), ["place"]
            )
            batch.publish(target.topic, assign_record_positions(numbered).drop("place"))

        return start_stream_job(
            self._spark, inputs, apply_query, publish, settings, mode="update"
        )

    def read_sink(self, sink: str) -> DataFrame:
        """Read and decode a sink's records. With a primary key, return only the current row for each key."""
        _, columns, key, _ = self._sinks[sink]
        value_schema = StructType([column for column in columns if column.name != key])
        rows = from_records(self.sink_records(sink), value_schema.toDDL(), key=key)
        return rows.withColumn(key, rows[key].cast(columns[key].dataType)).select(
            *columns.names
        )

    def sink_records(self, sink: str) -> DataFrame:
        """Read a sink's raw records. With a primary key, return the latest record per key, excluding deleted keys."""
        records = _folder(self._sinks[sink].topic).read(self._spark)
        if not self._sinks[sink].primary_key:
            return records
        return latest_per_key(records, ["record_key"], ["seq"]).filter(
            "record_value IS NOT NULL"
        )

    def _maintain(
        self,
        sink: str,
        query: str,
        inputs: Mapping[str, Input],
        settings: JobSettings,
        by_key: bool,
    ) -> StreamingQuery:
        target = self._sinks[sink]
        tables = dict(self._tables)
        published_table = KeyedTable(settings.state_path("result"), ["key_text"])
        state_tables = {
            name: table.store(settings.state_path(f"table-{name}"))
            for name, table in tables.items()
        }

        def process(batch: MicroBatch) -> None:
            affected_keys = batch.rows.select("key_text") if by_key else None
            retained = {}
            for name, table in tables.items():
                new_rows = batch.rows_of(name).select(
                    *table.columns, col("seq").alias("_record")
                )
                new_rows = (
                    table.retained(new_rows)
                    if table.newest_by
                    else new_rows.dropDuplicates(["_record"])
                )
                retained[name] = table.retained(
                    union_all(
                        [new_rows, batch.recall(state_tables[name], affected_keys)]
                    )
                )
                batch.upsert(state_tables[name], new_rows)
            result = batch.keep(target.encode(self._run(batch.spark, query, retained)))
            records, null_key_records = _validate_primary_key(
                result, sink, settings.strict
            )
            if not null_key_records.isEmpty():
                batch.write(
                    lambda: settings.quarantine_topic.append(
                        null_key_records, f"{batch.label}-result"
                    )
                )
            changes = batch.number(
                _diff_against_published(
                    records, batch.recall(published_table, affected_keys)
                ),
                ["key_text"],
            )
            batch.publish(
                target.topic, assign_record_positions(changes.drop("key_text", DELETED))
            )
            batch.upsert(
                published_table, changes.select("key_text", "record_value", DELETED)
            )

        return start_job(self._spark, inputs, process, settings, drop_repeats=True)

    def _read(self) -> dict[str, ValidatedRows]:
        tables = {
            name: table.decode(_folder(table.topic).read(self._spark))
            for name, table in self._tables.items()
        }
        return {
            name: validated.strict() if self._strict else validated
            for name, validated in tables.items()
        }

    def _run(
        self, spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        for name, rows in tables.items():
            rows.select(*self._tables[name].columns).createOrReplaceTempView(name)
        return spark.sql(query)

    def _set_aside(self, rejects: DataFrame) -> None:
        if self._quarantine is not None:
            self._quarantine.append(rejects)
        elif n_rejects := rejects.count():
            _LOG.warning(
                "%d unusable records were left out, and the catalog has no quarantine for them",
                n_rejects,
            )


def _validate_primary_key(
    records: DataFrame, sink: str, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Check that keys are unique, and split the records into valid records and null-key rejects."""
    keyed_records = records.filter("record_key IS NOT NULL")
    check_primary_key(records if strict else keyed_records, ["record_key"])
    reject_columns = {"source": lit(sink), REJECT_REASON: lit("null_primary_key")}
    null_key_records = records.filter("record_key IS NULL").withColumns(reject_columns)
    return keyed_records, null_key_records.to(
        StructType.fromDDL(f"source STRING, {RECORD_SCHEMA}, {REJECT_REASON} STRING")
    )


def _diff_against_published(
    records: DataFrame, published: DataFrame | None
) -> DataFrame:
    """Return upserts for new or changed records, and deletes for published keys missing from ``records``."""
    new = records.selectExpr("CAST(record_key AS STRING) AS key_text", "record_value")
    old = (new.limit(0) if published is None else published).withColumnRenamed(
        "record_value", "old_value"
    )
    changed = new.join(old, "key_text", "full").filter("NOT record_value <=> old_value")
    return changed.selectExpr(
        "key_text",
        "current_timestamp() AS record_ts",
        "CAST(key_text AS BINARY) AS record_key",
        "record_value",
        f"record_value IS NULL AS {DELETED}",
    )


def _get_end_seq(spark: SparkSession, topic: Topic) -> int:
    """Return the next ``seq`` of a folder topic, or 0 for a broker topic, which does not store ``seq``."""
    if not isinstance(topic, FolderTopic) or not files.exists(spark, topic.path):
        return 0
    return topic.read(spark).selectExpr("coalesce(max(seq) + 1, 0)").first()[0]


def _folder(topic: Topic) -> FolderTopic:
    if not isinstance(topic, FolderTopic):
        raise TypeError("Only a topic in a folder can be read as a batch")
    return topic
