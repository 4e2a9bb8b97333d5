"""Jobs that move records between topics, archives and tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyloom.functions.text import literal
from keyloom.functions.time import utc_date
from keyloom.operators import ordering, upserts
from keyloom.operators.latest import BY_ARRIVAL, BY_EVENT_TIME, latest_per_key
from keyloom.operators.records import decode_text, assign_record_positions
from keyloom.plans.frames import union_all
from keyloom.sources.tables import DELETED, KeyedTable
from keyloom.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA, Topic
from keyloom.streaming.runner import Input, MicroBatch, start_job
from keyloom.streaming.settings import JobSettings, open_streams, start_query


def start_copy_job(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    output: Topic,
    settings: JobSettings,
) -> StreamingQuery:
    """Copy all raw records from the start position onward, setting ``source`` to the topic's key in ``topics``.

    Copying from a broker to a folder creates a capture and assigns each record its ``seq``.
    """
    inputs = {name: Input(topic) for name, topic in topics.items()}
    return start_job(
        spark,
        inputs,
        lambda batch: batch.publish(output, batch.rows),
        settings,
        interleaved=True,
    )


def start_fan_in_job(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    output: Topic,
    settings: JobSettings,
) -> StreamingQuery:
    """Union the text records of several topics into one topic as valid UTF-8, without merging or dropping any."""

    def process(batch: MicroBatch) -> None:
        payload_exprs = [
            "CAST(key_text AS BINARY) AS record_key",
            "CAST(value_text AS BINARY) AS record_value",
        ]
        seq_expr = f"{len(topics)} * seq + array_position(array({', '.join(map(literal, topics))}), source) - 1"
        batch.publish(
            output,
            assign_record_positions(
                batch.rows.selectExpr("source", "seq", "record_ts", *payload_exprs),
                seq_expr,
            ),
        )

    return start_job(
        spark,
        {name: Input(topic, decode_text) for name, topic in topics.items()},
        process,
        settings,
    )


def start_archive_job(
    spark: SparkSession, topic: Topic, folder: str, settings: JobSettings
) -> StreamingQuery:
    """Append each raw record exactly once to a Parquet archive partitioned by the UTC date of its timestamp."""
    if not topic.records_arrival:
        raise ValueError(
            "An archive needs the arrival order. Capture a live topic with the copy job first"
        )
    _, streams = open_streams(spark, {"records": topic}, settings)
    records = streams["records"].withColumn("event_date", utc_date("record_ts"))
    # Rebalance to write few files per date while still splitting dates that are too large for one task.
    writer = (
        records.hint("rebalance", "event_date")
        .writeStream.format("parquet")
        .partitionBy("event_date")
    )
    return start_query(spark, writer.option("path", str(folder)), settings)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by :func:`start_archive_job`. Filtering on ``event_date`` prunes partitions."""
    return spark.read.schema(f"{RECORD_SCHEMA}, event_date DATE").parquet(str(folder))


def upsert_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_upsert_sink_job`."""
    return KeyedTable(path, ["key_text"], rank=BY_ARRIVAL)


def start_upsert_sink_job(
    spark: SparkSession, topic: Topic, table: str, settings: JobSettings, *, schema: str
) -> StreamingQuery:
    """Apply an upsert topic whose values match ``schema`` to a table, keeping the highest ``seq`` per key."""
    target = upsert_table(table)
    value_columns = StructType.fromDDL(schema).names

    def process(batch: MicroBatch) -> None:
        batch.upsert(target, upserts.get_latest_changes(batch.rows, value_columns))

    decode = partial(upserts.decode_upserts, schema=schema)
    return start_job(spark, {"upserts": Input(topic, decode)}, process, settings)


def counted_upsert_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_counting_sink_job`."""
    return KeyedTable(path, ["key_text"])


def start_counting_sink_job(
    spark: SparkSession, topic: Topic, table: str, settings: JobSettings, *, schema: str
) -> StreamingQuery:
    """Apply an upsert topic to a table and count the upserts per key in ``n_upserts``.

    Deletes are soft: the key keeps its row and count, and ``is_live`` is set to false.
    """
    target = counted_upsert_table(table)
    value_columns = StructType.fromDDL(schema).names

    def process(batch: MicroBatch) -> None:
        changes = batch.rows.select(
            "key_text", *value_columns, "seq", (~col(DELETED)).alias("is_live")
        ).distinct()
        increments = changes.withColumn("n_upserts", col("is_live").cast("long"))
        by_key = union_all(
            [increments, batch.recall(target, batch.rows.select("key_text"))]
        ).groupBy("key_text")
        latest = max_by(struct(*value_columns, "seq", "is_live"), "seq").alias("last")
        totals = by_key.agg(latest, F.sum("n_upserts").alias("n_upserts"))
        batch.upsert(target, totals.select("key_text", "last.*", "n_upserts"))

    decode = partial(upserts.decode_upserts, schema=schema)
    return start_job(
        spark, {"upserts": Input(topic, decode)}, process, settings, drop_repeats=True
    )


def start_resend_filter_job(
    spark: SparkSession, topic: Topic, output: Topic, settings: JobSettings
) -> StreamingQuery:
    """Deduplicate messages with no time limit, publishing only the first arrival of each."""
    seen_table = KeyedTable(settings.state_path("passed_messages"), ["message_id"])

    def process(batch: MicroBatch) -> None:
        deduplicated = ordering.deduplicate_messages(batch.rows.select(*RECORD_COLUMNS))
        seen_ids = batch.recall(seen_table, deduplicated.select("message_id"))
        new_messages = batch.keep(
            deduplicated
            if seen_ids is None
            else deduplicated.join(seen_ids, "message_id", "anti")
        )
        batch.publish(output, new_messages.drop("message_id"))
        batch.upsert(seen_table, new_messages.select("message_id"))

    return start_job(spark, {"records": Input(topic)}, process, settings, in_order=True)


def start_watermark_job(
    spark: SparkSession, topic: Topic, output: Topic, settings: JobSettings
) -> StreamingQuery:
    """Publish each record with its partition's event-time watermark (``newest_before``) and an ``is_late`` flag.

    Spark's built-in watermark is global to the stream and advances once per batch. This one is tracked
    per partition and per record, so it is independent of batch boundaries. No records are dropped.
    """
    watermark_table = KeyedTable(
        settings.state_path("progress"), ordering.PARTITION, rank=BY_EVENT_TIME
    )

    def process(batch: MicroBatch) -> None:
        records = batch.rows.select(*RECORD_COLUMNS)
        watermarked = ordering.with_prior_max_timestamp(
            records, earlier=batch.recall(watermark_table), hot_keys=batch.hot_keys
        )
        batch.publish(output, watermarked)
        batch.upsert(
            watermark_table,
            latest_per_key(
                records.select(*ordering.PARTITION, *BY_EVENT_TIME), ordering.PARTITION
            ),
        )

    return start_job(spark, {"records": Input(topic)}, process, settings, in_order=True)
