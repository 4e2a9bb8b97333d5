"""Queries that read, decode, encode and write topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from keyloom.functions.numbers import checked_product
from keyloom.jobs import delivery, sums
from keyloom.jobs.sql import TopicCatalog
from keyloom.operators import latest, products, upserts
from keyloom.operators.membership import decode_snapshots
from keyloom.operators.records import as_table, decode_text, encode_json
from keyloom.queries._captures import (
    FACTOR_A,
    FACTOR_B,
    FAMILIES,
    LEFT_TEXT,
    OPERANDS,
    OUT_KEY,
    OUT_VALUE,
    RIGHT_TEXT,
    TEXTS,
    UPSERTS,
    Captures,
    ScratchDir,
)
from keyloom.sources.offsets import StartPosition

_LATEST_ROWS_JOIN_SQL = """
WITH newest_operands AS (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY event_time DESC, seq DESC) AS place FROM operands
), newest_a AS (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY event_time DESC, seq DESC) AS place FROM factors_a
), newest_b AS (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY event_time DESC, seq DESC) AS place FROM factors_b
)
SELECT key_text, try_add(o.a, o.b) AS operand_sum, try_multiply(x.a, y.b) AS product
FROM newest_operands o JOIN newest_a x USING (key_text) JOIN newest_b y USING (key_text)
WHERE o.place = 1 AND x.place = 1 AND y.place = 1
"""

LATEST_PRODUCTS_SQL = """
WITH x AS (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY event_time DESC, seq DESC) AS place FROM factors_a
), y AS (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY event_time DESC, seq DESC) AS place FROM factors_b
)
SELECT key_text AS account, try_multiply(a, b) AS product FROM x JOIN y USING (key_text, place) WHERE place = 1
"""


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw records from both text topics, starting at the ``mirror`` consumer group's committed offsets."""
    captures = Captures(spark, data_dir)
    start = StartPosition.of_group(captures.consumer_offsets(), "mirror")
    output = ScratchDir(spark).run_to_topic(
        delivery.start_copy_job, captures.topics(*TEXTS), start=start
    )
    metadata_cols = ["seq", "topic", "partition_id", "record_offset", "record_ts"]
    return output.selectExpr(
        "source AS source_table",
        *metadata_cols,
        "hex(record_key) AS key_hex",
        "hex(record_value) AS value_hex",
    )


def decode_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a topic as text, repairing invalid UTF-8 and quarantining records with a null value."""
    decoded = decode_text(
        Captures(spark, data_dir).records(LEFT_TEXT), require_key=False
    )
    return (
        ScratchDir(spark)
        .set_aside_rejects(decoded)
        .select("seq", "record_ts", "key_text", "value_text", "repaired")
    )


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct family record as a snapshot and return its members or its reject reason."""
    decoded = ScratchDir(spark).split(
        decode_snapshots(Captures(spark, data_dir).records(FAMILIES).distinct())
    )
    member_exprs = [
        "to_json(members) AS members",
        "CAST(array_size(members) AS BIGINT) AS n_members",
    ]
    snapshots = decoded.rows.withColumn(
        "members", expr("IF(reject_reason IS NULL, members, NULL)")
    )
    return snapshots.selectExpr(
        "seq", "record_ts", "family_id", "reject_reason", *member_exprs
    )


def topic_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operand topic as a typed table with timestamp and partition columns."""
    metadata_cols = {"event_time": "record_ts", "partition_id": "partition_id"}
    table = Captures(spark, data_dir).decoded(
        OPERANDS, as_table, products.OPERANDS_SCHEMA, metadata=metadata_cols
    )
    return (
        ScratchDir(spark)
        .set_aside_rejects(table)
        .select("seq", "event_time", "partition_id", "key_text", "a", "b")
    )


def metadata_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factor A records with their topic, partition, offset and timestamp under custom column names."""
    metadata_cols = {
        "origin": "topic",
        "shard": "partition_id",
        "position": "record_offset",
        "produced_at": "record_ts",
    }
    table = Captures(spark, data_dir).decoded(
        FACTOR_A,
        as_table,
        products.FACTOR_A_SCHEMA,
        key="account",
        metadata=metadata_cols,
    )
    return table.accepted.select("seq", *metadata_cols, "account", "a")


def project_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and product for each operand record, returning null on overflow."""
    operands = products.with_sum(
        Captures(spark, data_dir).decoded(OPERANDS, products.decode_operands).accepted
    )
    return operands.select(
        "seq",
        "key_text",
        col("c").alias("total"),
        checked_product("a", "b").alias("product"),
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operand records whose sum overflows, which would stop the computed-column job in strict mode."""
    operands = products.with_sum(
        Captures(spark, data_dir).decoded(OPERANDS, products.decode_operands).accepted
    )
    overflow_rows = operands.filter("a IS NOT NULL AND b IS NOT NULL AND c IS NULL")
    return overflow_rows.select(
        "seq", "partition_id", "record_offset", "key_text", "a", "b"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest operand record for each key."""
    operands = (
        Captures(spark, data_dir).decoded(OPERANDS, products.decode_operands).accepted
    )
    return latest.latest_per_key(
        operands.select("key_text", "seq", "record_ts", "a", "b"), ["key_text"]
    )


def encode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text topic's values as JSON strings to another topic."""
    scratch = ScratchDir(spark)
    texts = decode_text(Captures(spark, data_dir).records(RIGHT_TEXT)).rows.select(
        "seq", "key_text", "value_text"
    )
    records = scratch.set_aside_rejects(encode_json(texts, "key_text", "value_text"))
    output = scratch.topic("notes-json")
    output.append(records.drop("key_text", "value_text"))
    size_expr = "CAST(octet_length(record_value) AS BIGINT) AS value_bytes"
    return output.read_output(spark).selectExpr("seq", OUT_KEY, OUT_VALUE, size_expr)


def rekey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders as JSON records keyed by customer."""
    scratch = ScratchDir(spark)
    fields = ["o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority"]
    records = scratch.set_aside_rejects(
        encode_json(Captures(spark, data_dir).table("orders"), "o_custkey", fields)
    )
    output = scratch.topic("orders-by-customer")
    output.append(
        records.select("o_orderkey", "record_ts", "record_key", "record_value")
    )
    return output.read_output(spark).selectExpr("o_orderkey", OUT_KEY, OUT_VALUE)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the family topic by date and return counts, bytes and offset ranges per date and partition."""
    archive_path = ScratchDir(spark).run_to_table(
        delivery.start_archive_job, Captures(spark, data_dir).topic(FAMILIES)
    )
    grouped = delivery.read_archive(spark, archive_path).groupBy(
        "event_date", "topic", "partition_id"
    )
    return grouped.agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT seq) AS n_records"),
        expr("coalesce(sum(octet_length(record_value)), 0) AS value_bytes"),
        expr("min(record_offset) AS min_offset"),
        expr("max(record_offset) AS max_offset"),
    )


def table_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a SQL projection of the operands into a sink table, and read the sink back as typed rows."""
    scratch = ScratchDir(spark)
    catalog = TopicCatalog(spark)
    catalog.register_table(
        "operands", Captures(spark, data_dir).topic(OPERANDS), products.OPERANDS_SCHEMA
    )
    catalog.register_sink(
        "sums",
        scratch.topic("sums"),
        "key_text STRING, a BIGINT, b BIGINT, c BIGINT",
        "key_text",
    )
    projection = "SELECT key_text, a, b, try_add(a, b) AS c FROM operands"
    catalog.stream_into("sums", projection, scratch.settings()).awaitTermination()
    return catalog.read_sink("sums")


def sql_over_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest rows per key of the three numeric topics in SQL and insert the result into a sink."""
    captures = Captures(spark, data_dir)
    scratch = ScratchDir(spark)
    catalog = TopicCatalog(spark, quarantine=scratch.topic("quarantine"))
    catalog.register_table(
        "operands", captures.topic(OPERANDS), products.OPERANDS_SCHEMA
    )
    catalog.register_table(
        "factors_a", captures.topic(FACTOR_A), products.FACTOR_A_SCHEMA
    )
    catalog.register_table(
        "factors_b", captures.topic(FACTOR_B), products.FACTOR_B_SCHEMA
    )
    sink_schema = "key_text STRING, operand_sum BIGINT, product BIGINT"
    catalog.register_sink(
        "accounts", scratch.topic("accounts"), sink_schema, key="key_text"
    )
    catalog.insert_into("accounts", _LATEST_ROWS_JOIN_SQL)
    return catalog.read_sink("accounts")


def stream_sql_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the factors and keep a primary-key sink in sync with a SQL join of each key's latest factors."""
    captures = Captures(spark, data_dir)
    scratch = ScratchDir(spark)
    catalog = TopicCatalog(spark)
    catalog.register_table(
        "factors_a",
        captures.topic(FACTOR_A),
        products.FACTOR_A_SCHEMA,
        newest_by=["event_time", "seq"],
    )
    catalog.register_table(
        "factors_b",
        captures.topic(FACTOR_B),
        products.FACTOR_B_SCHEMA,
        newest_by=["event_time", "seq"],
    )
    sink_schema = f"account STRING, {products.PRODUCT_SCHEMA}"
    catalog.register_sink(
        "products",
        scratch.topic("products"),
        sink_schema,
        key="account",
        primary_key=True,
    )
    catalog.stream_into(
        "products", LATEST_PRODUCTS_SQL, scratch.settings(), by_key=True
    ).awaitTermination()
    return catalog.sink_records("products").selectExpr(OUT_KEY, OUT_VALUE)


def fan_in_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the union of both text topics into one output topic."""
    captures = Captures(spark, data_dir)
    sources = {"left": captures.topic(LEFT_TEXT), "right": captures.topic(RIGHT_TEXT)}
    merged = ScratchDir(spark).run_to_topic(delivery.start_fan_in_job, sources)
    return decode_text(merged).rows.selectExpr(
        "source AS side", "seq", "key_text", "value_text"
    )


def computed_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operands to an output topic, adding the computed column ``c = a + b``."""
    output = ScratchDir(spark).run_to_topic(
        sums.start_computed_column_job, Captures(spark, data_dir).topic(OPERANDS)
    )
    return output.selectExpr("seq", OUT_KEY, OUT_VALUE)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the operand stream into hourly counts and totals of ``a + b``."""
    table_path = ScratchDir(spark).run_to_table(
        sums.start_hourly_totals_job, Captures(spark, data_dir).topic(OPERANDS)
    )
    return sums.hourly_totals_table(table_path).read(spark)


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a topic and flag records that are late relative to the maximum event time seen in their partition."""
    output = ScratchDir(spark).run_to_topic(
        delivery.start_watermark_job, Captures(spark, data_dir).topic(LEFT_TEXT)
    )
    return output.select(
        "seq", "topic", "partition_id", "record_ts", "newest_before", "is_late"
    )


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a topic to an output topic, deduplicating resent messages."""
    output = ScratchDir(spark).run_to_topic(
        delivery.start_resend_filter_job, Captures(spark, data_dir).topic(LEFT_TEXT)
    )
    return decode_text(output).rows.select("seq", "record_ts", "key_text", "value_text")


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upsert topic into a table with a primary key."""
    topic = Captures(spark, data_dir).topic(UPSERTS)
    table_path = ScratchDir(spark).run_to_table(
        delivery.start_upsert_sink_job, topic, schema=products.PRODUCT_SCHEMA
    )
    return delivery.upsert_table(table_path).read(spark)


def upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the upsert topic to a changelog of inserts, updates and deletes with old and new product values."""
    captures = Captures(spark, data_dir)
    changes = captures.decoded(
        UPSERTS, upserts.decode_upserts, products.PRODUCT_SCHEMA
    ).accepted
    return upserts.build_changelog(
        changes, ["product"], hot_keys=captures.hot_keys(UPSERTS)
    )


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the upsert topic to the last record per key, retaining tombstones for one week."""
    compacted = ScratchDir(spark).topic("compacted")
    compacted.append(
        upserts.compact_topic(
            Captures(spark, data_dir).records(UPSERTS), timedelta(hours=168)
        )
    )
    return decode_text(compacted.read(spark)).rows.selectExpr(
        "key_text",
        "seq",
        "partition_id",
        "record_offset",
        "record_ts",
        "hex(record_value) AS value_hex",
    )
