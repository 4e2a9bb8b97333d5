"""Health reports for captured topics.

Reports take the union of raw records from multiple topics, with each topic's label in ``source_table``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, first, lit

from keyloom.functions.json import parse_json_fields, get_json_kind
from keyloom.functions.text import decode_utf8
from keyloom.functions.time import utc_date
from keyloom.operators.ordering import PARTITION, message_id, with_prior_max_timestamp
from keyloom.operators.records import REJECT_REASON, ValidatedRows
from keyloom.plans.frames import checkpointed, union_all
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.sources.tables import KeyedTable

_SOURCE_PARTITION_COLUMNS = ("source_table", *PARTITION)
_SOURCE_KEY_COLUMNS = ("source_table", "key_text")


def pooled(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rows of multiple topics, adding each topic's label as ``source_table``."""
    return union_all(
        df.withColumn("source_table", lit(name)) for name, df in topics.items()
    )


def with_key_text(records: DataFrame) -> DataFrame:
    """Drop records with a null key and add the decoded key as ``key_text``."""
    return records.filter("record_key IS NOT NULL").withColumn(
        "key_text", decode_utf8("record_key")
    )


def dead_letter_table(path: str) -> KeyedTable:
    """Return the dead-letter table written by :func:`store_dead_letters`."""
    return KeyedTable(path, ["source_table", "seq"])


def store_dead_letters(topics: Mapping[str, ValidatedRows], path: str) -> DataFrame:
    """Store each rejected record with its raw bytes, position and reject reason, and return the full table.

    Records already in the table are skipped.
    """
    table = dead_letter_table(path)
    rejected = pooled(
        {name: topic.rejected for name, topic in topics.items()}
    ).distinct()
    existing = table.lookup(rejected.sparkSession)
    table.upsert(
        rejected if existing is None else rejected.join(existing, table.keys, "anti")
    )
    return table.read(rejected.sparkSession)


def count_daily_outcomes(records: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Count records by UTC day and outcome: ``ok`` or the reject reason from the dead-letter table.

    All field-level errors are grouped as ``bad_fields``. Record values are not read or decoded again.
    """
    outcome_sql = f"""CASE
        WHEN {REJECT_REASON} IS NULL THEN 'ok'
        WHEN {REJECT_REASON} IN ('null_key', 'null_value', 'not_object') THEN {REJECT_REASON}
        ELSE 'bad_fields' END"""
    join_keys = ["source_table", "seq"]
    record_dates = records.groupBy(*join_keys).agg(
        utc_date(first("record_ts")).alias("event_date")
    )
    outcomes = record_dates.join(
        dead_letters.select(*join_keys, REJECT_REASON), join_keys, "left"
    )
    by_day = outcomes.groupBy(
        "source_table", "event_date", expr(f"{outcome_sql} AS outcome")
    )
    return by_day.agg(expr("count(*) AS n_records"), expr("min(seq) AS first_seq"))


def count_offset_gaps(records: DataFrame) -> DataFrame:
    """Count rows, distinct offsets and offset gaps per partition.

    Offsets are packed into 64-bit masks before the shuffle. Gaps are derived from runs of zeros within
    a mask and from the distances between adjacent masks.
    """
    masks = records.groupBy(
        *_SOURCE_PARTITION_COLUMNS, expr("shiftright(record_offset, 6) AS block")
    ).agg(
        expr("count(*) AS n_rows"),
        expr("min(record_offset) AS low"),
        expr("max(record_offset) AS high"),
        expr("bit_or(shiftleft(1L, INT(record_offset & 63))) AS mask"),
    )
    aggregates = {"high_before": RunningAggregate("max", "high", before=True)}
    blocks = with_running_aggregates(
        checkpointed(masks), _SOURCE_PARTITION_COLUMNS, ["block"], aggregates
    )
    inner_gaps = "transform(regexp_extract_all(bin(mask), '0+(?=1)', 0), zeros -> BIGINT(length(zeros)))"
    gaps = blocks.selectExpr(
        "*", f"array_append({inner_gaps}, coalesce(low - high_before - 1, 0)) AS gaps"
    )
    return gaps.groupBy(*_SOURCE_PARTITION_COLUMNS).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(bit_count(mask)) AS n_offsets"),
        expr("min(low) AS min_offset"),
        expr("max(high) AS max_offset"),
        expr("sum(size(array_remove(gaps, 0))) AS n_gaps"),
        expr("max(high) - min(low) - sum(bit_count(mask)) + 1 AS n_missing"),
        expr("max(array_max(gaps)) AS longest_gap"),
    )


def consumer_lag(records: DataFrame, consumer_offsets: DataFrame) -> DataFrame:
    """Compute the lag in records and bytes for each saved consumer offset."""
    record_sizes = records.selectExpr(
        *_SOURCE_PARTITION_COLUMNS,
        "seq",
        "record_offset",
        "record_ts",
        "octet_length(record_value) AS value_bytes",
    ).distinct()
    offsets = consumer_offsets.select("consumer_group", *PARTITION, "next_offset")
    pending_filter = "FILTER (WHERE record_offset >= next_offset)"
    # Use an inner join so Spark can broadcast small offset tables. The left join below restores unmatched offsets.
    by_offset = record_sizes.join(offsets, list(PARTITION)).groupBy(*offsets.columns)
    lags = by_offset.agg(
        expr(f"count(*) {pending_filter} AS n_pending"),
        expr(f"sum(value_bytes) {pending_filter} AS pending_bytes"),
        expr(f"min(record_ts) {pending_filter} AS oldest_pending_ts"),
        expr("max(record_offset) AS last_offset"),
    )
    return offsets.join(lags, offsets.columns, "left").fillna(
        0, ["n_pending", "pending_bytes"]
    )


def find_multi_partition_keys(records: DataFrame) -> DataFrame:
    """Return keys that appear in multiple partitions, whose records therefore cannot be ordered by offset."""
    keyed = with_key_text(records).select(*_SOURCE_KEY_COLUMNS, "seq", "partition_id")
    aggregates = {
        "partition_before": RunningAggregate("last", "partition_id", before=True)
    }
    grouped = with_running_aggregates(
        keyed, _SOURCE_KEY_COLUMNS, ["seq"], aggregates, distinct=True
    ).groupBy(*_SOURCE_KEY_COLUMNS, "partition_id")
    counts = grouped.agg(
        expr("count(*) AS n"),
        expr("count_if(partition_id != partition_before) AS switches"),
    )
    key_stats = counts.groupBy(*_SOURCE_KEY_COLUMNS).agg(
        expr("count(*) AS n_partitions"),
        expr("sum(n) AS n_records"),
        expr("min_by(partition_id, struct(-n, partition_id)) AS home_partition"),
        expr("sum(switches) AS n_switches"),
    )
    return key_stats.filter("n_partitions > 1")


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compare each partition's record count with the topic mean, and report its most frequent key.

    Adding partitions reduces a high ``load_ratio`` only if ``top_key_share`` is low.
    """
    by_key = records.groupBy(
        *_SOURCE_PARTITION_COLUMNS, decode_utf8("record_key").alias("key_text")
    )
    by_partition = by_key.agg(expr("count(DISTINCT seq) AS n")).groupBy(
        *_SOURCE_PARTITION_COLUMNS
    )
    stats = by_partition.agg(
        expr("sum(n) AS n_records"),
        expr("count(key_text) AS n_keys"),
        expr(
            "min_by(key_text, struct(-n, key_text)) FILTER (WHERE key_text IS NOT NULL) AS top_key"
        ),
        expr("max(IF(key_text IS NULL, 0, n)) / sum(n) AS top_key_share"),
    )
    topic_window = "OVER (PARTITION BY source_table, topic)"
    return stats.selectExpr(
        "*",
        f"n_records * count(*) {topic_window} / sum(n_records) {topic_window} AS load_ratio",
    )


def compute_resend_rates(records: DataFrame) -> DataFrame:
    """Count messages, resent messages, and the resulting duplicate records and bytes per UTC day."""
    value_bytes = expr("octet_length(record_value) AS value_bytes")
    by_message = records.groupBy(
        "source_table",
        utc_date("record_ts").alias("event_date"),
        message_id(),
        value_bytes,
    )
    by_day = by_message.agg(expr("count(DISTINCT seq) - 1 AS n_resends")).groupBy(
        "source_table", "event_date"
    )
    return by_day.agg(
        expr("count(*) AS n_messages"),
        expr("count_if(n_resends > 0) AS n_resent"),
        expr("sum(n_resends) AS n_resends"),
        expr("coalesce(sum(n_resends * value_bytes), 0) AS resent_bytes"),
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile the observed top-level JSON fields and types, including when each was first and last seen.

    This surfaces schema drift before records are rejected, or explains why rejections started.
    """
    decoded = records.select(
        "source_table", "seq", "record_ts", decode_utf8("record_value").alias("text")
    )
    fields = decoded.select(
        "*", explode(parse_json_fields("text")).alias("field_name", "content")
    )
    return fields.groupBy(
        "source_table", "field_name", get_json_kind("content").alias("json_kind")
    ).agg(
        expr("count(DISTINCT seq) AS n_records"),
        expr("min(seq) AS first_seq"),
        expr("min(record_ts) AS first_ts"),
        expr("max(record_ts) AS last_ts"),
    )


def count_watermark_drops(
    records: DataFrame, sources: Sequence[str], delays: Sequence[int]
) -> DataFrame:
    """Count the records that a per-partition watermark would drop, for each source and delay in seconds."""
    timestamped = records.filter("record_ts IS NOT NULL").select(
        *_SOURCE_PARTITION_COLUMNS, "seq", "record_ts"
    )
    lateness = with_prior_max_timestamp(timestamped, _SOURCE_PARTITION_COLUMNS).select(
        "source_table", "lateness_micros"
    )
    all_sources = records.sparkSession.range(1).select(
        explode(lit(list(sources))).alias("source_table")
    )
    drop_counts_sql = ", ".join(
        f"struct({delay}L AS delay_seconds, count_if(lateness_micros > {delay * 1_000_000}) AS n_dropped)"
        for delay in delays
    )
    by_source = union_all([lateness, all_sources]).groupBy("source_table")
    counts = by_source.agg(
        expr("count(lateness_micros) AS n_records"),
        expr(f"array({drop_counts_sql}) AS losses"),
    )
    return counts.selectExpr("source_table", "n_records", "inline(losses)").selectExpr(
        "source_table",
        "delay_seconds",
        "n_records",
        "n_dropped",
        "try_divide(n_dropped, n_records) AS dropped_share",
    )
