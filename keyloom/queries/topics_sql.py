"""DuckDB SQL equivalents of the queries in :mod:`keyloom.queries.topics`."""

from keyloom.queries._captures_sql import (
    FACTORS_CTE,
    NEWEST_FIRST,
    OPERANDS_CTE,
    SNAPSHOTS_CTE,
    TEXTS_CTE,
    UPSERTS_CTE,
    checked,
    numbers,
    records,
)

TOPIC_SCAN = f"""
WITH {TEXTS_CTE}
SELECT source_table, seq, topic, partition_id, record_offset, record_ts,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM text_rows LEFT JOIN (FROM consumer_offsets WHERE consumer_group = 'mirror') USING (topic, partition_id)
WHERE next_offset IS NULL OR record_offset >= next_offset
"""

DECODE_TEXT_RECORDS = f"""
SELECT seq, record_ts, key_text, value_text,
       encode(key_text) IS DISTINCT FROM record_key OR encode(value_text) != record_value AS repaired
FROM {records("left_text_log")} WHERE record_value IS NOT NULL
"""

DECODE_JSON_RECORDS = f"""
WITH {SNAPSHOTS_CTE}
SELECT DISTINCT seq, record_ts, family_id, reject_reason,
       to_json(members)::VARCHAR AS members, len(family_rows.members) AS n_members
FROM family_rows
"""

TOPIC_TABLE_SCAN = f"WITH {OPERANDS_CTE} SELECT seq, record_ts AS event_time, partition_id, key_text, a, b FROM operands"

METADATA_COLUMNS = f"""
SELECT seq, topic AS origin, partition_id AS shard, record_offset AS position, record_ts AS produced_at,
       key_text AS account, a
FROM {numbers("factor_a_log", "a")}
"""

PROJECT_COMPUTED = f"""
WITH {OPERANDS_CTE} SELECT seq, key_text, c AS total, {checked("a", "*", "b")} AS product FROM operands
"""

FILTER_ROWS = f"""
WITH {OPERANDS_CTE}
SELECT seq, partition_id, record_offset, key_text, a, b FROM operands
WHERE a::HUGEINT + b NOT BETWEEN -9223372036854775808 AND 9223372036854775807
"""

LATEST_PER_KEY = f"""
WITH {OPERANDS_CTE}
SELECT key_text, seq, record_ts, a, b FROM operands
QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY {NEWEST_FIRST}) = 1
"""

ENCODE_JSON_RECORDS = f"""
SELECT seq, key_text AS out_key, to_json(value_text)::VARCHAR AS out_value, strlen(out_value) AS value_bytes
FROM {records("right_text_log")} WHERE key_text IS NOT NULL AND value_text IS NOT NULL
"""

REKEY_RECORDS = """
SELECT o_orderkey, o_custkey::VARCHAR AS out_key,
       to_json(struct_pack(o_orderkey, o_custkey, o_orderstatus, o_orderpriority))::VARCHAR AS out_value
FROM orders WHERE o_custkey IS NOT NULL
"""

APPEND_SINK = f"""
SELECT record_ts::DATE AS event_date, topic, partition_id, count(*) AS n_rows, count(DISTINCT seq) AS n_records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset
FROM {records("family_log")} GROUP BY ALL
"""

TABLE_APPEND_SINK = f"WITH {OPERANDS_CTE} SELECT key_text, a, b, c FROM operands"

SQL_OVER_TOPICS = f"""
WITH {OPERANDS_CTE}, {FACTORS_CTE}
SELECT key_text, c AS operand_sum, product FROM operands JOIN products USING (key_text)
QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY {NEWEST_FIRST}) = 1
"""

STREAM_SQL_JOIN_JOB = f"""
WITH {FACTORS_CTE} SELECT key_text AS out_key, to_json(struct_pack(product))::VARCHAR AS out_value FROM products
"""

FAN_IN_UNION = f"""
WITH {TEXTS_CTE}
SELECT side, seq, key_text, value_text FROM text_rows WHERE key_text IS NOT NULL AND value_text IS NOT NULL
"""

COMPUTED_COLUMN_JOB = f"""
WITH {OPERANDS_CTE} SELECT seq, key_text AS out_key, to_json(struct_pack(a, b, c))::VARCHAR AS out_value FROM operands
"""

STREAM_HOURLY_TOTALS = f"""
WITH {OPERANDS_CTE}
SELECT date_trunc('hour', record_ts) AS hour_start, count(*) AS n_records, count(*) - count(c) AS n_null,
       coalesce(sum(c), 0)::DECIMAL(38, 0) AS total_c, max(c) AS max_c
FROM (SELECT DISTINCT seq, record_ts, c FROM operands) WHERE record_ts IS NOT NULL GROUP BY ALL
"""

EVENT_TIME_WATERMARK = f"""
SELECT *, max(record_ts) OVER earlier AS newest_before, coalesce(record_ts < newest_before, false) AS is_late
FROM (SELECT DISTINCT seq, topic, partition_id, record_ts FROM {records("left_text_log")})
WINDOW earlier AS (PARTITION BY topic, partition_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

STREAM_RESEND_FILTER = f"""
SELECT min(seq) AS seq, record_ts, key_text, value_text FROM {records("left_text_log")}
GROUP BY record_key, record_value, record_ts, key_text, value_text
"""

UPSERT_SINK = f"WITH {UPSERTS_CTE} SELECT key_text, product, seq FROM upserted"

UPSERT_CHANGELOG = f"""
WITH {UPSERTS_CTE}
SELECT seq, key_text,
       CASE WHEN NOT live THEN 'delete' WHEN lag(live) OVER history THEN 'update' ELSE 'insert' END AS change_kind,
       lag(product) OVER history AS old_product, product AS new_product
FROM upserts WINDOW history AS (PARTITION BY key_text ORDER BY seq)
QUALIFY live OR lag(live) OVER history
"""

TOPIC_COMPACTION = f"""
SELECT DISTINCT key_text, seq, partition_id, record_offset, record_ts, hex(record_value) AS value_hex
FROM {records("upsert_log")}
QUALIFY seq = max(seq) OVER (PARTITION BY key_text)
    AND (record_value IS NOT NULL OR record_ts IS NULL OR record_ts >= max(record_ts) OVER () - INTERVAL 168 HOURS)
"""
