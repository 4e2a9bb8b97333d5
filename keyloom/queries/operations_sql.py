"""DuckDB SQL equivalents of the queries in :mod:`keyloom.queries.operations`, and ground truth for its estimates."""

from keyloom.queries._captures import JOB_INPUTS
from keyloom.queries._captures_sql import (
    FACTORS_CTE,
    ALL_INPUTS_CTE,
    SNAPSHOTS_CTE,
    TEXTS_CTE,
    integer_fields_condition,
)
from keyloom.queries.membership_sql import LAST_WRITE_WINS

_HAS_VALID_FIELDS = f"""
CASE source_table WHEN 'family_log' THEN seq IN (SELECT seq FROM snapshots)
                  WHEN 'operand_log' THEN {integer_fields_condition("a", "b")}
                  WHEN 'factor_a_log' THEN {integer_fields_condition("a")}
                  ELSE {integer_fields_condition("b")} END"""

_OUTCOME = f"""
CASE WHEN record_key IS NULL AND source_table != 'operand_log' THEN 'null_key'
     WHEN record_value IS NULL THEN 'null_value'
     WHEN source_table LIKE '%text_log' THEN 'ok'
     WHEN object IS NULL THEN 'not_object'
     WHEN {_HAS_VALID_FIELDS} THEN 'ok'
     ELSE 'bad_fields' END"""

DEAD_LETTER_REPORT = f"""
WITH {ALL_INPUTS_CTE}, {SNAPSHOTS_CTE}
SELECT source_table, record_ts::DATE AS event_date, {_OUTCOME} AS outcome,
       count(DISTINCT seq) AS n_records, min(seq) AS first_seq
FROM pooled WHERE source_table NOT LIKE '%text_log' GROUP BY 1, 2, 3
"""

CONSUMER_PROGRESS_JOB = f"""
WITH {ALL_INPUTS_CTE}, {SNAPSHOTS_CTE}
SELECT CASE WHEN source_table = 'family_log' THEN 'membership' WHEN source_table = 'operand_log' THEN 'sums'
            WHEN source_table LIKE '%text_log' THEN 'mirror' ELSE 'products' END AS consumer_group,
       topic, partition_id, max(record_offset) + 1 AS next_offset, count(*) AS n_rows,
       count(DISTINCT (source_table, seq)) FILTER (outcome != 'ok') AS n_rejected
FROM (SELECT *, {_OUTCOME} AS outcome FROM pooled) GROUP BY 1, 2, 3
"""

KEYED_STATE_JOB = f"""
WITH {TEXTS_CTE}, {FACTORS_CTE}, {SNAPSHOTS_CTE}
SELECT side AS state_name, key_text, NULL::VARCHAR AS member_id, arg_max(value_text, seq) AS held_value
FROM texts GROUP BY side, key_text
UNION ALL SELECT side, key_text, NULL, number::VARCHAR FROM newest_factors
UNION ALL SELECT 'family', family_id, NULL, to_json(arg_max(members, seq))::VARCHAR FROM snapshots GROUP BY family_id
UNION ALL SELECT 'member', family_id, member_id, members FROM ({LAST_WRITE_WINS})
"""

CONSUMER_REWIND = f"""
WITH {ALL_INPUTS_CTE}, marked AS (
    SELECT *, coalesce(min(record_offset) FILTER (is_due) OVER log, max(record_offset) OVER log + 1) AS next_offset
    FROM (SELECT DISTINCT *, record_ts >= TIMESTAMP '2025-02-17' AS is_due FROM pooled)
    WINDOW log AS (PARTITION BY source_table, topic, partition_id)
)
SELECT source_table, topic, partition_id, next_offset, count(*) FILTER (record_offset >= next_offset) AS n_replayed,
       count(*) FILTER (record_offset >= next_offset AND is_due IS NOT TRUE) AS n_older
FROM marked GROUP BY ALL
"""

PARTITION_OFFSET_AUDIT = f"""
WITH {ALL_INPUTS_CTE}, steps AS (
    SELECT *, greatest(record_offset - lag(record_offset) OVER offsets - 1, 0) AS gap
    FROM pooled WINDOW offsets AS (PARTITION BY source_table, topic, partition_id ORDER BY record_offset)
)
SELECT source_table, topic, partition_id, count(*) AS n_rows, count(DISTINCT record_offset) AS n_offsets,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset, count(*) FILTER (gap > 0) AS n_gaps,
       max_offset - min_offset + 1 - n_offsets AS n_missing, max(gap) AS longest_gap
FROM steps GROUP BY 1, 2, 3
"""

CONSUMER_LAG = f"""
WITH {ALL_INPUTS_CTE}
SELECT consumer_group, topic, partition_id, next_offset,
       count(*) FILTER (record_offset >= next_offset) AS n_pending,
       coalesce(sum(octet_length(record_value)) FILTER (record_offset >= next_offset), 0)::BIGINT AS pending_bytes,
       min(record_ts) FILTER (record_offset >= next_offset) AS oldest_pending_ts, max(record_offset) AS last_offset
FROM consumer_offsets LEFT JOIN (SELECT DISTINCT * FROM pooled) USING (topic, partition_id) GROUP BY ALL
"""

SPLIT_KEY_AUDIT = f"""
WITH {ALL_INPUTS_CTE}, steps AS (
    SELECT *, partition_id != lag(partition_id) OVER (PARTITION BY source_table, key_text ORDER BY seq) AS switched,
           count(*) OVER (PARTITION BY source_table, key_text, partition_id) AS n_there
    FROM (SELECT DISTINCT source_table, key_text, seq, partition_id FROM pooled WHERE key_text IS NOT NULL)
)
SELECT source_table, key_text, count(DISTINCT partition_id) AS n_partitions, count(*) AS n_records,
       first(partition_id ORDER BY n_there DESC, partition_id) AS home_partition,
       count(*) FILTER (switched) AS n_switches
FROM steps GROUP BY ALL HAVING n_partitions > 1
"""

PARTITION_LOAD_REPORT = f"""
WITH {ALL_INPUTS_CTE}, counted AS (
    SELECT *, count(key_text) OVER (PARTITION BY source_table, topic, partition_id, key_text) AS n_of_key,
           count(*) OVER whole AS n_of_topic, count(DISTINCT partition_id) OVER whole AS n_partitions
    FROM (SELECT DISTINCT * FROM pooled) WINDOW whole AS (PARTITION BY source_table, topic)
)
SELECT source_table, topic, partition_id, count(*) AS n_records, count(DISTINCT key_text) AS n_keys,
       first(key_text ORDER BY n_of_key DESC, key_text) AS top_key, max(n_of_key) / n_records AS top_key_share,
       n_records * max(n_partitions) / max(n_of_topic) AS load_ratio
FROM counted GROUP BY 1, 2, 3
"""

RESEND_REPORT = f"""
WITH {ALL_INPUTS_CTE}, attempts AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, record_key, record_value, record_ts ORDER BY seq) AS attempt
    FROM (SELECT DISTINCT * FROM pooled)
)
SELECT source_table, record_ts::DATE AS event_date, count(*) FILTER (attempt = 1) AS n_messages,
       count(*) FILTER (attempt = 2) AS n_resent, count(*) FILTER (attempt > 1) AS n_resends,
       coalesce(sum(octet_length(record_value)) FILTER (attempt > 1), 0)::BIGINT AS resent_bytes
FROM attempts GROUP BY ALL
"""

TOPIC_FIELD_DRIFT = f"""
WITH {ALL_INPUTS_CTE}
SELECT source_table, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(field.type)
            WHEN field.type = 'DOUBLE' OR TRY_CAST(field.value AS BIGINT) IS NULL THEN 'number'
            ELSE 'integer' END AS json_kind,
       count(DISTINCT seq) AS n_records, min(seq) AS first_seq, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM (FROM pooled WHERE source_table NOT IN ('left_text_log', 'right_text_log')), json_each(object) AS field
GROUP BY 1, 2, 3
"""

WATERMARK_LOSS_REPORT = f"""
WITH {ALL_INPUTS_CTE}, timed AS (
    SELECT source_table, epoch_us(max(record_ts) OVER so_far) - epoch_us(record_ts) AS lateness
    FROM (SELECT DISTINCT * FROM pooled WHERE record_ts IS NOT NULL)
    WINDOW so_far AS (PARTITION BY source_table, topic, partition_id ORDER BY seq)
), cases AS (
    SELECT source_table, unnest([0, 60, 3600, 86400, 604800])::BIGINT AS delay_seconds
    FROM (SELECT unnest({list(JOB_INPUTS)}) AS source_table)
)
SELECT source_table, delay_seconds, count(lateness) AS n_records,
       count(*) FILTER (lateness > delay_seconds * 1000000) AS n_dropped,
       n_dropped / nullif(n_records, 0) AS dropped_share
FROM cases LEFT JOIN timed USING (source_table) GROUP BY 1, 2
"""

TRUE_DISTINCT_KEYS = f"""
WITH {ALL_INPUTS_CTE}, dated AS (
    SELECT DISTINCT source_table, record_ts::DATE AS event_date, key_text,
           min(record_ts::DATE) OVER (PARTITION BY source_table, key_text) AS since
    FROM pooled WHERE key_text IS NOT NULL AND record_ts IS NOT NULL
)
SELECT source_table, event_date, count(*) AS keys_on_day,
       sum(count(*) FILTER (since = event_date)) OVER (PARTITION BY source_table ORDER BY event_date) AS keys_to_date
FROM dated GROUP BY 1, 2
"""

TRUE_KEY_COUNTS = f"""
WITH {ALL_INPUTS_CTE}
SELECT source_table, key_text, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY source_table) AS total_rows
FROM pooled WHERE key_text IS NOT NULL GROUP BY 1, 2
"""

TRUE_ACTIVE_MEMBERS = f"""
WITH {SNAPSHOTS_CTE}
SELECT event_date,
       count(DISTINCT member_id) FILTER (record_ts::DATE = event_date) AS members_1d,
       count(DISTINCT member_id) FILTER (record_ts::DATE > event_date - 7) AS members_7d,
       count(DISTINCT member_id) AS members_28d
FROM (SELECT DISTINCT record_ts::DATE AS event_date FROM snapshots WHERE record_ts IS NOT NULL)
LEFT JOIN listings ON record_ts::DATE BETWEEN event_date - 27 AND event_date GROUP BY ALL
"""

TRUE_LATENESS = f"""
WITH {ALL_INPUTS_CTE}, timed AS (
    SELECT source_table, (epoch_us(max(record_ts) OVER so_far) - epoch_us(record_ts)) // 1000 AS lateness_ms
    FROM (SELECT DISTINCT * FROM pooled WHERE key_text IS NOT NULL)
    WINDOW so_far AS (PARTITION BY source_table, key_text ORDER BY seq)
)
SELECT source_table, list(lateness_ms ORDER BY lateness_ms) FROM timed WHERE lateness_ms > 0 GROUP BY ALL
"""

TRUE_JOIN_KEY_OVERLAP = f"""
WITH {ALL_INPUTS_CTE}, sides(join_name, l, r) AS (
    VALUES ('text', 'left_text_log', 'right_text_log'), ('product', 'factor_a_log', 'factor_b_log')
), keys AS (
    SELECT join_name, bool_or(source_table = l) AS on_left, bool_or(source_table = r) AS on_right
    FROM sides LEFT JOIN pooled ON source_table IN (l, r) AND key_text IS NOT NULL GROUP BY join_name, key_text
)
SELECT join_name, count(*) FILTER (on_left) AS left_keys, count(*) FILTER (on_right) AS right_keys,
       count(*) FILTER (on_left AND on_right) AS shared_keys
FROM keys GROUP BY ALL
"""
