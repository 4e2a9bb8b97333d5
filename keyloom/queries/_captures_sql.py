"""DuckDB common table expressions that decode the captured topics.

DuckDB's JSON parser differs from the library's on duplicate fields, trailing text and trailing commas.
Those cases are covered by the decoder tests.
"""

from __future__ import annotations

from keyloom.queries._captures import JOB_INPUTS

# Matches one hex-encoded UTF-8 character, truncated sequence or invalid byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}{{0,2}}|.."
)

NEWEST_FIRST = "record_ts DESC NULLS LAST, seq DESC"


def text(column: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    byte_sequences = f"regexp_extract_all(hex({column}), '{_UTF8_SEQUENCE}')"
    decoded_chars = f"list_transform({byte_sequences}, lambda unit: coalesce(try(decode(unhex(unit))), chr(65533)))"
    return f"coalesce(try(decode({column})), array_to_string({decoded_chars}, ''))"


def checked(left: str, operator: str, right: str) -> str:
    """Return SQL for 64-bit arithmetic that evaluates to null on overflow."""
    return f"TRY_CAST({left}::HUGEINT {operator} {right} AS BIGINT)"


def records(table: str) -> str:
    """Return a subquery of a topic's rows with key and value as text, and the value as a JSON ``object``."""
    return f"""(
        SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS object FROM (
            SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts), '{table}' AS source_table,
                   {text("record_key")} AS key_text, {text("record_value")} AS value_text
            FROM {table}))"""


def integer_fields_condition(*fields: str) -> str:
    """Return a SQL predicate checking that each given field of ``object`` is a 64-bit integer, null or missing."""
    return " AND ".join(
        f"(coalesce(json_type(object, '$.{name}'), 'NULL') = 'NULL' OR {integer(name)} IS NOT NULL)"
        for name in fields
    )


def integer(field: str) -> str:
    """Return SQL that extracts a field of ``object``, or null if it is not a 64-bit integer."""
    is_integer = f"json_type(object, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string(object, '$.{field}') AS BIGINT) END"


def numbers(table: str, *fields: str) -> str:
    """Return a subquery of a numeric topic's valid rows, with the given fields extracted as columns."""
    columns = ", ".join(f"{integer(name)} AS {name}" for name in fields)
    return f"(SELECT *, {columns} FROM {records(table)} WHERE object IS NOT NULL AND {integer_fields_condition(*fields)})"


ALL_INPUTS_CTE = f"pooled AS ({' UNION ALL '.join(f'FROM {records(table)}' for table in JOB_INPUTS)})"

OPERANDS_CTE = f"operands AS (SELECT *, {checked('a', '+', 'b')} AS c FROM {numbers('operand_log', 'a', 'b')})"

TEXTS_CTE = f"""
text_rows AS (
    SELECT 'left' AS side, * FROM {records("left_text_log")}
    UNION ALL SELECT 'right', * FROM {records("right_text_log")}
), texts AS (
    SELECT DISTINCT side, seq, record_ts, key_text, value_text FROM text_rows
    WHERE key_text IS NOT NULL AND value_text IS NOT NULL
)"""

FACTORS_CTE = f"""
factors AS (
    FROM (SELECT 'a' AS side, seq, record_ts, key_text, a AS number FROM {numbers("factor_a_log", "a")}
          UNION SELECT 'b', seq, record_ts, key_text, b FROM {numbers("factor_b_log", "b")})
    WHERE key_text IS NOT NULL
), newest_factors AS (
    FROM factors QUALIFY row_number() OVER (PARTITION BY key_text, side ORDER BY {NEWEST_FIRST}) = 1
), products AS (
    SELECT key_text, x.number AS a, x.seq AS a_seq, y.number AS b, y.seq AS b_seq,
           {checked("x.number", "*", "y.number")} AS product, greatest(x.record_ts, y.record_ts) AS changed_at
    FROM newest_factors x JOIN newest_factors y USING (key_text) WHERE x.side = 'a' AND y.side = 'b'
)"""

UPSERTS_CTE = f"""
upserts AS (
    FROM (SELECT seq, key_text, product, true AS live FROM {numbers("upsert_log", "product")}
          UNION SELECT seq, key_text, NULL, false FROM {records("upsert_log")} WHERE record_value IS NULL)
    WHERE key_text IS NOT NULL
), upserted AS (
    FROM upserts QUALIFY seq = max(seq) OVER (PARTITION BY key_text) AND live
)"""

SNAPSHOTS_CTE = f"""
family_rows AS (
    SELECT *, key_text AS family_id,
           CASE WHEN record_key IS NULL THEN 'null_key'
                WHEN record_value IS NULL THEN 'null_value'
                WHEN object IS NULL THEN 'not_object'
                WHEN NOT list_has_all(['familyMemberRefs'], json_keys(object)) THEN 'unknown_field'
                WHEN coalesce(json_type(object, '$.familyMemberRefs'), 'NULL') = 'NULL' THEN 'missing_members'
                WHEN json_type(object, '$.familyMemberRefs') != 'ARRAY'
                  OR list_has_any(json_type(object, '$.familyMemberRefs[*]'), ['NULL', 'ARRAY', 'OBJECT'])
                THEN 'bad_members' END AS reject_reason,
           CASE WHEN reject_reason IS NULL
                THEN list_sort(list_distinct(json_extract_string(object, '$.familyMemberRefs[*]'))) END AS members
    FROM {records("family_log")}
), snapshots AS MATERIALIZED (
    SELECT DISTINCT family_id, seq, record_ts, members FROM family_rows WHERE reject_reason IS NULL
), listings AS (
    SELECT *, unnest(members) AS member_id FROM snapshots
), current_sets AS (
    FROM snapshots QUALIFY row_number() OVER (PARTITION BY family_id ORDER BY {NEWEST_FIRST}) = 1
), memberships AS (
    SELECT *, unnest(members) AS member_id FROM current_sets
)"""
