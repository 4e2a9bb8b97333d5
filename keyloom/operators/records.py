"""Decode raw records into typed rows and encode them back, separating out invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    format_string,
    from_json,
    inline,
    isnotnull,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import AtomicType

from keyloom.functions.json import (
    RecordType,
    bind_json,
    to_compact_json,
    to_scalar_json,
)
from keyloom.functions.text import has_invalid_utf8, quoted, decode_utf8
from keyloom.plans.frames import union_all
from keyloom.plans.slices import HotKeys, find_hot_keys

REJECT_REASON = "reject_reason"

CAUSE_SEQ = "cause_seq"
"""Output column holding the ``seq`` of the input record that produced the output record."""

OUTPUT_SEQ = "own_seq"
"""Optional column that supplies the ``seq`` of a row's output record."""

_OUTPUT_PARTITIONS = 12


@dataclass(frozen=True)
class ValidatedRows:
    """All input rows, each with either its result or a reject reason.

    Attributes:
        rows: The input columns, the result columns and ``reject_reason``, which is null for valid rows.
        input_columns: The input column names.
    """

    rows: DataFrame
    input_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)

    @property
    def rejected(self) -> DataFrame:
        """The rows that failed validation, with their original columns and reject reason."""
        return self.rows.filter(f"{REJECT_REASON} IS NOT NULL").select(
            *self.input_columns, REJECT_REASON
        )

    def without_accepted_values(self) -> ValidatedRows:
        """Return a copy that keeps the raw value only for rejected records, which halves storage."""
        value = expr(f"IF({REJECT_REASON} IS NULL, NULL, record_value)")
        return ValidatedRows(
            self.rows.withColumn("record_value", value), self.input_columns
        )

    def strict(self) -> ValidatedRows:
        """Return a copy that fails the query when a rejected record is evaluated."""
        message = format_string(
            "Unreadable record in topic %s, partition %d, offset %d: %s",
            "topic",
            "partition_id",
            "record_offset",
            REJECT_REASON,
        )
        raise_on_reject = when(isnotnull(REJECT_REASON), raise_error(message)).cast(
            "string"
        )
        return ValidatedRows(
            self.rows.withColumn(REJECT_REASON, raise_on_reject), self.input_columns
        )


def find_hot_record_keys(*topics: DataFrame) -> HotKeys:
    """Find hot keys in raw records, for operators that partition by the decoded key.

    Only the key column is read. Otherwise the operators would decode every value to detect hot keys.
    """
    return find_hot_keys(
        union_all(topics).select(decode_utf8("record_key").alias("key")), ["key"]
    )


def decode_text(records: DataFrame, *, require_key: bool = True) -> ValidatedRows:
    """Decode keys and values as UTF-8 into ``key_text`` and ``value_text``.

    ``repaired`` flags records that contained invalid UTF-8. The reject reasons are ``null_key`` and
    ``null_value``.
    """
    decoded_df = records.withColumns(
        {
            "key_text": decode_utf8("record_key"),
            "value_text": decode_utf8("record_value"),
            "repaired": has_invalid_utf8("record_key")
            | has_invalid_utf8("record_value"),
            REJECT_REASON: expr(_null_reject_reason_sql(require_key)),
        }
    )
    return ValidatedRows(decoded_df, records.columns)


def decode_json(
    records: DataFrame,
    record_type: RecordType,
    *,
    key: str = "key_text",
    require_key: bool = True,
) -> ValidatedRows:
    """Decode the key as UTF-8 into the column ``key``, and parse the JSON value as ``record_type``.

    The reject reasons are ``null_key``, ``null_value`` and those of :func:`bind_json`, in order of precedence.
    """
    keyed_df = records.withColumn(key, decode_utf8("record_key"))
    parsed_df = bind_json(
        keyed_df, decode_utf8("record_value"), record_type, REJECT_REASON
    )
    decoded_df = parsed_df.withColumn(
        REJECT_REASON,
        expr(f"coalesce({_null_reject_reason_sql(require_key)}, {REJECT_REASON})"),
    )
    return ValidatedRows(decoded_df, records.columns)


def as_table(
    records: DataFrame,
    schema: str,
    *,
    key: str = "key_text",
    metadata: Mapping[str, str] | None = None,
    strict: bool = False,
    require_key: bool = False,
) -> ValidatedRows:
    """Expose a JSON topic as a typed table with the raw key (nullable by default) and the declared fields.

    Args:
        schema: The value schema as a DDL string. Undeclared fields are ignored.
        metadata: Extra columns, as a mapping from output name to source record column, such as
            ``{"event_time": "record_ts"}``.
        strict: Whether a malformed record fails the query instead of being rejected.
    """
    decoded = decode_json(records, RecordType(schema), key=key, require_key=require_key)
    metadata_cols = {name: col(source) for name, source in (metadata or {}).items()}
    table = ValidatedRows(decoded.rows.withColumns(metadata_cols), records.columns)
    return table.strict() if strict else table


def encode_json(
    df: DataFrame, key: str, value: str | Sequence[str], *, require_key: bool = True
) -> ValidatedRows:
    """Add ``record_key``, ``record_value`` and the write timestamp ``record_ts`` to each row.

    Args:
        key: The column whose string value becomes the record key.
        value: A single column to serialize directly, so a string becomes a quoted JSON string, or a list
            of columns to serialize as one JSON object, which may include the key.
    """
    if not isinstance(value, str):
        json_col = to_compact_json(struct(*value))
        null_value_sql = "false"
    elif isinstance(df.schema[value].dataType, AtomicType):
        json_col = to_scalar_json(col(value))
        null_value_sql = f"{quoted(value)} IS NULL"
    else:
        json_col = to_compact_json(value)
        null_value_sql = f"{quoted(value)} IS NULL"
    encoded_df = df.withColumns(
        {
            "record_ts": current_timestamp(),
            "record_key": expr(f"CAST(CAST({quoted(key)} AS STRING) AS BINARY)"),
            "record_value": json_col.cast("binary"),
            REJECT_REASON: expr(
                _null_reject_reason_sql(require_key, quoted(key), null_value_sql)
            ),
        }
    )
    return ValidatedRows(encoded_df, df.columns)


def to_records(
    df: DataFrame, key: str, value: str | Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Encode every row with :func:`encode_json` and return only the record columns.

    ``keep`` lists extra columns to pass through, such as the ``seq`` of the originating input record.
    """
    encoded_df = encode_json(df, key, value, require_key=False).rows
    return encoded_df.select(*keep, "record_ts", "record_key", "record_value")


def assign_record_positions(records: DataFrame, seq_sql: str = OUTPUT_SEQ) -> DataFrame:
    """Assign a new ``seq``, partition and offset to output records so that downstream jobs can consume them.

    ``seq_sql`` is a SQL expression for a unique number that increases in record order. It is also used as the
    offset, so offsets have gaps. Records with the same key go to the same partition. An existing ``seq``
    column is preserved as ``cause_seq``.
    """
    lineage_cols = {CAUSE_SEQ: col("seq")} if "seq" in records.columns else {}
    partition = expr(
        f"pmod(IF(record_key IS NULL, {seq_sql}, xxhash64(record_key)), {_OUTPUT_PARTITIONS})"
    )
    position_cols = {
        "seq": expr(seq_sql),
        "partition_id": partition,
        "record_offset": expr(seq_sql),
    }
    return records.withColumns(lineage_cols | position_cols).drop(OUTPUT_SEQ)


def restore_cause_seq(records: DataFrame) -> DataFrame:
    """Restore the input ``seq`` that :func:`assign_record_positions` saved as ``cause_seq``, if present."""
    return (
        records.withColumn("seq", col(CAUSE_SEQ)).drop(CAUSE_SEQ)
        if CAUSE_SEQ in records.columns
        else records
    )


def from_records(
    records: DataFrame, schema: str, *, key: str = "key_text", keep: Sequence[str] = ()
) -> DataFrame:
    """Decode JSON objects written by :func:`to_records`, failing fast on malformed values."""
    fields = from_json(col("record_value").cast("string"), schema, {"mode": "FAILFAST"})
    return records.select(
        *keep, decode_utf8("record_key").alias(key), inline(array(fields))
    )


def _null_reject_reason_sql(
    require_key: bool,
    key: str = "record_key",
    null_value_sql: str = "record_value IS NULL",
) -> str:
    null_key_sql = f"{key} IS NULL" if require_key else "false"
    return f"CASE WHEN {null_key_sql} THEN 'null_key' WHEN {null_value_sql} THEN 'null_value' END"
