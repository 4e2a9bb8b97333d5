"""Operators for upsert topics, where a value upserts its key's row and a null value (tombstone) deletes it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit, unix_micros

from keyloom.functions.json import RecordType
from keyloom.functions.text import quoted, decode_utf8
from keyloom.functions.time import micros
from keyloom.operators.latest import BY_ARRIVAL, latest_per_key
from keyloom.operators.records import REJECT_REASON, ValidatedRows, decode_json
from keyloom.plans.frames import checkpointed
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys
from keyloom.sources.tables import DELETED, KeyedTable


def decode_upserts(records: DataFrame, schema: str) -> ValidatedRows:
    """Decode records into ``key_text``, the fields of ``schema`` and ``is_deleted``. Null keys are rejected."""
    decoded_df = decode_json(records, RecordType(schema)).rows.withColumns(
        {
            DELETED: isnull("record_value"),
            REJECT_REASON: expr(f"nullif({REJECT_REASON}, 'null_value')"),
        }
    )
    return ValidatedRows(decoded_df, records.columns)


def get_latest_changes(changes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return latest_per_key(
        changes_df.select("key_text", *value_cols, "seq", DELETED),
        ["key_text"],
        BY_ARRIVAL,
    )


def apply_changes(changes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the table that results from applying the changes in arrival order."""
    return (
        get_latest_changes(changes_df, value_cols)
        .filter(f"NOT {DELETED}")
        .drop(DELETED)
    )


def build_changelog(
    changes_df: DataFrame, value_cols: Sequence[str], *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Classify each change as an ``insert``, ``update`` or ``delete``, with ``old_*`` and ``new_*`` values.

    Deleting a nonexistent key is a no-op and emits no row. Duplicate records are counted once.
    """
    row_sql = f"struct(NOT {DELETED} AS _live, {', '.join(map(quoted, value_cols))})"
    transitions_df = with_running_aggregates(
        changes_df.selectExpr("key_text", "seq", f"{row_sql} AS new"),
        ["key_text"],
        BY_ARRIVAL,
        {"old": RunningAggregate("last", "new", before=True)},
        hot_keys=hot_keys,
        distinct=True,
    )
    return transitions_df.filter("new._live OR old._live").selectExpr(
        "seq",
        "key_text",
        "CASE WHEN NOT new._live THEN 'delete' WHEN old._live THEN 'update' ELSE 'insert' END AS change_kind",
        *(
            f"{version}.{quoted(name)} AS {quoted(f'{version}_{name}')}"
            for version in ("old", "new")
            for name in value_cols
        ),
    )


def compact_topic(records: DataFrame, tombstone_retention: timedelta) -> DataFrame:
    """Keep the latest record for each key unchanged, dropping tombstones older than ``tombstone_retention``.

    The retention period gives consumers time to see a delete. Age is measured from the topic's latest timestamp
    rather than wall-clock time, so reruns are deterministic. Tombstones without a timestamp are retained.
    """
    keyed_df = records.withColumn("_key", decode_utf8("record_key"))
    latest_df = latest_per_key(keyed_df, ["_key"], BY_ARRIVAL).drop("_key")
    max_ts = records.agg(F.max(unix_micros("record_ts"))).scalar()
    is_expired = isnull("record_value") & (
        max_ts - unix_micros("record_ts") > micros(tombstone_retention)
    )
    return latest_df.filter(~coalesce(is_expired, lit(False)))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if any key is null or duplicated."""
    has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in keys)
    counts_df = df.groupBy(*keys).agg(expr("count(*) AS n_rows"))
    violation = counts_df.filter(f"n_rows > 1 OR {has_null}").first()
    if violation is not None:
        raise ValueError(
            f"Keys must be unique and not null, but found {violation.asDict()}"
        )


def merge_into(table: KeyedTable, source_df: DataFrame) -> None:
    """Upsert ``source_df`` into the table: insert new keys, update matched keys and keep all other rows.

    The table's ``merge_action`` column records what this merge did to each row: ``inserted``,
    ``updated``, ``unchanged`` or ``kept``. The table is updated atomically.
    """
    source_df = checkpointed(source_df)
    check_primary_key(source_df, table.keys)
    row_sql = f"struct({', '.join(quoted(name) for name in source_df.columns if name not in table.keys)})"
    keys = [quoted(name) for name in table.keys]
    existing_df = table.lookup(source_df.sparkSession)
    target_df = (source_df.limit(0) if existing_df is None else existing_df).selectExpr(
        *keys, f"{row_sql} AS _old"
    )
    joined_df = target_df.join(
        source_df.selectExpr(*keys, f"{row_sql} AS _new"), table.keys, "full"
    )
    action_sql = """CASE
        WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'kept'
        WHEN _old <=> _new THEN 'unchanged' ELSE 'updated' END"""
    merged_df = joined_df.selectExpr(
        *keys, "coalesce(_new, _old) AS _row", f"{action_sql} AS merge_action"
    )
    table.replace(merged_df.selectExpr(*keys, "_row.*", "merge_action"))
