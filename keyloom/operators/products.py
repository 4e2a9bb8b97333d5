"""Operators for the numeric topics: sum operands, and join and multiply two factors per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from keyloom.functions.json import RecordType
from keyloom.functions.numbers import checked_product, checked_sum
from keyloom.operators import joins
from keyloom.operators.records import ValidatedRows, as_table, decode_json
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys

OPERANDS_SCHEMA = "a BIGINT, b BIGINT"
FACTOR_A_SCHEMA = "a BIGINT"
FACTOR_B_SCHEMA = "b BIGINT"
PRODUCT_SCHEMA = "product BIGINT"
JOIN_KEYS = ("key_text",)


def decode_operands(records: DataFrame) -> ValidatedRows:
    """Decode records into a nullable ``key_text`` and the operands ``a`` and ``b``."""
    return as_table(records, OPERANDS_SCHEMA)


def decode_factor_a(records: DataFrame) -> ValidatedRows:
    """Decode records into a non-null ``key_text`` and the first factor ``a``."""
    return decode_json(records, RecordType(FACTOR_A_SCHEMA))


def decode_factor_b(records: DataFrame) -> ValidatedRows:
    """Decode records into a non-null ``key_text`` and the second factor ``b``."""
    return decode_json(records, RecordType(FACTOR_B_SCHEMA))


def select_factor_columns(decoded: DataFrame, factor_column: str) -> DataFrame:
    """Select the join keys, ordering columns and factor column used by the joins."""
    return decoded.select(*JOIN_KEYS, "seq", "record_ts", factor_column)


def decode_valid_factors(
    a_records: DataFrame, b_records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decode both factor topics, drop invalid records, and apply :func:`select_factor_columns`."""
    return select_factor_columns(
        decode_factor_a(a_records).accepted, "a"
    ), select_factor_columns(decode_factor_b(b_records).accepted, "b")


def with_sum(operands: DataFrame, strict: bool = False) -> DataFrame:
    """Add the computed column ``c = a + b``."""
    return operands.withColumn("c", checked_sum("a", "b", strict))


def multiply(left: Column, right: Column) -> dict[str, Column]:
    """Return columns for both factors, their source sequence numbers, and their product."""
    a, b = left["a"], right["b"]
    return {
        "a": a,
        "a_seq": left["seq"],
        "b": b,
        "b_seq": right["seq"],
        "product": checked_product(a, b),
    }


def with_factor_side(df: DataFrame) -> DataFrame:
    """Relabel the ``side`` column of joined factors from left and right to ``a`` and ``b``."""
    return df.withColumn("side", expr("IF(side = 'left', 'a', 'b')"))


def current_products(a_df: DataFrame, b_df: DataFrame) -> DataFrame:
    """Multiply the latest factors for each key present in both inputs."""
    return joins.latest_table_join(a_df, b_df, JOIN_KEYS, combine=multiply)


def product_changes(
    a_df: DataFrame, b_df: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the changelog of :func:`current_products`, numbered per key in ``change_no``."""
    changes = joins.latest_table_join_changes(
        a_df, b_df, JOIN_KEYS, combine=multiply, hot_keys=hot_keys
    )
    numbered = with_running_aggregates(
        changes,
        JOIN_KEYS,
        ["seq", "side"],
        {"change_no": RunningAggregate("sum", "1L")},
        hot_keys=hot_keys,
    )
    return with_factor_side(numbered)


def product_intervals(
    a_df: DataFrame, b_df: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the event-time validity intervals, ``valid_from`` to ``valid_to``, of each key's product.

    Late records take effect at their event time. Records without a timestamp are skipped.
    """
    events = joins.interleave(a_df, b_df, JOIN_KEYS, ["record_ts"]).filter(
        "record_ts IS NOT NULL"
    )
    latest_per_timestamp = events.groupBy(*JOIN_KEYS, "record_ts").agg(
        expr("max_by(struct(`left`.a), `left`.seq) AS new_a"),
        expr("max_by(struct(`right`.b), `right`.seq) AS new_b"),
    )
    aggregates = {
        "a": RunningAggregate("last", "new_a"),
        "b": RunningAggregate("last", "new_b"),
        "old_a": RunningAggregate("last", "new_a", before=True),
        "old_b": RunningAggregate("last", "new_b", before=True),
    }
    forward_filled = with_running_aggregates(
        latest_per_timestamp, JOIN_KEYS, ["record_ts"], aggregates, hot_keys=hot_keys
    )
    products = forward_filled.filter("a IS NOT NULL AND b IS NOT NULL").withColumns(
        {
            "product": checked_product("a.a", "b.b"),
            "old_product": checked_product("old_a.a", "old_b.b"),
        }
    )
    interval_starts = products.filter(
        "old_a IS NULL OR old_b IS NULL OR NOT product <=> old_product"
    )
    intervals = with_running_aggregates(
        interval_starts.selectExpr(*JOIN_KEYS, "record_ts AS valid_from", "product"),
        JOIN_KEYS,
        ["valid_from"],
        {"valid_to": RunningAggregate("last", "valid_from", before=True)},
        hot_keys=hot_keys,
        descending=True,
    )
    return intervals.select(*JOIN_KEYS, "valid_from", "valid_to", "product")
