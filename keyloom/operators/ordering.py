"""Event-time progress, lateness, message deduplication, and ordering for records without an arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, min_by, struct, unix_micros

from keyloom.operators.records import OUTPUT_SEQ
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys, find_hot_keys

PARTITION = ("topic", "partition_id")


def with_prior_max_timestamp(
    records: DataFrame,
    keys: Sequence[str] = PARTITION,
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``newest_before``, the maximum timestamp among earlier arrivals with the same keys.

    This acts as a zero-delay watermark that does not drop late records: ``is_late`` and
    ``lateness_micros`` indicate whether and by how much a record lags it. Duplicates are dropped.

    A topic has few partitions, so at scale all of them are hot keys. Slice boundaries and per-slice
    maxima are computed from the narrow columns only, so payloads are shuffled once.
    """
    aggregates = {"newest_before": RunningAggregate("max", "record_ts", before=True)}
    with_prior_max = with_running_aggregates(
        records,
        keys,
        ["seq"],
        aggregates,
        earlier=earlier,
        hot_keys=hot_keys,
        distinct=True,
        stored=True,
    )
    return with_prior_max.selectExpr(
        "*",
        "(record_ts < newest_before) IS TRUE AS is_late",
        "greatest(unix_micros(newest_before) - unix_micros(record_ts), 0) AS lateness_micros",
    )


def message_id() -> Column:
    """Return the ``message_id`` column, the deduplication key for resent records.

    Records are the same message if their key bytes, value bytes and timestamp match under null-safe equality.
    The id is a SHA-256 digest of these three fields, so tracking a message takes 32 bytes.
    """
    field_exprs = [
        "sha2(record_key, 256)",
        "sha2(record_value, 256)",
        "CAST(unix_micros(record_ts) AS STRING)",
    ]
    concat_args = ", ".join(f"coalesce({expr}, '')" for expr in field_exprs)
    return F.expr(f"unhex(sha2(concat_ws('/', {concat_args}), 256)) AS message_id")


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Keep the first record of each message and add its :func:`message_id`."""
    first_records = records.groupBy(message_id()).agg(
        min_by(struct(*records.columns), "seq").alias("first")
    )
    return first_records.select("first.*", "message_id")


def with_replay_rank(
    records: DataFrame,
    keys: Sequence[str],
    source_columns: Sequence[str],
    position_columns: Sequence[str],
) -> DataFrame:
    """Merge each key's sources by time into a deterministic order, preserving the order within each source.

    A source, such as a topic or a partition, is ordered by ``position_columns``. A record's ``effective_ts``
    is the running maximum timestamp in its source, so a late record never sorts before an earlier one.
    ``replay_rank`` numbers a key's records from 1 by that time, then source, then position.
    ``source_columns`` should be integer columns. Duplicates are dropped.
    """
    hot_keys = find_hot_keys(records, keys)
    hot_sources = (
        find_hot_keys(records, [*keys, *source_columns]) if hot_keys else HotKeys()
    )
    effective_ts_aggregate = {"effective_ts": RunningAggregate("max", "record_ts")}
    with_effective_ts = with_running_aggregates(
        records,
        [*keys, *source_columns],
        position_columns,
        effective_ts_aggregate,
        hot_keys=hot_sources,
        distinct=True,
    )
    rank_aggregate = {"replay_rank": RunningAggregate("sum", "1L")}
    return with_running_aggregates(
        with_effective_ts,
        keys,
        ["effective_ts", *source_columns, *position_columns],
        rank_aggregate,
        hot_keys=hot_keys,
    )


def with_output_seq(
    df: DataFrame,
    order: Sequence[str],
    start: int,
    count_expr: str = "1L",
    hot_keys: HotKeys | None = None,
    *,
    stored: bool = False,
) -> DataFrame:
    """Assign output sequence numbers in ``order``, beginning at ``start``.

    A row that expands to ``count_expr`` output records gets the sequence number of the first.
    """
    cumulative_counts = with_running_aggregates(
        df,
        [],
        order,
        {OUTPUT_SEQ: RunningAggregate("sum", count_expr)},
        hot_keys=hot_keys,
        stored=stored,
    )
    return cumulative_counts.withColumn(
        OUTPUT_SEQ, F.expr(f"{start} + {OUTPUT_SEQ} - {count_expr}")
    )


def with_robust_event_clock(
    records: DataFrame,
    order: Sequence[str],
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add an event-time ``clock``, in microseconds, that tolerates up to two consecutive outlier timestamps.

    The clock is the running maximum of the minimum of three consecutive non-null ``record_ts`` values, and is null
    until there are three. Duplicates are dropped. To resume from a result, pass its :func:`clock_state` as ``earlier``.
    """
    df = records.withColumns(
        {"stamp": unix_micros("record_ts"), "clock": lit(None).cast("long")}
    )
    aggregates = {
        "stamp_before": RunningAggregate("last", "stamp", before=True),
        "pair_before": RunningAggregate(
            "last", _strict_least_sql("stamp", "stamp_before"), before=True
        ),
        "clock": RunningAggregate(
            "max", f"greatest(clock, {_strict_least_sql('stamp', 'pair_before')})"
        ),
    }
    hot_keys = find_hot_keys(df, []) if hot_keys is None else hot_keys
    for name, aggregate in aggregates.items():
        df = with_running_aggregates(
            df,
            [],
            order,
            {name: aggregate},
            earlier=earlier,
            hot_keys=hot_keys,
            distinct=True,
        )
    return df


def clock_state(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the last timestamped row of :func:`with_robust_event_clock`, if any, for resuming the clock."""
    return df.filter("stamp IS NOT NULL").orderBy(*map(desc, order)).limit(1)


def _strict_least_sql(left: str, right: str) -> str:
    return f"CASE WHEN {left} <= {right} THEN {left} WHEN {right} < {left} THEN {right} END"
