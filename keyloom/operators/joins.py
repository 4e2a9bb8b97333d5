"""Joins of two keyed logs on their latest values.

"Latest" has two meanings. The latest-value join pairs a record with the other side's latest by
*arrival order*. The latest-table join pairs both sides' latest by *event time*, so a late record
has no effect. Neither is a relational join of the logs, which would pair all records of a key:
both sides are unioned and scanned once, in order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from keyloom.functions.text import quoted
from keyloom.operators.latest import BY_ARRIVAL, BY_EVENT_TIME, latest_per_key
from keyloom.plans.frames import union_all
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys
from keyloom.streaming import state_store

Combiner = Callable[[Column, Column], Mapping[str, Column]]
"""Takes the left and right rows as structs, always in that order, and returns named result columns."""

SIDES = ("left", "right")
HAS_BOTH_SIDES = "`left` IS NOT NULL AND `right` IS NOT NULL"

ARRIVAL_SEQ = "(2 * seq + IF(side = 'left', 0, 1))"
"""SQL expression for a sequence number that orders arrivals across both sides, even when ``seq`` ties."""


def interleave(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: Sequence[str] = BY_ARRIVAL,
) -> DataFrame:
    """Union two logs into one arrival log, dropping rows with null join keys, which never match.

    Each row has the ``on`` and ``order`` columns, its ``side``, and all its non-key columns in
    the ``left`` or ``right`` struct. The other struct is null. Sorting by ``side`` puts left first.
    """

    def tag_with_side(df: DataFrame, side: str) -> DataFrame:
        payload = ", ".join(quoted(name) for name in df.columns if name not in on)
        return df.selectExpr(
            *map(quoted, [*on, *order]),
            f"'{side}' AS side",
            f"struct({payload}) AS `{side}`",
        )

    has_key = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in on)
    return union_all(
        [tag_with_side(left, "left"), tag_with_side(right, "right")]
    ).filter(has_key)


def with_last_arrived(
    arrivals: DataFrame,
    on: Sequence[str],
    order: Sequence[str] = ("seq", "side"),
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Forward-fill each row's null side with that side's last preceding record, if any. Duplicates count once.

    ``drop_repeats`` applies only to streams; see :func:`~keyloom.operators.keyed.apply_keyed`.
    """
    if arrivals.isStreaming:
        return state_store.with_join_state(
            arrivals, on, order, drop_repeats=drop_repeats
        )
    aggregates = {side: RunningAggregate("last", quoted(side)) for side in SIDES}
    return with_running_aggregates(
        arrivals,
        on,
        order,
        aggregates,
        earlier=earlier,
        hot_keys=hot_keys,
        distinct=True,
    )


def get_latest_pair_changes(
    arrivals: DataFrame,
    on: Sequence[str],
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Emit the latest pair by event time whenever an arrival updates it, once both sides have a record.

    ``drop_repeats`` applies only to streams; see :func:`~keyloom.operators.keyed.apply_keyed`.
    """
    order = ("seq", "side")
    if arrivals.isStreaming:
        latest_pairs = state_store.with_join_state(
            arrivals, on, order, BY_EVENT_TIME, drop_repeats=drop_repeats
        )
    else:
        aggregates = {
            side: RunningAggregate("max", quoted(side), by=BY_EVENT_TIME)
            for side in SIDES
        }
        latest_pairs = with_running_aggregates(
            arrivals,
            on,
            order,
            aggregates,
            earlier=earlier,
            hot_keys=hot_keys,
            distinct=True,
        )
    return latest_pairs.filter(
        f"{HAS_BOTH_SIDES} AND seq = IF(side = 'left', `left`.seq, `right`.seq)"
    )


def latest_value_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: Sequence[str] = BY_ARRIVAL,
    *,
    tie_break: Sequence[str] = (),
    combine: Combiner | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each record to the other side's last preceding record with the same key, in batch or streaming mode.

    Records can match repeatedly and never expire. Arrival order is ``order``, then left before right,
    then ``tie_break``. The output has the schema of :func:`interleave` with both structs populated;
    ``combine``, if given, replaces the structs with the columns it returns.
    """
    arrivals = interleave(left, right, on, [*order, *tie_break])
    pairs = with_last_arrived(
        arrivals, on, [*order, "side", *tie_break], hot_keys=hot_keys
    ).filter(HAS_BOTH_SIDES)
    return _apply_combiner(pairs, combine)


def latest_table_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: Sequence[str] = BY_EVENT_TIME,
    *,
    combine: Combiner | None = None,
) -> DataFrame:
    """Join each side's latest row by ``order``, returning one row per key present on both sides.

    A single aggregation selects both rows, so this also supports streaming in update mode.
    """
    latest_row_exprs = [max_row_for_side(side, order).alias(side) for side in SIDES]
    return _apply_combiner(
        interleave(left, right, on, order)
        .groupBy(*on)
        .agg(*latest_row_exprs)
        .filter(HAS_BOTH_SIDES),
        combine,
    )


def latest_table_join_changes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    combine: Combiner | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the changelog of :func:`latest_table_join` as records arrive, in batch or streaming mode.

    Both sides require ``seq`` and ``record_ts``. ``seq`` and ``side`` identify the record that triggered each update.
    """
    return _apply_combiner(
        get_latest_pair_changes(interleave(left, right, on), on, hot_keys=hot_keys),
        combine,
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each left record to the latest right record as of its ``record_ts``, regardless of arrival order.

    The output has the join key and the ``left`` and ``right`` structs. A null timestamp never matches.
    """
    arrivals = interleave(
        left, right.filter("record_ts IS NOT NULL"), on, BY_EVENT_TIME
    )
    matched = with_running_aggregates(
        arrivals.withColumn("_turn", expr("IF(side = 'right', 0, 1)")),
        on,
        ["record_ts", "_turn", "seq"],
        {"right": RunningAggregate("last", "`right`")},
        hot_keys=hot_keys,
        distinct=True,
    )
    return matched.filter("_turn = 1").select(*on, *SIDES)


def max_row_for_side(side: str, order: Sequence[str] = BY_EVENT_TIME) -> Column:
    """Return an aggregate expression for one side's latest row by ``order``, or null if that side has no rows."""
    return expr(
        f"max_by(`{side}`, IF(side = '{side}', struct({', '.join(map(quoted, order))}), NULL))"
    )


def get_latest_per_side(
    arrivals: DataFrame, on: Sequence[str], order: Sequence[str] = BY_ARRIVAL
) -> DataFrame:
    """Return the latest record per key and side. Only these can still match future arrivals."""
    return latest_per_key(arrivals, [*on, "side"], order)


def _apply_combiner(pairs: DataFrame, combine: Combiner | None) -> DataFrame:
    if combine is None:
        return pairs
    result_columns = combine(col("left"), col("right"))
    return pairs.withColumns(dict(result_columns)).drop(
        *(side for side in SIDES if side not in result_columns)
    )
