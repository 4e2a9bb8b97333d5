"""Per-key running aggregates that stay parallel under heavy key skew.

The result is equivalent to a window from unbounded preceding to the current row. Hot keys are split
into slices, each slice is pre-aggregated with a ``groupBy``, and the aggregate of all preceding slices
is prepended to each slice's window as one extra row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from keyloom.plans.frames import union_all
from keyloom.plans.slices import SLICE, WHOLE, HotKeys, slice_hot_keys

_IS_INPUT_ROW = "_own"
_COPY = "_copy"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows: first non-null, last non-null, max or sum.

    Attributes:
        value: The SQL expression to aggregate.
        before: Whether to exclude the current row.
        by: The fields to compare when taking the max of a struct. Its other fields may have any type.
    """

    kind: Literal["first", "last", "max", "sum"]
    value: str
    before: bool = False
    by: Sequence[str] = ()

    def combine(self, values: Column) -> Column:
        """Return the aggregate expression for ``values``, which must be evaluated in row order."""
        if self.kind == "first":
            return first(values, ignorenulls=True)
        if self.kind == "last":
            return last(values, ignorenulls=True)
        if self.kind == "sum":
            return F.sum(values)
        if self.by:
            return max_by(
                values,
                when(isnotnull(values), struct(*(values[name] for name in self.by))),
            )
        return F.max(values)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    distinct: bool = False,
    descending: bool = False,
    stored: bool = False,
    weight: int = 1,
) -> DataFrame:
    """Add or replace ``columns`` with running aggregates partitioned by ``keys`` and sorted by ``order``.

    Args:
        order: Sort columns that uniquely identify a row within a key. Nulls sort lowest.
        earlier: Rows that precede all of ``df``, such as the saved state of a streaming job.
            They contribute to the aggregates but are not returned.
        hot_keys: The keys to split into slices, if already known.
        distinct: Whether to deduplicate rows on ``keys`` and ``order``.
        descending: Whether to reverse the sort order, so that aggregates cover the following rows.
        stored: Whether ``df`` is cheap to rescan by column, as files and caches are. Hot-key rows
            are then shuffled only once, unless they must be deduplicated before a sum.
        weight: Row count multiplier for task sizing, for when the same tasks later expand each row.
    """
    dedupe_first = distinct and any(agg.kind == "sum" for agg in columns.values())
    slices = slice_hot_keys(
        df,
        keys,
        order,
        hot_keys,
        distinct=distinct,
        descending=descending,
        stored=stored and not dedupe_first,
    )
    values = {name: expr(agg.value) for name, agg in columns.items()}
    carry_cols = {_carry_column_name(name): value for name, value in values.items()}

    if earlier is not None:
        earlier = earlier.withColumns({**carry_cols, SLICE: lit(WHOLE)}).select(
            *keys, SLICE, *order, *carry_cols
        )
    prefix_df = None
    if slices.cut is not None:
        history_df = union_all(
            [slices.cut.withColumns(carry_cols), slices.of_hot_keys(earlier)]
        )
        prefix_df = _slice_prefix_aggregates(
            history_df, keys, order, columns, descending
        )
    if earlier is not None or prefix_df is not None:
        values = {
            name: when(col(_IS_INPUT_ROW), value).otherwise(
                col(_carry_column_name(name))
            )
            for name, value in values.items()
        }

    shuffled_df = slices.shuffled(
        union_all(
            [slices.rows.withColumn(_IS_INPUT_ROW, lit(True)), earlier, prefix_df]
        ),
        weight,
    )
    window = Window.partitionBy(*slices.groups).orderBy(
        _IS_INPUT_ROW, *(map(desc, order) if descending else order)
    )
    sort_key = struct(_IS_INPUT_ROW, *order)
    is_duplicate = (
        sort_key.eqNullSafe(lag(sort_key).over(window)) if distinct else lit(False)
    )
    if dedupe_first:
        # Duplicates only affect sums. For other aggregates they are dropped afterwards, which saves a pass.
        shuffled_df = shuffled_df.withColumn(_COPY, is_duplicate).filter(f"NOT {_COPY}")
        is_duplicate = lit(False)
    agg_cols = {
        name: agg.combine(values[name]).over(_cumulative_window(window, agg.before))
        for name, agg in columns.items()
    }
    aggregated_df = shuffled_df.withColumns({**agg_cols, _COPY: is_duplicate})
    return aggregated_df.filter(f"{_IS_INPUT_ROW} AND NOT {_COPY}").drop(
        _IS_INPUT_ROW, _COPY, SLICE, *carry_cols
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _cumulative_window(window: WindowSpec, before: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )


def _slice_prefix_aggregates(
    history_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    descending: bool,
) -> DataFrame:
    """Return one row per hot key and slice with the aggregates of all rows preceding that slice."""
    partial_aggs, prefix_cols = [], {}
    prefix_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(SLICE), before=True
    )
    for name, agg in columns.items():
        value = col(_carry_column_name(name))
        if agg.kind in ("first", "last"):
            agg_func = min_by if (agg.kind == "last") == descending else max_by
            partial_agg = agg_func(value, when(isnotnull(value), struct(*order)))
        else:
            partial_agg = agg.combine(value)
        partial_aggs.append(partial_agg.alias(_carry_column_name(name)))
        prefix_cols[_carry_column_name(name)] = agg.combine(value).over(prefix_window)
    return history_df.groupBy(*keys, SLICE).agg(*partial_aggs).withColumns(prefix_cols)
