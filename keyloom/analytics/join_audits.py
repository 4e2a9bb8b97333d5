"""Audit the latest-value and latest-table joins for unmatched records and conflicting results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from keyloom.functions.numbers import checked_product
from keyloom.functions.time import micros
from keyloom.operators import joins, products
from keyloom.operators.latest import BY_EVENT_TIME
from keyloom.operators.ordering import with_robust_event_clock
from keyloom.operators.products import JOIN_KEYS
from keyloom.plans.frames import checkpointed, union_all
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys, find_hot_keys


def find_unmatched_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return keys found in only one factor topic, with their record count, latest value and timestamp range."""
    factors = union_all(
        [a.withColumn("side", lit("a")), b.withColumn("side", lit("b"))]
    ).distinct()
    key_stats = factors.groupBy(*JOIN_KEYS).agg(
        expr("min(side) = max(side) AS one_sided"),
        expr("min(side) AS side"),
        expr("count(*) AS n_records"),
        expr("max_by(coalesce(a, b), struct(record_ts, seq)) AS newest_value"),
        expr("max(record_ts) AS newest_ts"),
        expr("min(record_ts) AS waiting_since"),
    )
    return key_stats.filter("one_sided").drop("one_sided")


def find_order_conflicts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return keys whose product of latest factors differs between arrival order and event-time order."""
    last_a = expr("max_by(`left`.a, `left`.seq)")
    last_b = expr("max_by(`right`.b, `right`.seq)")
    timestamp_product = products.multiply(
        joins.max_row_for_side("left"), joins.max_row_for_side("right")
    )["product"]
    factors_by_key = joins.interleave(a, b, JOIN_KEYS, ["record_ts", "seq"]).groupBy(
        *JOIN_KEYS
    )
    comparison = factors_by_key.agg(
        checked_product(last_a, last_b).alias("arrival_product"),
        timestamp_product.alias("timestamp_product"),
    )
    return comparison.filter("NOT arrival_product <=> timestamp_product")


def unpaired_records(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return records that the latest-value join never matches. Both sides must have the same columns.

    ``fate`` is ``replaced`` if the next record on the same side (``replaced_by``) arrived before any record
    on the other side, or ``waiting`` if it is the last record for a key missing from the other side.
    """
    arrivals = joins.interleave(left, right, on)
    state_aggs = {
        f"held_{side}": RunningAggregate("last", f"`{side}`", before=True)
        for side in joins.SIDES
    }
    with_state = with_running_aggregates(
        arrivals, on, ["seq", "side"], state_aggs, hot_keys=hot_keys, distinct=True
    )
    unmatched = with_state.filter("IF(side = 'left', held_right, held_left) IS NULL")
    replaced = unmatched.selectExpr(
        *on, "side", "coalesce(held_left, held_right) AS record", "seq AS replaced_by"
    )

    last_records = arrivals.groupBy(*on).agg(
        *(joins.max_row_for_side(side, ["seq"]).alias(side) for side in joins.SIDES)
    )
    waiting = last_records.filter(f"NOT ({joins.HAS_BOTH_SIDES})").selectExpr(
        *on,
        "IF(`left` IS NULL, 'right', 'left') AS side",
        "coalesce(`left`, `right`) AS record",
    )
    return union_all([replaced.filter("record IS NOT NULL"), waiting]).selectExpr(
        "side",
        *on,
        "record.*",
        "replaced_by",
        "IF(replaced_by IS NULL, 'waiting', 'replaced') AS fate",
    )


def evaluate_idle_timeouts(
    left: DataFrame, right: DataFrame, on: Sequence[str], hours: Sequence[int]
) -> DataFrame:
    """Count the expiring join's emitted pairs, lost pairs and peak keys in state for each idle timeout.

    Both sides need ``seq`` and ``record_ts``. All timeouts are evaluated in the same passes over the records.
    """
    order_by = ("seq", "side")
    timeout_micros = {h: micros(timedelta(hours=h)) for h in hours}
    arrivals = joins.interleave(left, right, on, BY_EVENT_TIME).drop(*joins.SIDES)
    with_clock = checkpointed(
        with_robust_event_clock(arrivals, order_by).select(*on, *order_by, "clock")
    )
    with_clock = with_clock.fillna(
        with_clock.agg(F.min("clock")).first()[0] or 0, ["clock"]
    )
    hot_keys = find_hot_keys(with_clock, on)
    with_previous_clock = with_running_aggregates(
        with_clock,
        on,
        order_by,
        {"clock_before": RunningAggregate("last", "clock", before=True)},
        hot_keys=hot_keys,
    )

    # A pair is emitted if the matching record arrived at or after the last reinitialization of the key's state.
    conditions = {f"last_{side}": f"side = '{side}'" for side in joins.SIDES}
    conditions |= {
        f"opened_{h}": f"(clock - clock_before <= {timeout_micros[h]}) IS NOT TRUE"
        for h in hours
    }
    marker_aggs = {
        name: RunningAggregate("last", f"IF({condition}, struct(seq, side), NULL)")
        for name, condition in conditions.items()
    }
    with_markers = checkpointed(
        with_running_aggregates(
            with_previous_clock, on, order_by, marker_aggs, hot_keys=hot_keys
        )
    )
    timeout_structs = ", ".join(
        f"struct({h}L idle_hours, {timeout_micros[h]}L span, opened_{h} opened)"
        for h in hours
    )
    arrivals_by_timeout = with_markers.selectExpr(
        "*",
        "IF(side = 'left', last_right, last_left) partner",
        f"inline(array({timeout_structs}))",
    )
    pair_counts = arrivals_by_timeout.selectExpr(
        "idle_hours",
        "BIGINT(partner >= opened) n_pairs",
        "BIGINT(partner < opened) n_lost",
    )

    session_starts = arrivals_by_timeout.filter("opened = struct(seq, side)")
    final_evictions = arrivals_by_timeout.groupBy("idle_hours", *on).agg(
        expr("max(clock + span) + 1 AS moment"), expr("-1L AS change")
    )
    insertions = session_starts.selectExpr(
        "idle_hours", "clock AS moment", "1L AS change"
    )
    evictions = session_starts.selectExpr(
        "idle_hours", "clock_before + span + 1 AS moment", "-1L AS change"
    ).dropna()
    state_deltas = (
        union_all([insertions, evictions, final_evictions])
        .groupBy("idle_hours", "moment")
        .agg(F.sum("change").alias("change"))
    )
    state_sizes = with_running_aggregates(
        checkpointed(state_deltas),
        ["idle_hours"],
        ["moment"],
        {"n_held": RunningAggregate("sum", "change")},
    )

    all_timeouts = left.sparkSession.range(1).select(
        explode(lit(list(hours))).alias("idle_hours")
    )
    totals = (
        "sum(n_pairs) AS n_pairs",
        "sum(n_lost) AS n_lost",
        "max(n_held) AS peak_keys",
    )
    return (
        union_all([pair_counts, state_sizes, all_timeouts])
        .groupBy("idle_hours")
        .agg(*map(expr, totals))
        .fillna(0)
    )
