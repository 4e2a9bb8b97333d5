"""Invert family membership snapshots into per-member views of their families.

A snapshot contains a family's full member set. Snapshots are processed in arrival order. Each emits
that set for every current member, and a tombstone (a null set) for every member removed since the
family's previous snapshot. Entries are resolved per member and family using last-write-wins on the
timestamp, with tombstones treated like any other entry.

Because removals are detected in arrival order while conflicts are resolved by timestamp, a late
snapshot can leave a member associated with a family that no longer lists it.
:func:`keyloom.analytics.membership_audits.find_stale_memberships` detects these cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    expr,
    lit,
    when,
    xxhash64,
)

from keyloom.functions.json import RecordType
from keyloom.operators.latest import BY_ARRIVAL, BY_EVENT_TIME, latest_per_key
from keyloom.operators.records import OUTPUT_SEQ, ValidatedRows, decode_json
from keyloom.plans.frames import (
    checkpointed,
    partitioned,
    scoped_task_sizing,
    union_all,
)
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import (
    SLICE,
    WHOLE,
    HotKeys,
    Slices,
    slice_hot_keys,
    hot_keys_from_counts,
    get_max_slice_rows,
)
from keyloom.session import get_shuffle_task_count
from keyloom.streaming import state_store

SNAPSHOT = RecordType(
    "familyMemberRefs ARRAY<STRING> NOT NULL",
    closed=True,
    columns={"familyMemberRefs": "members"},
)
SNAPSHOT_COLUMNS = ("family_id", "seq", "record_ts", "members")
ENTRY_KEY = ("member_id", "family_id")
N_DELTAS = "size(array_union(members, previous_members))"

# Maximum number of members to inline as literals in a query plan.
_NAMED_MEMBERS = 10_000
# Approximate number of member ids that use as much memory as one record.
_IDS_PER_RECORD = 8

SNAPSHOT_WEIGHT = 4
"""Weight of a snapshot, in records, for task sizing. Each snapshot expands into several deltas."""


def decode_snapshots(records: DataFrame) -> ValidatedRows:
    """Decode records into ``family_id`` and ``members``, with ids deduplicated and sorted by code point."""
    decoded = decode_json(records, SNAPSHOT, key="family_id")
    return ValidatedRows(
        decoded.rows.withColumn("members", expr("sort_array(array_distinct(members))")),
        records.columns,
    )


def current_sets(
    snapshots: DataFrame, order: Sequence[str] = BY_EVENT_TIME
) -> DataFrame:
    """Return the latest snapshot for each family according to ``order``."""
    return latest_per_key(snapshots.select(*SNAPSHOT_COLUMNS), ["family_id"], order)


def compute_transitions(
    snapshots: DataFrame,
    order: Sequence[str] = BY_ARRIVAL,
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add ``previous_seq`` and ``previous_members`` from the preceding snapshot of the same family.

    A family's first snapshot gets a null seq and an empty set. Duplicates count once. Also supports streaming
    input, where ``drop_repeats`` behaves as in :func:`~keyloom.operators.keyed.apply_keyed`.
    """
    snapshots = snapshots.select(*SNAPSHOT_COLUMNS)
    if snapshots.isStreaming:
        return state_store.with_previous_snapshot(
            snapshots, order, drop_repeats=drop_repeats
        )
    aggregates = {
        "previous": RunningAggregate("last", "struct(seq, members)", before=True)
    }
    options = {
        "earlier": earlier,
        "hot_keys": hot_keys,
        "distinct": True,
        "weight": SNAPSHOT_WEIGHT,
    }
    with_previous = with_running_aggregates(
        snapshots, ["family_id"], order, aggregates, **options
    )
    return with_previous.selectExpr(
        *SNAPSHOT_COLUMNS,
        "previous.seq AS previous_seq",
        "coalesce(previous.members, array()) AS previous_members",
    )


def removed_members(transitions: DataFrame) -> DataFrame:
    """Return one row per member removed in each transition from :func:`compute_transitions`."""
    removed_expr = "explode(array_except(previous_members, members)) AS member_id"
    return transitions.selectExpr(
        "seq", removed_expr, "family_id", "record_ts", "previous_seq"
    )


def extract_joins_and_leaves(transitions: DataFrame) -> DataFrame:
    """Return one row per member added (``joined``) or removed in each transition from :func:`compute_transitions`."""
    changes = transitions.selectExpr(
        "*",
        "array_except(members, previous_members) AS gained",
        "array_except(previous_members, members) AS lost",
    )
    exploded = changes.selectExpr(
        "*", "posexplode(concat(gained, lost)) AS (place, member_id)"
    )
    return exploded.selectExpr(
        *ENTRY_KEY, "seq", "record_ts", "place < size(gained) AS joined"
    )


def trim_for_deltas(transitions: DataFrame) -> DataFrame:
    """Reduce each transition's ``previous_members`` to the removed members, which yields the same deltas."""
    return transitions.selectExpr(
        *SNAPSHOT_COLUMNS, "array_except(previous_members, members) AS previous_members"
    )


def membership_deltas(transitions: DataFrame) -> DataFrame:
    """Explode the output of :func:`compute_transitions` into per-member deltas.

    Current members get the full member set, and removed members get a tombstone (null). If present, ``own_seq``
    is the sequence number of the first of a transition's :data:`N_DELTAS` deltas, and the rest follow consecutively.
    """
    transitions = transitions.withColumn(
        "dropped", array_except("previous_members", "members")
    )
    explode_expr = "posexplode(concat(dropped, members)) AS (place, member_id)"
    members_expr = "IF(place < size(dropped), NULL, members) AS members"
    output_seq_exprs = (
        [f"{OUTPUT_SEQ} + place AS {OUTPUT_SEQ}"]
        if OUTPUT_SEQ in transitions.columns
        else []
    )
    return transitions.selectExpr("*", explode_expr).selectExpr(
        *ENTRY_KEY, "seq", "record_ts", members_expr, *output_seq_exprs
    )


def winning_entries(deltas: DataFrame) -> DataFrame:
    """Return the latest delta per member and family. Tombstones are retained to block older re-adds."""
    return latest_per_key(deltas, ENTRY_KEY)


def compute_final_entries(
    transitions: DataFrame, by: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Return the :func:`winning_entries` for checkpointed transitions, partitioned on the ``by`` columns.

    A snapshot of n members produces n sets of n ids. To avoid shuffling them all, the latest deltas are selected
    without their sets, which are joined back afterwards. The task count scales with the ids in the joined sets.
    """
    (n_rows,) = transitions.selectExpr(
        f"coalesce(sum(greatest({N_DELTAS}, 1)), 0)"
    ).first()
    delta_metadata = (
        membership_deltas(transitions)
        .withColumn("n_ids", array_size("members"))
        .drop("members")
    )
    with scoped_task_sizing(transitions.sparkSession, n_rows):
        latest = checkpointed(winning_entries(delta_metadata))
    (weighted_row_count,) = latest.selectExpr(
        f"count(*) + coalesce(sum(n_ids), 0) DIV {_IDS_PER_RECORD}"
    ).first()

    join_key_expr = "struct(seq, family_id) AS sender"
    # Force a sort-merge join: Spark estimates one element per array and would broadcast far too much data.
    member_sets = transitions.selectExpr(join_key_expr, "members").hint("merge")
    joined = partitioned(latest.selectExpr("*", join_key_expr), n_rows, "sender").join(
        member_sets, "sender"
    )
    entries = joined.selectExpr(
        *ENTRY_KEY, "seq", "record_ts", "IF(n_ids IS NULL, NULL, members) AS members"
    )
    return partitioned(entries, weighted_row_count, *by)


def member_views(entries: DataFrame) -> DataFrame:
    """Collect each member's latest sets into a sorted ``family_states`` array, or ``[]`` if none remain."""
    return entries.groupBy("member_id").agg(
        expr("sort_array(collect_list(members)) AS family_states")
    )


def member_view_history(
    deltas: DataFrame,
    *,
    earlier: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Return the affected member's view after each delta, for batch or streaming input.

    The output contains ``member_id``, ``seq``, ``family_id`` and ``family_states``, plus ``applied`` (whether
    the delta became the latest entry) and ``changed`` (whether the view differs from the previous one).

    Each member's deltas are numbered as steps, and each applied set is replicated only to the steps where it
    is valid, so the cost is proportional to the output size. Most members need a single shuffle. Members with
    large view histories are repartitioned into blocks of steps, with smaller blocks for members with more
    families. The ``own_seq`` column is passed through if present.

    Args:
        earlier: The latest entries before these deltas.
        hot_keys: Precomputed hot members. If given, detection is skipped and all members are processed in blocks.
        only_changes: Whether to return only the ``changed`` views. Other deltas are then filtered out early.
    """
    if deltas.isStreaming:
        views = state_store.with_member_views(deltas)
        return views.filter("changed") if only_changes else views
    build_history = partial(_build_view_history, only_changes=only_changes)
    detected_keys = (
        _find_large_view_members(deltas, earlier) if hot_keys is None else None
    )
    if detected_keys is None:
        return build_history(deltas, earlier, hot_keys, in_blocks=True)
    large_view_members, hot_members = detected_keys
    no_hot_keys = HotKeys(n_rows=large_view_members.n_rows)
    if not large_view_members:
        return build_history(deltas, earlier, no_hot_keys, in_blocks=False)

    def filter_inputs(condition: Column) -> tuple[DataFrame, DataFrame | None]:
        return deltas.filter(condition), (
            None if earlier is None else earlier.filter(condition)
        )

    has_large_view = large_view_members.include(["member_id"])
    large_views = build_history(
        *filter_inputs(has_large_view), hot_members, in_blocks=True
    )
    return large_views.unionByName(
        build_history(*filter_inputs(~has_large_view), no_hot_keys, in_blocks=False)
    )


def _find_large_view_members(
    deltas: DataFrame, earlier: DataFrame | None
) -> tuple[HotKeys, HotKeys] | None:
    """Find members whose view history may contain more sets than the slice row limit.

    Returns those members and the subset that are hot keys in ``deltas``, or ``None`` if there are too many.
    """
    rows = union_all([deltas.withColumn("is_new", lit(True)), earlier])
    by_entry = rows.groupBy(
        xxhash64("member_id").alias("member"), xxhash64("family_id")
    )
    entry_counts = by_entry.agg(
        expr("count(*) AS n_rows"), expr("count(is_new) AS n_new")
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_new")]
    member_counts = entry_counts.groupBy("member").agg(
        expr("count(*) AS n_families"), *sums
    )
    has_large_view = expr(
        f"DOUBLE(n_families) * n_rows > {get_max_slice_rows(deltas.sparkSession)}"
    )
    totals = (
        member_counts.groupBy(when(has_large_view, col("member")))
        .agg(*sums)
        .take(_NAMED_MEMBERS + 1)
    )
    if len(totals) > _NAMED_MEMBERS:
        return None
    delta_counts = {member: n_new for member, _, n_new in totals if member is not None}
    return HotKeys(
        tuple(delta_counts), sum(row.n_rows for row in totals)
    ), hot_keys_from_counts(deltas.sparkSession, delta_counts)


def _build_view_history(
    deltas: DataFrame,
    earlier: DataFrame | None,
    hot_keys: HotKeys | None,
    *,
    in_blocks: bool,
    only_changes: bool,
) -> DataFrame:
    """Compute the span of steps over which each set is valid, then aggregate the spans into views."""
    slices = slice_hot_keys(deltas, ["member_id"], BY_ARRIVAL, hot_keys)
    initial_entries = None if earlier is None else earlier.withColumn(SLICE, lit(WHOLE))
    if slices.cut is not None:
        initial_entries = union_all(
            [
                initial_entries,
                _slice_initial_entries(slices, slices.of_hot_keys(initial_entries)),
            ]
        )
    rows = slices.shuffled(
        union_all([slices.rows.withColumn("is_new", lit(True)), initial_entries])
    )

    partition_keys = ", ".join(slices.groups)
    member_window_prefix = f"PARTITION BY {partition_keys} ORDER BY is_new, seq ROWS BETWEEN UNBOUNDED PRECEDING AND"
    entry_window = f"PARTITION BY {partition_keys}, family_id ORDER BY step"
    numbered = rows.selectExpr(
        "*",
        f"count(is_new) OVER ({member_window_prefix} CURRENT ROW) AS step",
        f"count(is_new) OVER ({member_window_prefix} UNBOUNDED FOLLOWING) AS last_step",
    )
    previous_expr = f"max(struct(record_ts, seq, members)) OVER ({entry_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    applied_expr = (
        "held IS NULL OR struct(record_ts, seq) > struct(held.record_ts, held.seq)"
    )
    flagged = numbered.selectExpr("*", f"{previous_expr} AS held").selectExpr(
        "*", f"{applied_expr} AS applied"
    )
    changed_expr = "applied AND NOT members <=> held.members"
    if only_changes:
        # Spans then extend across no-op updates. Keep each entry's first row, which is needed to count families.
        flagged = flagged.filter(f"step = 0 OR held IS NULL OR ({changed_expr})")
    cause_fields = ["seq", "family_id", "applied", f"{changed_expr} AS changed"]
    spans = flagged.selectExpr(
        *slices.groups,
        "step",
        "last_step",
        f"struct({', '.join(cause_fields + [OUTPUT_SEQ] * (OUTPUT_SEQ in deltas.columns))}) AS cause",
        "IF(applied, members, NULL) AS members",
        f"coalesce(lead(IF(applied, step, NULL)) IGNORE NULLS OVER ({entry_window}) - 1, last_step) AS holds_until",
        f"count_if(held IS NULL) OVER (PARTITION BY {partition_keys}) AS n_families",
    )
    spans = spans.withColumn("until", expr("IF(members IS NULL, step, holds_until)"))
    if in_blocks:
        views = _build_views_in_blocks(spans, slices.groups, slices.hot_keys.n_rows)
    else:
        views = _collect_views(spans, slices.groups, "sequence(step, until)")
    return views.filter("changed") if only_changes else views


def _build_views_in_blocks(
    spans: DataFrame, group_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition each group's spans into blocks of steps and build the views within each block."""
    spark = spans.sparkSession
    with_block_width = spans.selectExpr(
        *group_cols,
        "step",
        "cause",
        "members",
        "until",
        f"greatest({get_max_slice_rows(spark)} DIV n_families, ceil(sqrt(last_step + 1))) AS width",
    )
    blocks = with_block_width.selectExpr(
        "*", "explode(sequence(step DIV width, until DIV width)) AS block"
    )
    block_steps_expr = (
        "sequence(greatest(step, block * width), least(until, (block + 1) * width - 1))"
    )
    repartitioned = blocks.repartition(
        get_shuffle_task_count(spark, n_rows), *group_cols, "block"
    )
    return _collect_views(repartitioned, [*group_cols, "block"], block_steps_expr)


def _collect_views(
    spans: DataFrame, group_cols: Sequence[str], steps_expr: str
) -> DataFrame:
    """Explode spans over ``steps_expr``, then collect the ``cause`` and valid sets for each group and step."""
    exploded = spans.selectExpr("*", f"explode({steps_expr}) AS shown_at")
    by_step = exploded.filter("shown_at > 0").groupBy(*group_cols, "shown_at")
    step_cause = expr("any_value(IF(shown_at = step, cause, NULL), true) AS cause")
    views = by_step.agg(
        step_cause, expr("sort_array(collect_list(members)) AS family_states")
    )
    return views.select("member_id", "cause.*", "family_states")


def _slice_initial_entries(slices: Slices, earlier: DataFrame | None) -> DataFrame:
    """Return the latest entries as of the start of each slice of a hot member.

    A set is replicated to every slice where it is valid. A tombstone is copied only to the next slice
    with a delta for its family.
    """
    entry_window = f"PARTITION BY member_id, family_id ORDER BY {SLICE}"
    latest_per_slice = latest_per_key(
        union_all([slices.cut, earlier]), [*ENTRY_KEY, SLICE]
    ).selectExpr(
        *ENTRY_KEY,
        f"{SLICE} + 1 AS next_slice",
        f"lead({SLICE}) OVER ({entry_window}) AS next_mention",
        f"max(struct(record_ts, seq, members)) OVER ({entry_window}) AS held",
    )
    slice_bounds = slices.cut.groupBy("member_id").agg(
        F.min(SLICE).alias("first_slice"), F.max(SLICE).alias("last_slice")
    )
    target_ranges = latest_per_slice.join(slice_bounds, "member_id").selectExpr(
        *ENTRY_KEY,
        "held",
        "IF(held.members IS NULL, next_mention, greatest(next_slice, first_slice)) AS first_needed",
        "coalesce(next_mention, last_slice) AS last_needed",
    )
    return target_ranges.filter("first_needed <= last_needed").selectExpr(
        *ENTRY_KEY, "held.*", f"explode(sequence(first_needed, last_needed)) AS {SLICE}"
    )
