"""Queries for the membership job, its stages, and family membership history and audits."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from keyloom.analytics import membership_audits, membership_history
from keyloom.jobs import families as family_jobs
from keyloom.jobs import membership as membership_jobs
from keyloom.operators import membership
from keyloom.operators.latest import BY_ARRIVAL, latest_per_key
from keyloom.plans.frames import checkpointed
from keyloom.queries._captures import FAMILIES, OUT_KEY, OUT_VALUE, Captures, ScratchDir
from keyloom.sources.offsets import StartPosition
from keyloom.sources.tables import KeyedTable

_AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)
_HANDOVER_TS = datetime(2025, 2, 17, tzinfo=timezone.utc)
_VIEW_EXPRS = (
    "CAST(size(family_states) AS BIGINT) AS n_families",
    "to_json(family_states) AS family_states",
)


def _arrival_order_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = Captures(spark, data_dir)
    return membership.compute_transitions(
        captures.snapshots(), hot_keys=captures.hot_keys(FAMILIES)
    )


def _event_time_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = Captures(spark, data_dir)
    return membership_history.build_timeline(
        captures.snapshots(), hot_keys=captures.hot_keys(FAMILIES)
    )


def removed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members each snapshot removes, relative to the family's previous snapshot in arrival order."""
    return membership.removed_members(_arrival_order_transitions(spark, data_dir))


def membership_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-member deltas (member sets and tombstones) emitted for each snapshot."""
    deltas = membership.membership_deltas(_arrival_order_transitions(spark, data_dir))
    return deltas.selectExpr(
        "seq", "member_id", "family_id", "record_ts", "to_json(members) AS members"
    )


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each (member, family) pair to one member set or tombstone using last-write-wins."""
    entries = membership.winning_entries(
        membership.membership_deltas(_arrival_order_transitions(spark, data_dir))
    )
    return entries.withColumn("members", to_json("members"))


def member_groups_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every version of each member's view, with the snapshot that triggered it."""
    views = membership.member_view_history(
        membership.membership_deltas(
            checkpointed(_arrival_order_transitions(spark, data_dir))
        )
    )
    return views.selectExpr("member_id", "seq", "family_id", "applied", *_VIEW_EXPRS)


def member_groups_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's families according to the latest snapshots by event time."""
    views = membership_audits.build_expected_views(
        Captures(spark, data_dir).snapshots()
    )
    count_expr, states_expr = _VIEW_EXPRS
    return views.selectExpr(
        "member_id", count_expr, "to_json(family_ids) AS family_ids", states_expr
    )


def membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the family snapshots and publish the view of every affected member."""
    topic = Captures(spark, data_dir).topic(FAMILIES)
    output = ScratchDir(spark).run_to_topic(membership_jobs.start_membership_job, topic)
    return output.selectExpr("seq", OUT_KEY, OUT_VALUE)


def stream_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the family snapshots and publish only the views that change."""
    topic = Captures(spark, data_dir).topic(FAMILIES)
    output = ScratchDir(spark).run_to_topic(
        membership_jobs.start_membership_job, topic, only_changes=True
    )
    return membership_jobs.decode_views(output).selectExpr(
        "member_id", "seq", *_VIEW_EXPRS
    )


def membership_late_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the membership job from its consumer group's committed offsets and return each member's latest view."""
    captures = Captures(spark, data_dir)
    start = StartPosition.of_group(captures.consumer_offsets(), "membership")
    output = ScratchDir(spark).run_to_topic(
        membership_jobs.start_membership_job, captures.topic(FAMILIES), start=start
    )
    latest_records = latest_per_key(
        output.select("record_key", "record_value", "seq"), ["record_key"], BY_ARRIVAL
    )
    return membership_jobs.decode_views(latest_records).selectExpr(
        "member_id", *_VIEW_EXPRS
    )


def membership_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the membership job's final table of member views in a single batch."""
    scratch = ScratchDir(spark)
    archive = Captures(spark, data_dir).topic(FAMILIES)
    views = membership_jobs.run_backfill_job(
        spark, archive, scratch.path("members"), scratch.path("quarantine")
    )
    return views.selectExpr("member_id", *_VIEW_EXPRS)


def membership_handover_job(
    spark: SparkSession, data_dir: str, handover_ts: datetime = _HANDOVER_TS
) -> DataFrame:
    """Backfill the state until the first snapshot that reaches ``handover_ts``, then switch to streaming."""
    scratch = ScratchDir(spark)
    archive = Captures(spark, data_dir).topic(FAMILIES)
    cutoff = membership_jobs.find_cut(spark, archive, handover_ts)
    membership_jobs.backfill_state(
        spark, archive, scratch.settings().state_folder, cutoff
    )
    output = scratch.run_to_topic(membership_jobs.start_handover_job, archive)
    return membership_jobs.decode_views(output).selectExpr(
        "member_id", "seq", *_VIEW_EXPRS
    )


def stale_membership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale memberships caused by late-arriving snapshots and write tombstones to repair them."""
    captures = Captures(spark, data_dir)
    hot_keys = captures.hot_keys(FAMILIES)
    transitions = membership.compute_transitions(
        captures.snapshots(), hot_keys=hot_keys
    )
    stale_memberships = checkpointed(
        membership_audits.find_stale_memberships(transitions, hot_keys=hot_keys)
    )
    ScratchDir(spark).topic("membership-repairs").append(
        membership_audits.build_repair_tombstones(stale_memberships)
    )
    return stale_memberships


def membership_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the membership state, remove its stale memberships, and publish the corrected views."""
    captures = Captures(spark, data_dir)
    scratch = ScratchDir(spark)
    archive = captures.topic(FAMILIES)
    state_path = scratch.path("state")
    output = scratch.topic("member-views")
    membership_jobs.backfill_state(
        spark, archive, state_path, membership_jobs.end_of(spark, archive)
    )
    membership_jobs.run_repair_job(spark, captures.current_sets(), state_path, output)
    return membership_jobs.decode_views(output.read_output(spark)).selectExpr(
        "member_id", *_VIEW_EXPRS
    )


def membership_fanout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 families by downstream fan-out."""
    return membership_audits.rank_families_by_fanout(
        _arrival_order_transitions(spark, data_dir), limit=100
    )


def membership_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the membership job's state size per day."""
    return membership_audits.compute_state_growth(Captures(spark, data_dir).snapshots())


def membership_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the family membership history as validity intervals."""
    history = KeyedTable(
        ScratchDir(spark).path("membership_history"), ["member_id", "from_seq"]
    )
    history.replace(
        membership_history.build_membership_intervals(
            _event_time_transitions(spark, data_dir)
        )
    )
    return history.read(spark)


def membership_as_of(
    spark: SparkSession, data_dir: str, as_of_ts: datetime = _AS_OF
) -> DataFrame:
    """Return the memberships active at ``as_of_ts`` and whether each is still active."""
    return membership_history.get_memberships_as_of(
        Captures(spark, data_dir).snapshots(), as_of_ts
    )


def family_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joins, leaves, emptied families and active memberships per day."""
    return membership_history.compute_daily_churn(
        _event_time_transitions(spark, data_dir)
    )


def member_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members who join another family within a week of leaving one."""
    return membership_history.find_moves_between_families(
        _event_time_transitions(spark, data_dir), timedelta(hours=168)
    )


def stream_family_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots into a table of the latest snapshot per family."""
    table_path = ScratchDir(spark).run_to_table(
        family_jobs.start_family_table_job, Captures(spark, data_dir).topic(FAMILIES)
    )
    member_exprs = [
        "to_json(members) AS members",
        "CAST(size(members) AS BIGINT) AS n_members",
    ]
    return (
        family_jobs.family_table(table_path)
        .read(spark)
        .selectExpr("family_id", "seq", "record_ts", *member_exprs)
    )


def stream_family_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and count families by size."""
    table_path = ScratchDir(spark).run_to_table(
        family_jobs.start_size_counts_job, Captures(spark, data_dir).topic(FAMILIES)
    )
    return family_jobs.size_counts_table(table_path).read(spark)


def stream_family_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and sessionize each family's edits."""
    table_path = ScratchDir(spark).run_to_table(
        family_jobs.start_edit_sessions_job, Captures(spark, data_dir).topic(FAMILIES)
    )
    sessions = family_jobs.sessions_table(table_path).read(spark)
    return sessions.drop("seq").withColumn("members", to_json("members"))
