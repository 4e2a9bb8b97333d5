"""Audit the membership job's expected output, stale entries, fan-out and state growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, isnotnull, row_number

from keyloom.functions.time import utc_date
from keyloom.operators import membership
from keyloom.operators.latest import latest_per_key
from keyloom.operators.membership import ENTRY_KEY
from keyloom.operators.records import to_records
from keyloom.plans.frames import checkpointed, union_all
from keyloom.plans.salting import salted_lookup_join
from keyloom.plans.slices import HotKeys


def build_expected_views(snapshots: DataFrame) -> DataFrame:
    """Return ``family_ids`` and ``family_states`` from the latest snapshots for every member ever seen."""
    distinct_sets = checkpointed(
        latest_per_key(
            snapshots.select(*membership.SNAPSHOT_COLUMNS), ["family_id", "members"]
        )
    )
    current_memberships = membership.current_sets(distinct_sets).selectExpr(
        "explode(members) AS member_id", "family_id", "members"
    )
    all_members = distinct_sets.selectExpr("explode(members) AS member_id").distinct()
    by_member = union_all([current_memberships, all_members]).groupBy("member_id")
    return by_member.agg(
        expr("sort_array(collect_list(family_id)) AS family_ids"),
        expr("sort_array(collect_list(members)) AS family_states"),
    )


def find_stale_memberships(
    transitions: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Find memberships that are still in the job's output but missing from the family's latest snapshot.

    ``transitions`` must be computed in arrival order. The latest snapshot takes precedence for all its
    members, so an active entry from any other snapshot is stale and the sets need not be compared.
    """
    transitions = checkpointed(transitions)
    deltas = (
        membership.membership_deltas(transitions)
        .withColumn("shown", isnotnull("members"))
        .drop("members")
    )
    resolved_entries = membership.winning_entries(deltas)
    active_entries = resolved_entries.filter("shown").selectExpr(
        *ENTRY_KEY, "seq AS stale_seq", "record_ts AS stale_ts"
    )
    latest_snapshots = latest_per_key(
        transitions.select("family_id", "seq", "record_ts"), ["family_id"]
    )
    comparison = salted_lookup_join(
        active_entries,
        latest_snapshots.toDF("family_id", "current_seq", "current_ts"),
        "family_id",
        hot_keys=hot_keys,
    )
    return comparison.filter("stale_seq != current_seq").select(
        *active_entries.columns, "current_seq", "current_ts"
    )


def build_repair_tombstones(stale_memberships: DataFrame) -> DataFrame:
    """Build a tombstone per stale membership, keyed by member and versioned to supersede the stale entry."""
    tombstones = stale_memberships.selectExpr(
        *ENTRY_KEY,
        "CAST(NULL AS ARRAY<STRING>) AS members",
        "current_seq",
        "current_ts",
    )
    records = to_records(
        tombstones,
        "member_id",
        [*ENTRY_KEY, "members"],
        keep=["current_seq", "current_ts"],
    )
    return records.selectExpr(
        "current_seq AS seq", "current_ts AS record_ts", "record_key", "record_value"
    )


def rank_families_by_fanout(transitions: DataFrame, limit: int) -> DataFrame:
    """Rank the top ``limit`` families by ids emitted. A snapshot with n members emits n sets of n ids."""
    fanout_stats = transitions.groupBy("family_id").agg(
        expr("count(*) AS n_snapshots"),
        expr(
            "count_if(previous_seq IS NOT NULL AND members = previous_members) AS n_unchanged"
        ),
        expr("sum(size(members)) AS n_sets"),
        expr("sum(size(array_except(previous_members, members))) AS n_tombstones"),
        expr("sum(CAST(size(members) AS BIGINT) * size(members)) AS n_ids"),
    )
    order_by = [desc("n_ids"), asc("family_id")]
    rank = (
        row_number().over(Window.orderBy(*order_by)).cast("long").alias("fanout_rank")
    )
    return (
        fanout_stats.orderBy(*order_by)
        .limit(limit)
        .select("family_id", rank, *fanout_stats.columns[1:])
    )


def compute_state_growth(snapshots: DataFrame) -> DataFrame:
    """Compute cumulative counts of distinct families, members and member-family entries per UTC day."""
    dated_snapshots = snapshots.filter("record_ts IS NOT NULL").withColumn(
        "event_date", utc_date("record_ts")
    )
    daily_memberships = dated_snapshots.selectExpr(
        "event_date", "family_id", "explode_outer(members) AS member_id"
    ).distinct()
    # One aggregation finds the first-seen date of every entry, member and family, and emits a row for each day.
    grouping_sets = [["member_id", "family_id"], ["member_id"], ["family_id"], ["day"]]
    grouped = daily_memberships.withColumn("day", col("event_date")).groupingSets(
        grouping_sets, "member_id", "family_id", "day"
    )
    first_seen = grouped.agg(
        expr("min(event_date) AS event_date"),
        expr("grouping(member_id) = 0 AS by_member"),
    )
    daily_counts = first_seen.groupBy("event_date").agg(
        expr("count_if(family_id IS NOT NULL AND NOT by_member) AS new_families"),
        expr("count_if(member_id IS NOT NULL AND family_id IS NULL) AS new_members"),
        expr(
            "count_if(member_id IS NOT NULL AND family_id IS NOT NULL) AS new_entries"
        ),
    )
    # There is one row per calendar day, so these windows stay small at any volume.
    running_totals = [
        f"sum(new_{entity}) OVER (ORDER BY event_date) AS total_{entity}"
        for entity in ("families", "members", "entries")
    ]
    return daily_counts.selectExpr("event_date", *running_totals, "new_entries")
