"""Family membership history in event time.

Unlike the membership job, these functions order each family's snapshots by timestamp, so late-arriving
snapshots are sequenced correctly. Snapshots with a null timestamp cannot be ordered and are skipped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from keyloom.functions.time import micros, utc_date
from keyloom.operators import membership
from keyloom.operators.latest import BY_EVENT_TIME
from keyloom.operators.membership import ENTRY_KEY
from keyloom.plans.frames import checkpointed
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys, find_hot_keys


def build_timeline(
    snapshots: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Apply :func:`~keyloom.operators.membership.compute_transitions` to each family in event-time order."""
    return membership.compute_transitions(
        snapshots.filter("record_ts IS NOT NULL"), BY_EVENT_TIME, hot_keys=hot_keys
    )


def build_membership_intervals(timeline: DataFrame) -> DataFrame:
    """Convert :func:`build_timeline` output to one row per membership interval. Open intervals have a null end."""
    events = checkpointed(membership.extract_joins_and_leaves(timeline))
    # Join and leave events alternate, so the event after a join is the leave that closes its interval.
    next_event_aggs = {
        "ending": RunningAggregate("last", "struct(seq, record_ts)", before=True)
    }
    with_next_event = with_running_aggregates(
        events, ENTRY_KEY, BY_EVENT_TIME, next_event_aggs, descending=True
    )
    return with_next_event.filter("joined").selectExpr(
        *ENTRY_KEY,
        "seq AS from_seq",
        "record_ts AS valid_from",
        "ending.seq AS to_seq",
        "ending.record_ts AS valid_to",
    )


def get_memberships_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the memberships active at ``as_of``, flagging whether each is still in the latest snapshot."""
    timestamped_snapshots = snapshots.filter("record_ts IS NOT NULL").withColumn(
        "snapshot", struct("record_ts", "seq", "members")
    )
    families = timestamped_snapshots.groupBy("family_id").agg(
        F.max(when(col("record_ts") <= lit(as_of), col("snapshot"))).alias("past"),
        F.max("snapshot").alias("newest"),
    )
    comparison = families.selectExpr(
        "*", "array_intersect(past.members, newest.members) AS stayed"
    )
    return comparison.selectExpr(
        "*", "posexplode(array_union(stayed, past.members)) AS (place, member_id)"
    ).selectExpr(
        *ENTRY_KEY,
        "past.seq",
        "past.record_ts",
        "CAST(size(past.members) AS BIGINT) AS family_size",
        "place < size(stayed) AS still_member",
    )


def compute_daily_churn(timeline: DataFrame) -> DataFrame:
    """Count joins, leaves, emptied families and active memberships per UTC day from :func:`build_timeline` output."""
    daily_family_counts = timeline.groupBy(
        "family_id", utc_date("record_ts").alias("event_date")
    ).agg(
        expr("count(*) AS n_snapshots"),
        expr("sum(size(array_except(members, previous_members))) AS n_joins"),
        expr("sum(size(array_except(previous_members, members))) AS n_leaves"),
        expr("count_if(size(members) = 0 AND size(previous_members) > 0) AS n_emptied"),
    )
    daily_counts = daily_family_counts.groupBy("event_date").agg(
        expr("sum(n_snapshots) AS n_snapshots"),
        expr("count(*) AS n_families"),
        *(F.sum(name).alias(name) for name in ("n_joins", "n_leaves", "n_emptied")),
    )
    # There is one row per calendar day, so this window stays small at any volume.
    return daily_counts.selectExpr(
        "*", "sum(n_joins - n_leaves) OVER (ORDER BY event_date) AS n_memberships"
    )


def find_moves_between_families(timeline: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match each leave event with the member's first join of another family within ``max_gap``.

    ``timeline`` is the output of :func:`build_timeline`. One lookahead finds the member's next join. If
    that rejoins the same family, a second lookahead finds the first subsequent join of a different one.
    Each leave is therefore compared with at most two join events.
    """
    events = checkpointed(
        membership.extract_joins_and_leaves(timeline).withColumn(
            "turn", expr("IF(joined, 1, 0)")
        )
    )
    partition_by = ["member_id"]
    order_by = ["record_ts", "turn", "seq"]
    hot_keys = find_hot_keys(events, partition_by)
    for name, aggregate in (
        (
            "next_join",
            RunningAggregate(
                "last", "IF(joined, struct(family_id, record_ts), NULL)", before=True
            ),
        ),
        (
            "next_switch",
            RunningAggregate(
                "last",
                "IF(joined AND next_join.family_id != family_id, next_join, NULL)",
            ),
        ),
    ):
        events = with_running_aggregates(
            events,
            partition_by,
            order_by,
            {name: aggregate},
            hot_keys=hot_keys,
            descending=True,
        )
    target_sql = (
        "IF(next_join.family_id != family_id, next_join, next_switch) AS target"
    )
    leaves = events.filter("NOT joined").selectExpr("*", target_sql)
    return leaves.filter(
        f"unix_micros(target.record_ts) - unix_micros(record_ts) <= {micros(max_gap)}"
    ).selectExpr(
        "member_id",
        "seq AS leave_seq",
        "family_id AS from_family",
        "record_ts AS left_at",
        "target.family_id AS to_family",
        "target.record_ts AS joined_at",
    )
