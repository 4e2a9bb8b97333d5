"""Jobs that incrementally maintain family tables from snapshots that may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.time import micros
from keyloom.operators import membership
from keyloom.operators.graph import member_components
from keyloom.operators.latest import BY_EVENT_TIME
from keyloom.plans.frames import checkpointed, union_all
from keyloom.plans.salting import salted_lookup_join, with_group_aggregates
from keyloom.plans.slices import no_hot_keys_if_small
from keyloom.sources.tables import DELETED, KeyedTable
from keyloom.sources.topics import Topic
from keyloom.streaming.runner import Input, MicroBatch, start_job
from keyloom.streaming.settings import JobSettings
from keyloom.streaming.totals import update_totals


def family_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_family_table_job`."""
    return KeyedTable(path, ["family_id"], rank=BY_EVENT_TIME)


def start_family_table_job(
    spark: SparkSession, families: Topic, table: str, settings: JobSettings
) -> StreamingQuery:
    """Maintain the latest snapshot per family. The table ranks by event time, so late data cannot overwrite it."""
    target = family_table(table)
    return _start_family_job(
        spark,
        families,
        settings,
        lambda batch: batch.upsert(target, membership.current_sets(batch.rows)),
    )


def size_counts_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_size_counts_job`."""
    return KeyedTable(path, ["family_size"])


def start_size_counts_job(
    spark: SparkSession, families: Topic, table: str, settings: JobSettings
) -> StreamingQuery:
    """Maintain family counts by size, adjusting them when a newer snapshot changes a family's size."""
    sizes_table = KeyedTable(
        settings.state_path("family_sizes"), ["family_id"], rank=BY_EVENT_TIME
    )
    target = size_counts_table(table)

    def process(batch: MicroBatch) -> None:
        candidates = batch.rows.selectExpr(
            "family_id", *BY_EVENT_TIME, "CAST(size(members) AS BIGINT) AS family_size"
        )
        update_totals(
            batch,
            candidates,
            sizes_table,
            target,
            lambda rows: rows.selectExpr("family_size", "1L AS n_families"),
        )

    return _start_family_job(spark, families, settings, process)


def sessions_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_edit_sessions_job`."""
    return KeyedTable(path, ["family_id", "session_start"])


def start_edit_sessions_job(
    spark: SparkSession,
    families: Topic,
    table: str,
    settings: JobSettings,
    *,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Group each family's snapshots at most ``gap`` apart into sessions, storing each session's final members.

    Spark's session windows require a watermark and drop records behind it. These sessions never
    close: a late snapshot extends or merges stored sessions, and the superseded ones are deleted.
    """
    target = sessions_table(table)

    def process(batch: MicroBatch) -> None:
        snapshots = batch.rows.filter("record_ts IS NOT NULL").select(
            *membership.SNAPSHOT_COLUMNS
        )
        stored_sessions = batch.recall(target, snapshots.select("family_id"))
        batch.upsert(
            target,
            _compute_session_changes(
                snapshots.distinct(), stored_sessions, micros(gap)
            ),
        )

    return _start_family_job(spark, families, settings, process, drop_repeats=True)


def _compute_session_changes(
    snapshots: DataFrame, stored_sessions: DataFrame | None, gap_micros: int
) -> DataFrame:
    """Return upserts for new or changed sessions, and deletes for the stored sessions they supersede."""
    # Snapshots in the same gap-sized time slot always share a session. Pre-aggregating them leaves one row per
    # slot even for a hot family, so the windows below are bounded by the time span rather than the data volume.
    bucketed = snapshots.selectExpr(
        "family_id",
        f"unix_micros(record_ts) - pmod(unix_micros(record_ts), {gap_micros}) AS slot",
        "record_ts AS session_start",
        "record_ts AS session_end",
        "1L AS n_snapshots",
        "seq",
        "members",
    )
    partial_sessions = (
        _merge_sessions(bucketed.groupBy("family_id", "slot"))
        .drop("slot")
        .withColumn("is_new", lit(True))
    )

    window_prefix = "PARTITION BY family_id ORDER BY session_start, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cutoff_expr = f"max(unix_micros(session_end)) OVER ({window_prefix} 1 PRECEDING) + {gap_micros}"
    flagged = union_all([partial_sessions, stored_sessions]).selectExpr(
        "*", f"unix_micros(session_start) > {cutoff_expr} AS opens"
    )
    numbered = flagged.selectExpr(
        "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS session"
    )
    merged = _merge_sessions(
        numbered.groupBy("family_id", "session"),
        "bool_or(is_new) AS is_new",
        "collect_list(IF(is_new, NULL, session_start)) AS stored_starts",
    )
    changes = merged.filter("is_new").selectExpr(
        "*", "explode(array_union(stored_starts, array(session_start))) AS start"
    )
    return changes.selectExpr(
        "family_id",
        "start AS session_start",
        "session_end",
        "n_snapshots",
        "seq",
        "members",
        f"start != session_start AS {DELETED}",
    )


def _merge_sessions(grouped: GroupedData, *extra_aggregates: str) -> DataFrame:
    """Merge each group of partial sessions into one, taking ``seq`` and ``members`` from its latest snapshot."""
    aggregates = [
        "min(session_start) AS session_start",
        "sum(n_snapshots) AS n_snapshots",
        "max(struct(session_end, seq, members)) AS ending",
    ]
    return (
        grouped.agg(*map(expr, [*aggregates, *extra_aggregates]))
        .select("*", "ending.*")
        .drop("ending")
    )


def components_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_kinship_job`."""
    return KeyedTable(path, ["member_id"])


def start_kinship_job(
    spark: SparkSession, families: Topic, table: str, settings: JobSettings
) -> StreamingQuery:
    """Maintain each member's ``component_id``: the smallest member ID ever connected to it through families.

    Each stored component is contracted to a single node, and each known family is represented by one member.
    The graph therefore scales with the batch size, and only members whose label changes are written.
    """
    representatives_table = KeyedTable(
        settings.state_path("family_delegates"), ["family_id"]
    )
    target = components_table(table)

    def process(batch: MicroBatch) -> None:
        batch_memberships = batch.keep(
            batch.rows.selectExpr(
                "family_id", "explode(members) AS member_id"
            ).distinct()
        )
        memberships = union_all(
            [
                batch_memberships,
                batch.recall(
                    representatives_table, batch_memberships.select("family_id")
                ),
            ]
        )
        batch.upsert(
            representatives_table,
            batch_memberships.groupBy("family_id").agg(
                F.min("member_id").alias("member_id")
            ),
        )

        stored_labels = batch.recall(target, memberships.select("member_id"))
        if stored_labels is None:
            batch.upsert(target, _compute_components(memberships))
            return
        nodes = salted_lookup_join(
            memberships,
            batch.keep(stored_labels),
            "member_id",
            "left",
            hot_keys=batch.hot_keys,
        )
        contracted = nodes.selectExpr(
            "family_id", "coalesce(component_id, member_id) AS member_id"
        ).distinct()
        labels = _compute_components(batch.keep(contracted))
        component_merges = (
            batch.keep(labels)
            .filter("member_id != component_id")
            .toDF("component_id", "merged_into")
        )
        relabeled = salted_lookup_join(
            batch.recall(target), component_merges, "component_id"
        ).select("member_id", "merged_into")
        new_members = labels.join(
            stored_labels.selectExpr("component_id AS member_id").distinct(),
            "member_id",
            "anti",
        )
        batch.upsert(target, new_members.union(relabeled))

    return _start_family_job(spark, families, settings, process)


def _compute_components(memberships: DataFrame) -> DataFrame:
    hot_keys = no_hot_keys_if_small(memberships.sparkSession, memberships.count())
    edges = with_group_aggregates(
        memberships, "family_id", "min(member_id) AS head", hot_keys=hot_keys
    )
    return member_components(
        checkpointed(edges.select("member_id", "head").distinct()), hot_keys=hot_keys
    )


def _start_family_job(
    spark: SparkSession,
    families: Topic,
    settings: JobSettings,
    process: Callable[[MicroBatch], None],
    drop_repeats: bool = False,
) -> StreamingQuery:
    inputs = {"families": Input(families, membership.decode_snapshots)}
    return start_job(spark, inputs, process, settings, drop_repeats=drop_repeats)
