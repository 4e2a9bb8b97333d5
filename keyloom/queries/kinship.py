"""Graph queries over members and families connected by shared membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.analytics import kinship, neighbourhoods, overlaps
from keyloom.jobs.families import components_table, start_kinship_job
from keyloom.plans.salting import with_group_aggregates
from keyloom.queries._captures import FAMILIES, Captures, ScratchDir


def member_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's relatives: everyone who currently shares a family with them."""
    return kinship.find_relatives(Captures(spark, data_dir).current_sets()).selectExpr(
        "member_id",
        "n_families",
        "CAST(size(relatives) AS BIGINT) AS n_relatives",
        "to_json(relatives) AS relatives",
    )


def extended_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's relatives at one, two and three hops."""
    return neighbourhoods.count_relatives_by_distance(
        Captures(spark, data_dir).current_sets(), max_distance=3
    )


def kinship_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into connected components based on their current families."""
    return kinship.find_family_components(Captures(spark, data_dir).current_sets())


def kinship_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's shortest path to their component's anchor, the member with the most families."""
    return kinship.compute_anchor_distances(Captures(spark, data_dir).current_sets())


def kinship_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities within each connected component."""
    return kinship.detect_communities(Captures(spark, data_dir).current_sets())


def stream_kinship_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and maintain connected components over all past and current memberships."""
    table_path = ScratchDir(spark).run_to_table(
        start_kinship_job, Captures(spark, data_dir).topic(FAMILIES)
    )
    members = with_group_aggregates(
        components_table(table_path).read(spark),
        "component_id",
        "count(*) AS n_members",
    )
    return members.select("member_id", "component_id", "n_members")


def family_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of families that currently share members."""
    return overlaps.find_overlapping_families(Captures(spark, data_dir).current_sets())


def duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map families with identical members to a canonical ID."""
    return overlaps.duplicate_families(Captures(spark, data_dir).current_sets())


def approx_similar_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of families whose all-time member sets have a Jaccard similarity of at least 0.5."""
    return overlaps.find_similar_rosters(
        Captures(spark, data_dir).snapshots(), threshold=0.5
    )
