"""Incrementally maintain totals over an updating table by retracting old rows and adding their replacements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, negative

from keyloom.operators.latest import latest_per_key
from keyloom.plans.frames import union_all
from keyloom.sources.tables import KeyedTable
from keyloom.streaming.runner import MicroBatch


def update_totals(
    batch: MicroBatch,
    updates_df: DataFrame,
    latest_table: KeyedTable,
    totals_table: KeyedTable,
    contribution_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the latest row per key and apply the resulting deltas to the totals.

    Args:
        updates_df: The batch's rows, with the same columns as ``latest_table``.
        latest_table: A ranked table. Its first key column identifies the entity being counted. An entity
            may have multiple rows.
        totals_table: One row per group. The first measure is the entity count; a group is deleted when it is 0.
        contribution_fn: Maps the latest rows to one row per entity, with its group and contribution to each measure.
    """
    incoming_df = batch.keep(
        latest_per_key(updates_df, latest_table.keys, latest_table.rank)
    )
    existing_df = batch.recall(latest_table, incoming_df.select(latest_table.keys[0]))
    merged_df = (
        incoming_df
        if existing_df is None
        else latest_per_key(
            incoming_df.unionByName(batch.keep(existing_df)),
            latest_table.keys,
            latest_table.rank,
        )
    )
    additions_df = contribution_fn(merged_df)
    measures = [name for name in additions_df.columns if name not in totals_table.keys]
    retractions_df = (
        None
        if existing_df is None
        else contribution_fn(existing_df).withColumns(
            {name: negative(name) for name in measures}
        )
    )
    combined_df = union_all([batch.recall(totals_table), additions_df, retractions_df])
    totals_df = combined_df.groupBy(*totals_table.keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    batch.upsert(latest_table, incoming_df)
    batch.replace(totals_table, totals_df.filter(col(measures[0]) > 0))
