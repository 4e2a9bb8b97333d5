"""User-defined functions with per-key state, run as streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import text_joins
from keyloom.jobs.keyed import (
    COLLECT_BACKLOG,
    ROSTER_CHANGES,
    RUNNING_TOTALS,
    start_keyed_job,
)
from keyloom.operators.membership import decode_snapshots
from keyloom.operators.products import decode_operands
from keyloom.operators.records import from_records
from keyloom.queries._captures import FAMILIES, OPERANDS, TEXTS, Captures, ScratchDir
from keyloom.streaming.runner import Input


def keyed_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots through a stateful flat map that emits join, leave and rejoin events per family."""
    output = ScratchDir(spark).run_to_topic(
        start_keyed_job,
        {
            "families": Input(
                Captures(spark, data_dir).topic(FAMILIES), decode_snapshots
            )
        },
        function=ROSTER_CHANGES,
        select=lambda batch: batch.rows.select("family_id", "seq", "members"),
        key="family_id",
    )
    changes = from_records(
        output, ROSTER_CHANGES.output_schema, key="family_id", keep=["seq"]
    )
    return changes.select("seq", "member_id", "family_id", "change_kind")


def keyed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operands through a stateful map that emits per-key running totals for each record."""
    output = ScratchDir(spark).run_to_topic(
        start_keyed_job,
        {"operands": Input(Captures(spark, data_dir).topic(OPERANDS), decode_operands)},
        function=RUNNING_TOTALS,
        select=lambda batch: batch.rows.filter("key_text IS NOT NULL").select(
            "key_text", "seq", "a", "b"
        ),
        key="key_text",
    )
    return from_records(output, RUNNING_TOTALS.output_schema, keep=["seq"])


def keyed_co_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-process both text streams, buffering left records until a right record with the same key flushes them."""
    output = ScratchDir(spark).run_to_topic(
        start_keyed_job,
        text_joins.text_inputs(*Captures(spark, data_dir).topics(*TEXTS).values()),
        function=COLLECT_BACKLOG,
        select=text_joins.text_arrivals,
        key="key_text",
        order=text_joins.ARRIVAL,
    )
    return from_records(output, COLLECT_BACKLOG.output_schema, keep=["seq"])
