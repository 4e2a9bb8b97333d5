"""Jobs that consume the operand topic, whose values are ``{"a": ..., "b": ...}``."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.time import utc_hour
from keyloom.operators.products import decode_operands, with_sum
from keyloom.operators.records import assign_record_positions, to_records
from keyloom.plans.frames import union_all
from keyloom.sources.tables import KeyedTable
from keyloom.sources.topics import Topic
from keyloom.streaming.runner import Input, MicroBatch, start_job
from keyloom.streaming.settings import JobSettings


def start_computed_column_job(
    spark: SparkSession, operands: Topic, output: Topic, settings: JobSettings
) -> StreamingQuery:
    """Append ``{"a":A,"b":B,"c":A+B}`` for each valid record, preserving its key byte for byte."""

    def process(batch: MicroBatch) -> None:
        sums = with_sum(batch.rows, settings.strict)
        batch.publish(
            output,
            assign_record_positions(
                to_records(sums, "record_key", ["a", "b", "c"], keep=["seq"]), "seq"
            ),
        )

    return start_job(
        spark, {"operands": Input(operands, decode_operands)}, process, settings
    )


def hourly_totals_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_hourly_totals_job`."""
    return KeyedTable(path, ["hour_start"])


def start_hourly_totals_job(
    spark: SparkSession, operands: Topic, table: str, settings: JobSettings
) -> StreamingQuery:
    """Maintain the count, exact sum and maximum of ``a + b`` per UTC hour of event time.

    The hourly windows never close: a record that arrives weeks late still updates its window.
    """
    target = hourly_totals_table(table)

    def process(batch: MicroBatch) -> None:
        sums = with_sum(batch.rows.filter("record_ts IS NOT NULL"), settings.strict)
        records = sums.select("seq", utc_hour("record_ts").alias("hour_start"), "c")
        increments = records.distinct().selectExpr(
            "hour_start",
            "1L AS n_records",
            "IF(c IS NULL, 1L, 0L) AS n_null",
            "CAST(coalesce(c, 0) AS DECIMAL(38, 0)) AS total_c",
            "c AS max_c",
        )
        by_hour = union_all(
            [increments, batch.recall(target, records.select("hour_start"))]
        ).groupBy("hour_start")
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_records", "n_null", "total_c")
        ]
        batch.upsert(target, by_hour.agg(*sum_exprs, F.max("max_c").alias("max_c")))

    return start_job(
        spark,
        {"operands": Input(operands, decode_operands)},
        process,
        settings,
        drop_repeats=True,
    )
