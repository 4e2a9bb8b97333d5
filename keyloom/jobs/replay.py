"""Replay captured topics through a streaming job step by step, in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from keyloom.plans.frames import union_all
from keyloom.sources import files
from keyloom.sources.topics import FolderTopic
from keyloom.streaming.steps import split_by_seq_range


def replay_in_steps(
    spark: SparkSession,
    captures: Sequence[FolderTopic],
    start_job: Callable[..., StreamingQuery],
    folder: str,
    steps: int,
) -> None:
    """Split completed captures into roughly equal ``seq`` ranges and run a job on each range in order.

    The captures are read once and staged in ``folder``. A rerun with the same folder skips completed
    steps. Jobs backed by state tables can do this themselves through the ``step_rows`` setting;
    this function also supports jobs that use Spark's state store.

    Args:
        start_job: Takes one topic per capture and starts the job. It must always use the same checkpoint
            and no trigger interval.
    """
    records = union_all(
        capture.read(spark).withColumn("input", lit(index))
        for index, capture in enumerate(captures)
    )
    inputs = [
        FolderTopic(files.join(folder, f"input-{index}"))
        for index in range(len(captures))
    ]
    for step_name, step_records in split_by_seq_range(records, lambda: steps, folder):
        for index, topic in enumerate(inputs):
            topic.append(
                step_records.filter(col("input") == index).drop("input"), step_name
            )
        start_job(*inputs).awaitTermination()
