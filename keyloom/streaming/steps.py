"""Split captured records into consecutive ``seq`` ranges to process them in arrival order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from keyloom.sources import files

_STEP = "step_number"


def split_by_seq_range(
    df: DataFrame, count_steps: Callable[[], int], staging_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Split ``df`` into ``seq`` ranges of roughly equal row count, and yield each step's name and records in order.

    A file limit cannot do this, because files are unordered and their boundaries differ between inputs.
    Instead, the records are written to ``staging_dir`` in one pass, partitioned by range. A step is marked
    complete when the next one is requested. Calling again with the same directory skips completed steps.
    """
    spark = df.sparkSession
    boundaries_path = files.join(staging_dir, "boundaries.json")
    if not files.exists(spark, boundaries_path):
        n_steps = count_steps()
        if n_steps <= 1:
            yield _name(0), df
            return
        # Persist the boundaries, because approximate percentiles can differ between runs.
        (boundaries,) = df.agg(
            percentile_approx("seq", [step / n_steps for step in range(1, n_steps)])
        ).first()
        files.write_text(
            spark, boundaries_path, json.dumps(sorted(set(boundaries or [])))
        )
    boundaries = json.loads(files.read_text(spark, boundaries_path))
    file_names = set(files.list_names(spark, staging_dir))
    pending_steps = [
        step
        for step in range(len(boundaries) + 1)
        if f"{_name(step)}.done" not in file_names
    ]
    if not pending_steps:
        return
    lower_boundaries = F.filter(
        lit(boundaries).cast("array<long>"), lambda boundary: boundary < col("seq")
    )
    bucketed_df = df.withColumn(_STEP, size(lower_boundaries))
    records_path = files.join(staging_dir, "records")
    staged_output = files.write_once(bucketed_df, records_path, [_STEP])
    staged_df = spark.read.schema(bucketed_df.schema).parquet(records_path)
    for step in pending_steps:
        yield _name(step), staged_df.filter(col(_STEP) == step).drop(_STEP)
        files.write_text(spark, files.join(staging_dir, f"{_name(step)}.done"), "")
    if staged_output is not None:
        staged_output.remove()


def _name(step: int) -> str:
    return f"step-{step:06d}"
