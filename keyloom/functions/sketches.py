"""Mergeable sketches for approximate distinct counts of a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, hll_sketch_agg, lit, theta_sketch_agg

# 2^14 entries give both sketch types a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14
MERGE_BUCKETS = 64


def merge_bucket() -> Column:
    """Return a bucket column, ``lane``, for two-stage aggregation, so no single task merges every sketch."""
    return expr(f"spark_partition_id() % {MERGE_BUCKETS} AS lane")


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch, which supports unions."""
    return hll_sketch_agg(_add_sketch_prefix(column), LOG_SKETCH_SIZE)


def set_sketch(column: str) -> Column:
    """Aggregate a column into a theta sketch, which is larger than HyperLogLog but also supports intersections."""
    return theta_sketch_agg(_add_sketch_prefix(column), LOG_SKETCH_SIZE)


def _add_sketch_prefix(column: str) -> Column:
    """Prefix every value, because sketches ignore the empty string even though it is a valid key."""
    return concat(lit("="), column)
