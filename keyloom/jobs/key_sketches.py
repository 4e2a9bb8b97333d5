"""Jobs that profile topic keys using sketches, whose size does not grow with key cardinality.

Both are standard streaming aggregations: each task pre-aggregates its rows into sketches before the
shuffle, and Spark's state store persists the merged sketches across batches and restarts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, hll_sketch_estimate, hll_union_agg, lit
from pyspark.sql.streaming import StreamingQuery

from keyloom import session
from keyloom.functions.sketches import MERGE_BUCKETS, distinct_sketch, merge_bucket
from keyloom.functions.text import decode_utf8
from keyloom.functions.time import utc_date
from keyloom.plans.frames import union_all
from keyloom.sources.tables import KeyedTable
from keyloom.sources.topics import Topic
from keyloom.streaming.settings import JobSettings, open_streams, start_writing

# A frequent-items sketch tracking n keys has an error below 3.5 / n of the row count: under 0.1% here.
_MAX_TRACKED_KEYS = 4096


def daily_keys_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_distinct_keys_job`."""
    return KeyedTable(path, ["source_table", "event_date"])


def start_distinct_keys_job(
    spark: SparkSession, topics: Mapping[str, Topic], table: str, settings: JobSettings
) -> StreamingQuery:
    """Maintain an HLL sketch of distinct keys per topic and UTC day. Late records update their own event date."""
    job_id, keys = _read_key_stream(spark, topics, settings)
    by_day = keys.filter("record_ts IS NOT NULL").groupBy(
        "source_table", utc_date("record_ts").alias("event_date")
    )
    sketches = by_day.agg(distinct_sketch("key_text").alias("sketch"))
    return _start_sketch_job(sketches, daily_keys_table(table), job_id, settings)


def estimate_distinct_keys(spark: SparkSession, table: str) -> DataFrame:
    """Estimate each topic's daily and cumulative distinct key counts from the stored sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("source_table").orderBy("event_date")
    )
    estimates = {
        "keys_on_day": hll_sketch_estimate("sketch"),
        "keys_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return daily_keys_table(table).read(spark).withColumns(estimates).drop("sketch")


def frequent_keys_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_hot_keys_job`."""
    return KeyedTable(path, ["source_table", "lane"])


def start_hot_keys_job(
    spark: SparkSession, topics: Mapping[str, Topic], table: str, settings: JobSettings
) -> StreamingQuery:
    """Maintain an exact count of keyed rows and a frequent-keys sketch per topic, in a fixed number of buckets."""
    job_id, keys = _read_key_stream(spark, topics, settings)
    by_bucket = keys.select("*", merge_bucket()).groupBy("source_table", "lane")
    sketch = expr(f"approx_top_k_accumulate(key_text, {_MAX_TRACKED_KEYS}) AS sketch")
    return _start_sketch_job(
        by_bucket.agg(expr("count(*) AS n_rows"), sketch),
        frequent_keys_table(table),
        job_id,
        settings,
    )


def estimate_hot_keys(spark: SparkSession, table: str, share: float) -> DataFrame:
    """Return the keys whose estimated row count is at least ``share`` of their topic's total."""
    top_k = math.ceil(2 / share)
    if top_k > _MAX_TRACKED_KEYS / 4:
        raise ValueError(f"A share of {share} is too close to the sketches' error")
    by_topic = frequent_keys_table(table).read(spark).groupBy("source_table")
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}), {top_k}) AS frequent"
    merged = by_topic.agg(expr("sum(n_rows) AS total_rows"), expr(top_k_expr))
    estimates = merged.selectExpr(
        "source_table", "inline(frequent) AS (key_text, estimated_rows)", "total_rows"
    )
    return estimates.filter(col("estimated_rows") >= col("total_rows") * share)


def _start_sketch_job(
    sketches: DataFrame, table: KeyedTable, job_id: str, settings: JobSettings
) -> StreamingQuery:
    """Start the aggregation. Its state is only a few rows, so state partitions are capped even on a large cluster."""
    spark = sketches.sparkSession
    n_partitions = min(spark.sparkContext.defaultParallelism, MERGE_BUCKETS)
    with session.settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        return start_writing(sketches, table.upsert, job_id, settings)


def _read_key_stream(
    spark: SparkSession, topics: Mapping[str, Topic], settings: JobSettings
) -> tuple[str, DataFrame]:
    job_id, streams = open_streams(spark, topics, settings)
    records = union_all(
        stream.withColumn("source_table", lit(name)) for name, stream in streams.items()
    )
    keyed_records = records.filter("record_key IS NOT NULL")
    return job_id, keyed_records.select(
        "source_table", decode_utf8("record_key").alias("key_text"), "record_ts"
    )
