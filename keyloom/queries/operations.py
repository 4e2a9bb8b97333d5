"""Operational queries: job deployment, topic health checks and capacity planning estimates."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from keyloom import session
from keyloom.analytics import estimates, topic_health
from keyloom.functions.text import decode_utf8
from keyloom.jobs import key_sketches, live, maintenance, text_joins
from keyloom.jobs import membership as membership_jobs
from keyloom.jobs import products as product_jobs
from keyloom.operators import products
from keyloom.operators.membership import decode_snapshots
from keyloom.operators.records import restore_cause_seq
from keyloom.plans.frames import union_all
from keyloom.queries._captures import (
    FACTOR_A,
    FACTOR_B,
    FACTORS,
    FAMILIES,
    JOB_INPUTS,
    LEFT_TEXT,
    OPERANDS,
    OUT_KEY,
    OUT_VALUE,
    RIGHT_TEXT,
    TEXTS,
    Captures,
    ScratchDir,
)
from keyloom.sources.offsets import EARLIEST, StartPosition, filter_from_position
from keyloom.sources.tables import KeyedTable
from keyloom.sources.topics import Topic
from keyloom.streaming.settings import JobSettings

_REWIND_TS = datetime(2025, 2, 17, tzinfo=timezone.utc)
_CAPTURE_TABLE_BY_TOPIC = {
    "families": FAMILIES,
    "notes-left": LEFT_TEXT,
    "notes-right": RIGHT_TEXT,
    "operands": OPERANDS,
    "factors-a": FACTOR_A,
    "factors-b": FACTOR_B,
}
_JSON_DECODERS = {
    FAMILIES: decode_snapshots,
    OPERANDS: products.decode_operands,
    FACTOR_A: products.decode_factor_a,
    FACTOR_B: products.decode_factor_b,
}


def _run_deployment(
    spark: SparkSession, captures: Captures, **options: object
) -> ScratchDir:
    """Run the four jobs concurrently on the captures, with file-backed topics in place of a broker."""
    scratch = ScratchDir(spark)

    def open_topic(name: str, group: str | None) -> Topic:
        return (
            scratch.topic(name)
            if group is None
            else captures.topic(_CAPTURE_TABLE_BY_TOPIC[name])
        )

    live.await_all(
        live.start_all(
            spark, open_topic, scratch.path("checkpoints"), interval=None, **options
        )
    )
    return scratch


def live_broker_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the live deployment on the captures and return every record that each job publishes.

    The products and sums jobs start at the earliest offset. The other two normally start at the latest,
    which would read nothing from a static capture, so they resume from their groups' committed offsets. To
    run on a broker, pass the result of :func:`keyloom.jobs.live.on_broker` to :func:`keyloom.jobs.live.start_all`.
    """
    captures = Captures(spark, data_dir)
    scratch = _run_deployment(
        spark, captures, consumer_offsets=captures.consumer_offsets()
    )
    published = union_all(
        restore_cause_seq(scratch.topic(job.output).read_output(spark)).withColumn(
            "consumer_group", lit(job.group)
        )
        for job in live.DEPLOYMENTS
    )
    return published.selectExpr("consumer_group", "topic", "seq", OUT_KEY, OUT_VALUE)


def consumer_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four jobs from the earliest offset and return each consumer group's committed offsets and counts."""
    deployments = [replace(job, start=EARLIEST) for job in live.DEPLOYMENTS]
    scratch = _run_deployment(spark, Captures(spark, data_dir), deployments=deployments)
    return live.saved_positions(spark, scratch.path("checkpoints")).drop("committed_at")


def keyed_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stateful jobs on Spark's state store and export their final state."""
    captures = Captures(spark, data_dir)
    scratch = ScratchDir(spark)
    jobs = {
        "mirror": (text_joins.start_mirrored_join_job, TEXTS),
        "products": (product_jobs.start_latest_product_job, FACTORS),
        "membership": (membership_jobs.start_membership_job, [FAMILIES]),
    }
    settings = {
        name: JobSettings(scratch.path(f"checkpoints/{name}"), state_store=True)
        for name in jobs
    }
    # Each shuffle partition has its own state store, so using more partitions than cores only adds overhead.
    with session.settings(
        spark, {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    ):
        queries = {
            name: start_job(
                spark,
                *captures.topics(*tables).values(),
                scratch.topic(name),
                settings[name],
            )
            for name, (start_job, tables) in jobs.items()
        }
        live.await_all(queries)

    family_state, member_state = membership_jobs.held_sets(
        spark, settings["membership"]
    )
    membership_exprs = ("family_id AS key_text", "to_json(members) AS held_value")
    state_dfs = [
        text_joins.held_texts(spark, settings["mirror"]).selectExpr(
            "*", "value_text AS held_value"
        ),
        product_jobs.held_factors(spark, settings["products"]).selectExpr(
            "*", "STRING(number) AS held_value"
        ),
        family_state.selectExpr("'family' AS side", *membership_exprs),
        member_state.selectExpr("'member' AS side", "member_id", *membership_exprs),
    ]
    return union_all(state_dfs).selectExpr(
        "side AS state_name", "key_text", "member_id", "held_value"
    )


def topic_repartition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the family topic into 16 partitions and return each record's read state for group ``membership``."""
    captures = Captures(spark, data_dir)
    scratch = ScratchDir(spark)
    output = scratch.topic("repartitioned")
    offsets_path = scratch.path("offsets")
    offsets = captures.consumer_offsets()
    maintenance.run_repartition_job(
        spark, captures.topic(FAMILIES), offsets, output, offsets_path, partitions=16
    )

    unread = (
        filter_from_position(
            captures.records(FAMILIES), StartPosition.of_group(offsets, "membership")
        )
        .select("seq")
        .distinct()
    )
    resume_offsets = StartPosition.of_group(
        maintenance.offsets_table(offsets_path).read(spark), "membership"
    ).offsets
    records = output.read(spark).join(
        unread.selectExpr("seq", "true AS unread"), "seq", "left"
    )
    return records.join(resume_offsets, ["topic", "partition_id"], "left").select(
        "seq",
        "topic",
        decode_utf8("record_key").alias("key_text"),
        col("partition_id").alias("new_partition"),
        col("record_offset").alias("new_offset"),
        expr(
            "IF(unread, 'unread', IF(record_offset >= next_offset, 'again', 'done')) AS read_state"
        ),
    )


def consumer_rewind(
    spark: SparkSession,
    data_dir: str,
    rewind_ts: datetime = _REWIND_TS,
    group: str = "replay",
) -> DataFrame:
    """Return the offsets from which ``group`` replays all records since ``rewind_ts``, with replay counts."""
    records = Captures(spark, data_dir).pooled_records()
    return maintenance.run_rewind_job(
        records, rewind_ts, group, ScratchDir(spark).path("offsets")
    )


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rejected JSON records as dead letters and count all decoding outcomes per day."""
    captures = Captures(spark, data_dir)
    decoded_topics = {
        name: captures.decoded(name, decode) for name, decode in _JSON_DECODERS.items()
    }
    dead_letters = topic_health.store_dead_letters(
        decoded_topics, ScratchDir(spark).path("dead_letters")
    )
    return topic_health.count_daily_outcomes(
        captures.pooled_records(list(decoded_topics)), dead_letters
    )


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each captured partition for duplicate rows and offset gaps."""
    return topic_health.count_offset_gaps(Captures(spark, data_dir).pooled_records())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition."""
    captures = Captures(spark, data_dir)
    return topic_health.consumer_lag(
        captures.pooled_records(), captures.consumer_offsets()
    )


def split_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in more than one partition."""
    return topic_health.find_multi_partition_keys(
        Captures(spark, data_dir).pooled_records()
    )


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and whether a single hot key causes it."""
    return topic_health.compute_partition_skew(
        Captures(spark, data_dir).pooled_records()
    )


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic caused by producer resends per topic and day."""
    return topic_health.compute_resend_rates(Captures(spark, data_dir).pooled_records())


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and value types in each JSON topic, and when each first appeared."""
    return topic_health.profile_json_fields(
        Captures(spark, data_dir).pooled_records(list(_JSON_DECODERS))
    )


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per topic that a watermark delay of zero, a minute, an hour, a day or a week would drop."""
    delays = [0, 60, 3600, 86_400, 604_800]
    return topic_health.count_watermark_drops(
        Captures(spark, data_dir).pooled_records(), JOB_INPUTS, delays
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and estimate their daily and cumulative distinct key counts."""
    topics = Captures(spark, data_dir).topics(*JOB_INPUTS)
    table_path = ScratchDir(spark).run_to_table(
        key_sketches.start_distinct_keys_job, topics
    )
    return key_sketches.estimate_distinct_keys(spark, table_path)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and report every key with at least 1% of its topic's rows, and none with under 0.5%."""
    table_path = ScratchDir(spark).run_to_table(
        key_sketches.start_hot_keys_job, Captures(spark, data_dir).topics(*JOB_INPUTS)
    )
    return key_sketches.estimate_hot_keys(spark, table_path, share=0.0075)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily member sketches and estimate distinct members over rolling 1-, 7- and 28-day windows."""
    sketch_table = KeyedTable(ScratchDir(spark).path("daily_members"), ["event_date"])
    sketch_table.replace(
        estimates.build_daily_member_sketches(Captures(spark, data_dir).snapshots())
    )
    return estimates.estimate_rolling_distinct_members(
        sketch_table.read(spark), spans=[1, 7, 28]
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lateness of each topic's late records."""
    return estimates.estimate_lateness_quantiles(
        Captures(spark, data_dir).pooled_records(), percent_levels=[50, 90, 99]
    )


def approx_join_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each join, estimate the distinct join keys on each side and their overlap."""
    captures = Captures(spark, data_dir)
    return union_all(
        estimates.estimate_key_overlap(*map(captures.records, tables)).select(
            lit(name).alias("join_name"), "*"
        )
        for name, tables in (("text", TEXTS), ("product", FACTORS))
    )
