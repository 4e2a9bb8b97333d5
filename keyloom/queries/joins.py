"""The latest-value join of the text topics and the latest-table join of the factor topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keyloom.analytics import join_audits
from keyloom.analytics.topic_health import with_key_text
from keyloom.functions.json import RecordType, bind_json
from keyloom.functions.numbers import checked_product
from keyloom.jobs import delivery, text_joins
from keyloom.jobs import products as product_jobs
from keyloom.jobs.replay import replay_in_steps
from keyloom.operators import joins, products
from keyloom.operators.ordering import with_replay_rank
from keyloom.operators.records import restore_cause_seq, from_records
from keyloom.plans.frames import union_all
from keyloom.queries._captures import (
    FACTORS,
    OUT_KEY,
    OUT_VALUE,
    TEXTS,
    UPSERTS,
    Captures,
    ScratchDir,
)
from keyloom.sources.tables import KeyedTable
from keyloom.streaming.settings import JobSettings


def latest_event_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the ``k`` properties of each user's latest click and latest purchase."""

    def multiply(click: Column, purchase: Column) -> dict[str, Column]:
        return {
            "click_k": click.k,
            "purchase_k": purchase.k,
            "product": checked_product(click.k, purchase.k),
        }

    events = bind_json(
        Captures(spark, data_dir).table("events"),
        col("props"),
        RecordType("k BIGINT"),
        "problem",
    )
    order_cols = ["ts", "event_id", "k"]
    return joins.latest_table_join(
        *_split_clicks_and_purchases(events, order_cols),
        ["user_id"],
        order_cols,
        combine=multiply,
    )


def join_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click or purchase to the user's last event of the other type and compute value and time deltas."""

    def compute_deltas(click: Column, purchase: Column) -> dict[str, Column]:
        seconds = (purchase.ts - click.ts).cast("decimal(20, 6)")
        return {
            "value_gap": purchase.value - click.value,
            "gap_micros": (seconds * 1_000_000).cast("long"),
        }

    inputs = _split_clicks_and_purchases(
        Captures(spark, data_dir).table("events"), ["event_id", "ts", "value"]
    )
    pairs = joins.latest_value_join(
        *inputs,
        ["user_id"],
        ["event_id"],
        tie_break=["ts", "value"],
        combine=compute_deltas,
    )
    event_type_expr = "IF(side = 'left', 'click', 'purchase') AS event_type"
    return pairs.selectExpr(
        "user_id", "event_id", event_type_expr, "value_gap", "gap_micros"
    )


def _split_clicks_and_purchases(
    events: DataFrame, columns: list[str]
) -> list[DataFrame]:
    return [
        events.filter(col("event_type") == event_type).select("user_id", *columns)
        for event_type in ("click", "purchase")
    ]


def latest_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each text record to the other topic's most recently received record with the same key."""
    captures = Captures(spark, data_dir)
    return text_joins.text_pairs(
        joins.latest_value_join(
            *captures.texts(), ["key_text"], hot_keys=captures.hot_keys(*TEXTS)
        )
    )


def unpaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text records that the latest-value join never matches."""
    captures = Captures(spark, data_dir)
    unmatched = join_audits.unpaired_records(
        *captures.texts(), ["key_text"], hot_keys=captures.hot_keys(*TEXTS)
    )
    return unmatched.select(
        "side", "seq", "key_text", "value_text", "replaced_by", "fate"
    )


def replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each key's records across both text topics using only timestamps and offsets."""
    captures = Captures(spark, data_dir)
    position_cols = ["partition_id", "record_offset", "seq"]
    records = union_all(
        with_key_text(captures.records(name)).selectExpr(
            "key_text", f"{index} AS lane", *position_cols, "record_ts"
        )
        for index, name in enumerate(TEXTS)
    )
    ranked = with_replay_rank(records, ["key_text"], ["lane"], position_cols)
    return ranked.selectExpr(
        "IF(lane = 0, 'left', 'right') AS side",
        "seq",
        "key_text",
        "effective_ts",
        "replay_rank",
    )


def mirrored_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both text topics and write each joined pair in both directions."""
    topics = Captures(spark, data_dir).topics(*TEXTS).values()
    output = ScratchDir(spark).run_to_topic(text_joins.start_mirrored_join_job, *topics)
    return output.selectExpr("side", "seq", "direction", OUT_KEY, OUT_VALUE)


def stream_fresh_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both text topics and enrich each record with its match if their timestamps are at most a day apart."""
    topics = Captures(spark, data_dir).topics(*TEXTS).values()
    output = ScratchDir(spark).run_to_topic(
        text_joins.start_fresh_value_join_job, *topics
    )
    return from_records(output, text_joins.MATCH_SCHEMA, keep=["side", "seq"])


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the latest-value join of the text topics, expiring a key's state after a week of inactivity."""
    topics = Captures(spark, data_dir).topics(*TEXTS).values()
    output = ScratchDir(spark).run_to_topic(text_joins.start_expiring_join_job, *topics)
    return from_records(output, text_joins.PAIR_SCHEMA, keep=["side", "seq"])


def idle_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expiring join's lost matches and peak number of keys in state for five idle timeouts."""
    texts = Captures(spark, data_dir).texts("record_ts")
    return join_audits.evaluate_idle_timeouts(
        *texts, ["key_text"], hours=[1, 6, 24, 168, 672]
    )


def latest_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each key's latest factors by event time order."""
    return products.current_products(*Captures(spark, data_dir).factors())


def latest_table_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each key's product, including the factors used in each update."""
    captures = Captures(spark, data_dir)
    changes = products.product_changes(
        *captures.factors(), hot_keys=captures.hot_keys(*FACTORS)
    )
    return changes.select("side", "seq", "key_text", "change_no", "a", "b", "product")


def event_time_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each factor ``a`` by the factor ``b`` that was valid as of its timestamp."""
    captures = Captures(spark, data_dir)
    joined = joins.asof_join(
        *captures.factors(), products.JOIN_KEYS, hot_keys=captures.hot_keys(*FACTORS)
    )
    multiplied = joined.withColumns(products.multiply(col("left"), col("right")))
    return multiplied.select(
        "left.seq", "key_text", "left.record_ts", "a", "b_seq", "b", "product"
    )


def product_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each key's product history as event-time validity intervals."""
    captures = Captures(spark, data_dir)
    history = KeyedTable(
        ScratchDir(spark).path("product_history"), ["key_text", "valid_from"]
    )
    history.replace(
        products.product_intervals(
            *captures.factors(), hot_keys=captures.hot_keys(*FACTORS)
        )
    )
    return history.read(spark)


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys that have only one of the two factors."""
    return join_audits.find_unmatched_keys(*Captures(spark, data_dir).factors())


def arrival_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose latest product differs between arrival order and event-time order."""
    return join_audits.find_order_conflicts(*Captures(spark, data_dir).factors())


def latest_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both factor topics and upsert the product after every change."""
    topics = Captures(spark, data_dir).topics(*FACTORS).values()
    output = ScratchDir(spark).run_to_topic(
        product_jobs.start_latest_product_job, *topics
    )
    return output.selectExpr("side", "seq", OUT_KEY, OUT_VALUE)


def stepwise_product_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both factor topics through the product job in three steps, restarting the job for each step."""
    scratch = ScratchDir(spark)
    output = scratch.topic("products")
    job = partial(
        product_jobs.start_latest_product_job,
        spark,
        output=output,
        settings=scratch.settings(),
    )
    replay_in_steps(
        spark,
        list(Captures(spark, data_dir).topics(*FACTORS).values()),
        job,
        scratch.path("steps"),
        3,
    )
    return restore_cause_seq(output.read_output(spark)).selectExpr(
        "side", "seq", OUT_KEY, OUT_VALUE
    )


def product_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the product job to a sink job that maintains a table of each key's product and upsert count."""
    scratch = ScratchDir(spark)
    factors = Captures(spark, data_dir).topics(*FACTORS).values()
    upserts = scratch.topic("products")
    table_path = scratch.path("table")
    sink_settings = JobSettings(scratch.path("second-job"))
    product_jobs.start_latest_product_job(
        spark, *factors, upserts, scratch.settings()
    ).awaitTermination()
    delivery.start_counting_sink_job(
        spark, upserts, table_path, sink_settings, schema=products.PRODUCT_SCHEMA
    ).awaitTermination()
    return (
        delivery.counted_upsert_table(table_path)
        .read(spark)
        .select("key_text", "product", "n_upserts")
    )


def product_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a product table from the upsert topic, and merge the current products into it."""
    topics = Captures(spark, data_dir).topics(*FACTORS, UPSERTS).values()
    return product_jobs.run_product_merge_job(
        spark, *topics, ScratchDir(spark).path("products")
    )


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both factor topics and aggregate the current products by last update date."""
    topics = Captures(spark, data_dir).topics(*FACTORS).values()
    table_path = ScratchDir(spark).run_to_table(
        product_jobs.start_product_totals_job, *topics
    )
    return product_jobs.product_totals_table(table_path).read(spark)


def stream_join_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both factor topics and alert on keys that remain unmatched for more than a day."""
    topics = Captures(spark, data_dir).topics(*FACTORS).values()
    table_path = ScratchDir(spark).run_to_table(
        product_jobs.start_join_timeouts_job, *topics
    )
    return product_jobs.alerts_table(table_path).read(spark)
