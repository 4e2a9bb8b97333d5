"""Approximate statistics from bounded-size sketches, for sizing jobs before they run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, percentile_approx, theta_union_agg

from keyloom.analytics.topic_health import with_key_text
from keyloom.functions.sketches import (
    LOG_SKETCH_SIZE,
    distinct_sketch,
    merge_bucket,
    set_sketch,
)
from keyloom.functions.time import utc_date
from keyloom.operators.ordering import with_prior_max_timestamp
from keyloom.plans.frames import union_all

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def build_daily_member_sketches(snapshots: DataFrame) -> DataFrame:
    """Build an HLL sketch of the distinct members for each UTC day that has a snapshot."""
    dated_snapshots = snapshots.filter("record_ts IS NOT NULL").withColumn(
        "event_date", utc_date("record_ts")
    )
    daily_members = dated_snapshots.selectExpr(
        "event_date", "explode_outer(members) AS member_id"
    )
    return daily_members.groupBy("event_date").agg(
        distinct_sketch("member_id").alias("sketch")
    )


def estimate_rolling_distinct_members(
    daily_sketches: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Estimate distinct members over trailing windows of ``spans`` calendar days, for each day with a sketch."""

    def rolling_count_sql(days: int) -> str:
        window = f"ORDER BY unix_date(event_date) RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window})) AS members_{days}d"

    return daily_sketches.selectExpr("event_date", *map(rolling_count_sql, spans))


def estimate_lateness_quantiles(
    records: DataFrame, percent_levels: Sequence[int]
) -> DataFrame:
    """Estimate lateness quantiles of late records per ``source_table``, in ms behind the key's prior max timestamp."""
    keys = ["source_table", "key_text"]
    timestamped_records = (
        with_key_text(records)
        .filter("record_ts IS NOT NULL")
        .select(*keys, "seq", "record_ts")
    )
    lateness = with_prior_max_timestamp(timestamped_records, keys).selectExpr(
        "source_table", "lateness_micros DIV 1000 AS lateness_ms"
    )
    late_by_source = lateness.filter("lateness_ms > 0").groupBy("source_table")
    probabilities = [level / 100 for level in percent_levels]
    quantiles = late_by_source.agg(
        lit(list(percent_levels)).alias("percent_level"),
        count("*").alias("n_late"),
        percentile_approx("lateness_ms", probabilities, _QUANTILE_ACCURACY).alias(
            "lateness_ms"
        ),
    )
    quantile_rows = quantiles.selectExpr(
        "source_table", "n_late", "inline(arrays_zip(percent_level, lateness_ms))"
    )
    return quantile_rows.select(*quantiles.columns)


def estimate_key_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of estimated distinct and shared key counts for two raw topics, without shuffling keys."""
    keys = union_all(
        with_key_text(records).selectExpr(f"key_text AS {name}")
        for name, records in (("l", left), ("r", right))
    )
    partial_sketches = (
        keys.select("*", merge_bucket())
        .groupBy("lane")
        .agg(*(set_sketch(side).alias(side) for side in "lr"))
    )
    return partial_sketches.agg(
        *(theta_union_agg(side, LOG_SKETCH_SIZE).alias(side) for side in "lr")
    ).selectExpr(
        "theta_sketch_estimate(l) AS left_keys",
        "theta_sketch_estimate(r) AS right_keys",
        "theta_sketch_estimate(theta_intersection(l, r)) AS shared_keys",
    )
