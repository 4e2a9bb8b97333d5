"""Forecast hourly record counts per topic using daily and weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from keyloom.functions.time import DAY_SECONDS, HOUR_SECONDS, utc_hour
from keyloom.plans.frames import union_all

# Prior strength: the records a topic needs in a season for its own data to weigh as much as the global factor.
_PRIOR_RECORDS = 200


def count_hourly_records(
    records: DataFrame, sources: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Count distinct records per source and UTC hour in ``[start, end)``, including hours with no records."""
    records_in_range = records.filter(
        (col("record_ts") >= lit(start)) & (col("record_ts") < lit(end))
    )
    observed = records_in_range.select(
        "source_table", utc_hour("record_ts").alias("hour_start"), "seq"
    )
    calendar = records.sparkSession.range(
        int(start.timestamp()), int(end.timestamp()), HOUR_SECONDS, 1
    ).select(
        explode(lit(list(sources))).alias("source_table"),
        timestamp_seconds("id").alias("hour_start"),
    )
    hourly_groups = union_all([observed, calendar]).groupBy(
        "source_table", "hour_start"
    )
    return hourly_groups.agg(count_distinct("seq").alias("actual_records"))


def forecast(counts: DataFrame, train_until: datetime) -> DataFrame:
    """Fit on the :func:`count_hourly_records` output before ``train_until`` and predict the remaining hours.

    A prediction is the topic's mean hourly count multiplied by hour-of-day and day-of-week factors.
    Factors for low-volume topics shrink towards the global factors, while high-volume topics rely on
    their own data. There is one row per topic and hour, so the windows stay small at any volume.
    """
    seconds_sql = "unix_seconds(hour_start)"
    with_training_counts = counts.withColumn(
        "known", when(col("hour_start") < lit(train_until), col("actual_records"))
    )
    features = with_training_counts.selectExpr(
        "*",
        f"pmod({seconds_sql}, {DAY_SECONDS}) AS time_of_day",
        f"pmod(floor({seconds_sql} / {DAY_SECONDS}), 7) AS day_of_week",
        "coalesce(avg(known) OVER (PARTITION BY source_table), 0) AS level",
    )
    prediction_sql = f"level * {_seasonal_factor_sql('time_of_day')} * {_seasonal_factor_sql('day_of_week')} AS forecast_records"
    return features.selectExpr(*counts.columns, prediction_sql).filter(
        col("hour_start") >= lit(train_until)
    )


def _seasonal_factor_sql(season_col: str) -> str:
    """Return SQL for the smoothed ratio of a season's observed records to those expected without seasonality."""

    def smoothed_ratio_sql(partition_by: str, prior: str, prior_weight: int) -> str:
        observed = f"coalesce(sum(known) OVER (PARTITION BY {partition_by}), 0)"
        expected = (
            f"sum(IF(known IS NULL, 0, level)) OVER (PARTITION BY {partition_by})"
        )
        return (
            f"(({observed} + {prior_weight} * {prior}) / ({expected} + {prior_weight}))"
        )

    return smoothed_ratio_sql(
        f"source_table, {season_col}",
        smoothed_ratio_sql(season_col, "1", 1),
        _PRIOR_RECORDS,
    )
