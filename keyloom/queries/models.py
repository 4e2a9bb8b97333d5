"""Machine learning models trained on the captured topics."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyloom.analytics import departures, load_forecast, segments
from keyloom.queries._captures import FAMILIES, JOB_INPUTS, Captures, ScratchDir

_DEPARTURE_CUTOFF = datetime(2025, 2, 17, tzinfo=timezone.utc)
_FORECAST_START = datetime(2025, 2, 24, tzinfo=timezone.utc)


def member_departure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = _DEPARTURE_CUTOFF
) -> DataFrame:
    """Train a churn model on outcomes known before ``cutoff`` and score the snapshots at or after it."""
    captures = Captures(spark, data_dir)
    examples = departures.build_churn_examples(
        captures.snapshots(), hot_keys=captures.hot_keys(FAMILIES)
    )
    model_path = ScratchDir(spark).path("departure_model")
    departures.train(examples.filter(col("outcome_ts") < lit(cutoff))).save(model_path)
    scored = departures.score(
        PipelineModel.load(model_path), examples.filter(col("record_ts") >= lit(cutoff))
    )
    return scored.select("seq", "member_id", "family_id", "departed", "probability")


def topic_load_forecast(
    spark: SparkSession, data_dir: str, start: datetime = _FORECAST_START
) -> DataFrame:
    """Forecast hourly record counts per topic for the week from ``start``, training on the prior seven weeks."""
    records = Captures(spark, data_dir).pooled_records()
    counts = load_forecast.count_hourly_records(
        records, JOB_INPUTS, start - timedelta(weeks=7), start + timedelta(weeks=1)
    )
    return load_forecast.forecast(counts, train_until=start)


def family_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster families into five segments by activity and size."""
    return segments.with_segments(
        segments.compute_family_activity(Captures(spark, data_dir).snapshots()),
        n_segments=5,
    )
