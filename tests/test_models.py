"""Tests that the models outperform simple baselines on held-out data."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from keyloom.analytics import departures, load_forecast, segments
from keyloom.operators.membership import decode_snapshots
from keyloom.queries import models, models_sql
from keyloom.queries._captures_sql import ALL_INPUTS_CTE
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    create_records_df,
    rows_of,
    snapshot,
)


def compute_roc_auc(labels, scores):
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def test_churn_model_meets_auc_threshold_after_cutoff(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored = models.member_departure_model(spark, str(data_dir))
    assert_matches_sql(
        scored.drop("probability"), models_sql.DEPARTURE_OUTCOMES, data_dir
    )
    pdf = scored.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert compute_roc_auc(pdf.departed, pdf.probability) >= 0.65


def test_churn_features_do_not_leak_future_snapshots(spark, any_slices):
    def get_features_before_cutoff(future_members):
        records = [
            snapshot(
                seq, "f", "ABC"[: 1 + seq % 3] if seq < 30 else future_members, seq
            )
            for seq in range(40)
        ]
        examples = departures.build_churn_examples(
            decode_snapshots(create_records_df(spark, records)).accepted
        )
        return sorted(rows_of(examples.where("seq < 30").drop("departed")))

    assert get_features_before_cutoff("ABC") == get_features_before_cutoff("XY")


def test_churn_model_predicts_even_odds_without_training_data(spark):
    records = create_records_df(
        spark, [snapshot(1, "f", "A", 1), snapshot(2, "f", "A", 2)]
    )
    examples = departures.build_churn_examples(decode_snapshots(records).accepted)
    scored = departures.score(departures.train(examples.limit(0)), examples)
    assert scored.first().probability == pytest.approx(0.5)


def test_forecast_outperforms_hourly_mean_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    forecast = models.topic_load_forecast(spark, str(data_dir))
    assert_matches_sql(
        forecast.drop("forecast_records"), models_sql.HOURLY_RECORDS, data_dir
    )
    train_filter = (
        "record_ts >= TIMESTAMP '2025-01-06' AND record_ts < TIMESTAMP '2025-02-24'"
    )
    sql = f"WITH {ALL_INPUTS_CTE} SELECT source_table, count(DISTINCT seq) / (49 * 24) FROM pooled WHERE {train_filter} GROUP BY ALL"
    pdf = forecast.toPandas()
    hourly_mean = pdf.source_table.map(dict(run_duckdb_query(sql, data_dir)[1]))
    assert (pdf.forecast_records >= 0).all()
    squared_errors = [
        ((pdf.actual_records - predicted) ** 2).sum()
        for predicted in (pdf.forecast_records, hourly_mean)
    ]
    assert squared_errors[0] <= 0.7 * squared_errors[1]


def test_forecast_learns_seasonality_and_ignores_actuals_after_cutoff(spark):
    seasonal_expr = "1000 * IF(id % 24 < 12, 1, 3) * IF(id DIV 24 % 7 < 5, 2, 1)"
    hours = spark.range(3 * 168).selectExpr(
        "explode(array('busy', 'silent')) AS source_table",
        "timestamp_seconds(id * 3600) AS hour_start",
        "id",
    )
    actual_expr = f"CASE WHEN id >= 2 * 168 THEN 5 WHEN source_table = 'busy' THEN {seasonal_expr} ELSE 0 END AS actual_records"
    cutoff = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(weeks=2)
    forecast = load_forecast.forecast(hours.selectExpr("*", actual_expr), cutoff)
    rows = rows_of(
        forecast.selectExpr(
            "forecast_records", f"IF(source_table = 'busy', {seasonal_expr}, 0)"
        )
    )
    assert len(rows) == 2 * 168
    assert [predicted for predicted, _ in rows] == pytest.approx(
        [expected for _, expected in rows], rel=0.01
    )


def test_segments_explain_most_of_the_variance(spark, data_root):
    data_dir = data_root / "sf0.01"
    segmented = models.family_activity_clusters(spark, str(data_dir))
    assert_matches_sql(
        segmented.drop("cluster_id"), models_sql.FAMILY_ACTIVITY, data_dir
    )
    pdf = segmented.toPandas()
    feature_cols = ["n_snapshots", "n_distinct_sets", "max_size"]
    features = np.log1p(pdf[feature_cols])
    within_cluster_sse = (
        ((features - features.groupby(pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf.cluster_id) == set(range(5))
    assert pdf.groupby(feature_cols).cluster_id.nunique().max() == 1
    assert (
        within_cluster_sse <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("n_families", [0, 1, 3])
def test_fewer_families_than_segments(spark, n_families):
    records = create_records_df(
        spark, [snapshot(seq, f"f{seq}", "ABC"[:seq]) for seq in range(n_families)]
    )
    segmented = segments.with_segments(
        segments.compute_family_activity(decode_snapshots(records).accepted)
    )
    assert len({row.cluster_id for row in segmented.collect()}) == n_families


@pytest.mark.parametrize(
    ("query", "learned", "sql"),
    [
        (models.member_departure_model, "probability", models_sql.DEPARTURE_OUTCOMES),
        (models.topic_load_forecast, "forecast_records", models_sql.HOURLY_RECORDS),
        (models.family_activity_clusters, "cluster_id", models_sql.FAMILY_ACTIVITY),
    ],
    ids=["departures", "forecast", "segments"],
)
def test_models_run_on_edge_case_data(
    spark, awkward_dir, tiny_slices, query, learned, sql
):
    result = query(spark, str(awkward_dir))
    assert_matches_sql(
        result.where(f"{learned} BETWEEN 0 AND 1000").drop(learned), sql, awkward_dir
    )
