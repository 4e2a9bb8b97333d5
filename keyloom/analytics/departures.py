"""Predict whether a listed member will be missing from the family's next snapshot."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keyloom.analytics.membership_history import build_timeline
from keyloom.operators.latest import BY_EVENT_TIME
from keyloom.plans.frames import checkpointed
from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.slices import HotKeys

# Round log features to one decimal so the number of distinct feature rows stays small as the data grows.
_FEATURES = {
    "family_churn": "round(ln((n_leaves + 0.5) / (n_exposed + 5)), 1)",
    "family_size": "round(ln(size(members)), 1)",
    "family_age": "round(ln(n_snapshots), 1)",
    "is_newcomer": "DOUBLE(n_snapshots > 1 AND NOT array_contains(previous_members, member_id))",
    "is_founder": "DOUBLE(array_contains(founders, member_id))",
}


def build_churn_examples(
    snapshots: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one example per member of every snapshot that has a successor in event time.

    Features use only the current and earlier snapshots. ``departed`` is the label, and
    ``outcome_ts`` is when it became known.
    """
    history_aggs = {
        "n_snapshots": RunningAggregate("sum", "1L"),
        "n_exposed": RunningAggregate("sum", "size(previous_members)"),
        "n_leaves": RunningAggregate(
            "sum", "size(array_except(previous_members, members))"
        ),
        "founders": RunningAggregate("first", "members"),
    }
    lookahead_aggs = {
        "successor": RunningAggregate("last", "struct(record_ts, members)", before=True)
    }
    timeline = with_running_aggregates(
        build_timeline(snapshots, hot_keys=hot_keys),
        ["family_id"],
        BY_EVENT_TIME,
        history_aggs,
        hot_keys=hot_keys,
    )
    timeline = with_running_aggregates(
        timeline,
        ["family_id"],
        BY_EVENT_TIME,
        lookahead_aggs,
        hot_keys=hot_keys,
        descending=True,
    )
    memberships = checkpointed(timeline.filter("successor IS NOT NULL")).selectExpr(
        "*", "explode(members) AS member_id"
    )
    return memberships.selectExpr(
        "seq",
        "member_id",
        "family_id",
        "record_ts",
        *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
        "successor.record_ts AS outcome_ts",
        "NOT array_contains(successor.members, member_id) AS departed",
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression.

    Identical examples are aggregated into one weighted row, so the optimizer iterates over a small
    table. A pseudo-count of 0.5 per class keeps the fit well defined when data is scarce.
    """
    weighted_examples = examples.groupBy(
        *_FEATURES, expr("DOUBLE(departed) AS label")
    ).agg(expr("count(*) AS weight"))
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in _FEATURES),
        "DOUBLE(id) AS label",
        "0.5D AS weight",
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(
            weightCol="weight", probabilityCol="outcomes", regParam=1e-3, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        checkpointed(weighted_examples.unionByName(prior))
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add each example's ``probability`` of departure."""
    probability = vector_to_array(col("outcomes"))[1]
    return model.transform(examples).select(
        *examples.columns, probability.alias("probability")
    )
