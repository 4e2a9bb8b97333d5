"""Segment families by snapshot count, number of distinct member sets and maximum size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, log1p

from keyloom.plans.frames import checkpointed

_MEASURES = ("n_snapshots", "n_distinct_sets", "max_size")


def compute_family_activity(snapshots: DataFrame) -> DataFrame:
    """Compute each family's snapshot count, number of distinct member sets and maximum size."""
    member_sets = snapshots.groupBy("family_id", "members").agg(
        expr("count(DISTINCT seq) AS n_snapshots")
    )
    return member_sets.groupBy("family_id").agg(
        expr("sum(n_snapshots) AS n_snapshots"),
        expr("count(*) AS n_distinct_sets"),
        expr("CAST(max(size(members)) AS BIGINT) AS max_size"),
    )


def with_segments(activity: DataFrame, n_segments: int = 5, seed: int = 7) -> DataFrame:
    """Add ``cluster_id`` to the output of :func:`compute_family_activity` using k-means on log-scaled features.

    Many families have identical feature vectors, so the model is fitted on the distinct points,
    weighted by family count.
    """
    activity = checkpointed(activity)
    features = array_to_vector(array(*(log1p(name) for name in _MEASURES)))
    # Sort the points so that the seeded initialization, and therefore the cluster IDs, are deterministic.
    points = checkpointed(activity.groupBy(*_MEASURES).count().orderBy(*_MEASURES))
    if points.count() < 2:
        return activity.withColumn("cluster_id", lit(0))
    kmeans = KMeans(
        k=n_segments, seed=seed, weightCol="count", predictionCol="cluster_id", tol=0.01
    )
    model = kmeans.fit(points.withColumn("features", features))
    return model.transform(activity.withColumn("features", features)).drop("features")
