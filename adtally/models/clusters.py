"""K-means clustering of users by engagement."""

from functools import reduce
from operator import add, and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import finite_or_null
from adtally.models.convergence import ConvergenceCriteria
from adtally.scratch import materialize

FEATURES = ("page_views", "bounce_rate", "session_duration")
# The fit converges when no centroid moves by more than this many standard deviations.
DEFAULT_CONVERGENCE = ConvergenceCriteria(tolerance=1e-3)


def cluster_users(
    users: DataFrame,
    clusters: int = 4,
    seed: int = 0,
    convergence: ConvergenceCriteria = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Cluster users on standardised page views, bounce rate and log session duration.

    Returns ``cluster`` and centroid ``distance``, both null for users with a missing, non-finite or negative feature.
    """
    feature_checks = (
        finite_or_null(F.col(name).cast("double")) >= 0 for name in FEATURES
    )
    is_valid = F.coalesce(reduce(and_, feature_checks), F.lit(False))
    invalid_users = users.filter(~is_valid).select(
        "user_id",
        F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("double").alias("distance"),
    )
    points = _standardise_features(users.filter(is_valid))
    num_distinct_points = points.select(*FEATURES).distinct().limit(clusters).count()
    if num_distinct_points == 0:
        return invalid_users
    if num_distinct_points == 1:
        return points.select(
            "user_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        ).unionByName(invalid_users)

    vectors = points.withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = KMeans(
        k=clusters, seed=seed, predictionCol="cluster", **convergence.settings()
    ).fit(vectors)
    convergence.verify(model.summary.numIter)
    assignments = materialize(model.transform(vectors).drop("features"))
    clustered_users = _with_distance(
        _fill_empty_clusters(assignments, num_distinct_points)
    )
    return clustered_users.select(*invalid_users.columns).unionByName(invalid_users)


def _standardise_features(users: DataFrame) -> DataFrame:
    points = users.select("user_id", *FEATURES).withColumn(
        "session_duration", F.log1p("session_duration")
    )
    moments = points.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    )
    return points.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                FEATURES, moments.first(), strict=True
            )
        }
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the point farthest from its current centroid."""
    non_empty = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    for cluster in sorted(set(range(num_clusters)) - non_empty)[
        : num_clusters - len(non_empty)
    ]:
        farthest = (
            _with_distance(assignments).orderBy(F.desc("distance"), *FEATURES).first()
        )
        is_farthest = reduce(and_, (F.col(name) == farthest[name] for name in FEATURES))
        assignments = assignments.withColumn(
            "cluster", F.when(is_farthest, cluster).otherwise(F.col("cluster"))
        )
    return assignments


def _with_distance(assignments: DataFrame) -> DataFrame:
    # One row per cluster, so this is small enough to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    )
    squared_diffs = ((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES)
    return assignments.join(F.broadcast(centroids), "cluster").withColumn(
        "distance", F.sqrt(reduce(add, squared_diffs))
    )
