"""Cluster operators into peer groups by the size and volatility of their expenses."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, log, when

from quarterbook.functions.money import stddev_amount, mean_amount
from quarterbook.storage.workspace import materialize

Point = tuple[float, float]

NUM_SEGMENTS = 4

# Clustering has converged when every centroid is within this many standard deviations of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.005


def cluster_peer_groups(
    expenses: DataFrame, num_segments: int = NUM_SEGMENTS, min_quarters: int = 4
) -> DataFrame:
    """Cluster operators by k-means on standardised size and volatility. Segments are numbered from 0 by mean size."""
    profiles = materialize(_build_operator_profiles(expenses, min_quarters))
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in ("log_size", "volatility")
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", lit(0))

    x, y = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(("log_size", "volatility"), feature_stats)
    )
    points = profiles.withColumns({"x": x, "y": y})
    k_means = KMeans(k=num_segments, seed=0, maxIter=200, tol=CONVERGENCE_TOLERANCE)
    model = k_means.fit(
        points.select(array_to_vector(array("x", "y")).alias("features"))
    )
    centroids, means = _refine_centroids(
        points,
        [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
        num_segments,
    )
    segment_ids = lit([sorted(means).index(mean) for mean in means])
    return points.select(
        *profiles.columns,
        segment_ids[_nearest_centroid(centroids)["centre"]].alias("segment"),
    )


def _build_operator_profiles(expenses: DataFrame, min_quarters: int) -> DataFrame:
    amount = col("valor_despesas")
    mean = when(F.min(amount) == F.max(amount), F.min(amount).cast("double")).otherwise(
        mean_amount(amount)
    )
    grouped = expenses.groupBy("cnpj").agg(
        count("*").alias("quarters"),
        log(mean).alias("log_size"),
        (stddev_amount(amount) / mean).alias("volatility"),
    )
    return grouped.filter(col("quarters") >= min_quarters).drop("quarters")


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> tuple[list[Point], list[Point]]:
    """Return the converged centroids and their cluster means. One pass is usually enough to confirm the fit.

    Spark ML may stop early or leave a cluster empty. In that case Lloyd's iterations continue here, and a missing
    centroid is reseeded at the farthest point of a cluster that has more than one distinct point.
    """
    while True:
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(col("nearest.centre"))
            .agg(
                expr("struct(avg(x), avg(y)) AS mean"),
                expr("max(struct(nearest.distance, x, y)) AS remotest"),
                expr("min(x) < max(x) OR min(y) < max(y) AS divisible"),
            )
        )
        clusters = sorted(clusters.collect())
        means = [tuple(cluster.mean) for cluster in clusters]
        farthest_points = [
            tuple(cluster.remotest) for cluster in clusters if cluster.divisible
        ]
        if len(means) < num_segments and farthest_points:
            centroids = [*means, max(farthest_points)[1:]]
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, centroids, means)) <= CONVERGENCE_TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = [
        f"struct(hypot(x - {x!r}D, y - {y!r}D) AS distance, {index} AS centre)"
        for index, (x, y) in enumerate(centroids)
    ]
    return expr(f"array_min(array({', '.join(distances)}))")
