"""k-means clustering with no empty clusters and distances measured to the exact cluster means."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoopline.operators.concurrency import run_concurrently
from hoopline.operators.layout import fixed_layout
from hoopline.sources.scratch import materialize

_N_RESTARTS = 8
_REASSIGNMENT_TOLERANCE = 0.02
_COST_TOLERANCE = 0.001


def _squared_distances(centres: Sequence[Sequence[float]]) -> Column:
    """Return an array of squared distances from ``point`` to each centre."""
    deltas = [
        [f"(point[{axis}] - ({x!r}D))" for axis, x in enumerate(centre)]
        for centre in centres
    ]
    distance_exprs = [
        " + ".join(f"{delta} * {delta}" for delta in centre_deltas)
        for centre_deltas in deltas
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre_index(distances: Column) -> Column:
    """Return the 1-based index of the nearest centre, taking the first on ties."""
    return F.array_position(distances, F.array_min(distances))


def _initialise_centres(
    points: DataFrame, n_points: int, k: int, seed: int
) -> list[list[float]]:
    """Fit MLlib k-means on all points with several seeds and return the lowest-cost centres."""
    vectors_df = points.select("id", array_to_vector("point").alias("features"))
    with fixed_layout(vectors_df, "id", n_points) as partitioned_df:

        def fit(restart: int) -> KMeansModel:
            # The block solver fails when there are fewer than k distinct points.
            return KMeans(k=k, seed=seed + restart, solver="row").fit(partitioned_df)

        models = run_concurrently(points.sparkSession, fit, range(_N_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _find_extra_centre(clusters: Sequence[Row]) -> list[float] | None:
    """Return a point away from the mean of the first cluster with distinct points, or None."""
    for cluster in clusters:
        if cluster.lowest != cluster.highest:
            return max(
                cluster.lowest, cluster.highest, key=partial(math.dist, cluster.mean)
            )
    return None


def k_means(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign each ``id`` and ``point`` a cluster (``group``) and its ``distance`` to the centroid.

    Lloyd iterations run until both the reassignment rate and the cost reduction are within
    tolerance. Clusters are numbered from 1 by descending size. Fewer than ``k`` are returned only
    when there are fewer than ``k`` distinct points.
    """
    points = materialize(points)
    n_points = points.count()
    if not n_points:
        return points.withColumns({"group": F.lit(1), "distance": F.lit(0.0)})
    centres = _initialise_centres(points, n_points, k, seed)
    mean = F.array(*[F.avg(F.col("point")[axis]) for axis in range(len(centres[0]))])
    while True:
        assigned_df = points.withColumn(
            "centre", _nearest_centre_index(_squared_distances(centres))
        )
        clusters = assigned_df.groupBy("centre").agg(
            F.count("*").alias("size"),
            mean.alias("mean"),
            F.min("point").alias("lowest"),
            F.max("point").alias("highest"),
        )
        clusters = sorted(
            clusters.collect(), key=lambda cluster: (-cluster.size, cluster.lowest)
        )
        centres = [cluster.mean for cluster in clusters]
        if len(clusters) < k and (extra_centre := _find_extra_centre(clusters)):
            centres.append(extra_centre)
            continue
        cluster_id = F.array_position(
            F.lit([cluster.centre for cluster in clusters]), F.col("centre")
        )
        clustered_df = assigned_df.withColumn("group", cluster_id.cast("int")).drop(
            "centre"
        )
        clustered_df = clustered_df.withColumn("to_means", _squared_distances(centres))
        assigned_cost = F.element_at("to_means", F.col("group"))
        min_cost = F.array_min("to_means")
        has_converged = (
            F.count_if(assigned_cost > min_cost) <= _REASSIGNMENT_TOLERANCE * n_points
        ) & (F.sum(assigned_cost - min_cost) <= _COST_TOLERANCE * F.sum(assigned_cost))
        if clustered_df.agg(has_converged).first()[0]:
            return clustered_df.withColumn("distance", F.sqrt(assigned_cost)).drop(
                "to_means"
            )
