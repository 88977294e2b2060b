"""K-means with deterministic initialisation.

MLlib's ``KMeans`` is initialised randomly, so its clusters depend on the input partitioning and some
may be empty. Here Lloyd's algorithm is initialised from equal-frequency buckets of the points in a
given sort order, so the result is reproducible and never fits worse than those buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit

from billweave.operators.ordered import with_running_sums

Centroids = dict[int, tuple[float, ...]]

# The algorithm has converged once at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 200

# Squared distances to a centroid up to this value are treated as rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-24


@dataclass(frozen=True)
class Clustering:
    """K-means result: a column expression mapping a row's features to its ``cluster``, and the centroids."""

    cluster: Column
    means: Centroids


def kmeans(
    points: DataFrame, features: Sequence[str], k: int, start_order: Sequence[str]
) -> Clustering:
    """Group a materialized DataFrame's rows into ``k`` clusters, or fewer if it has fewer distinct points.

    Each iteration is one scan that shuffles only per-cluster sums. ``start_order`` must uniquely identify rows.
    """
    mean = array(*[avg(name) for name in features]).alias("mean")
    buckets = (
        with_running_sums(points, [], start_order, {"_place": lit(1)})
        .groupBy(expr(f"(_place - 1) * {k} DIV _place_total"))
        .agg(mean)
    )
    centroids = {bucket: tuple(centroid) for bucket, centroid in buckets.collect()}
    if not centroids:
        return Clustering(lit(0), {})

    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        reassigned = (
            lit(True)
            if prev_centroids is None
            else _nearest_centroid(features, prev_centroids) != col("_cluster")
        )
        clusters = (
            points.withColumn("_cluster", _nearest_centroid(features, centroids))
            .groupBy("_cluster")
            .agg(mean, count("*").alias("size"), count_if(reassigned).alias("moved"))
            .collect()
        )
        if sum(row["moved"] for row in clusters) <= CONVERGENCE_TOLERANCE * sum(
            row["size"] for row in clusters
        ):
            return Clustering(_nearest_centroid(features, prev_centroids), centroids)
        prev_centroids = centroids
        centroids = {row["_cluster"]: tuple(row["mean"]) for row in clusters}
        if len(centroids) < k and (
            outlier := _find_farthest_point(points, features, centroids)
        ):
            centroids[min(set(range(k)) - set(centroids))] = outlier
            prev_centroids = None
    raise RuntimeError(f"The clusters did not settle within {MAX_ITERATIONS} passes")


def _squared_distance_exprs(
    features: Sequence[str], centroids: Centroids
) -> dict[int, str]:
    """Return the squared distance to each centroid as a SQL string, which is much faster to build than a Column."""
    return {
        cluster: " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
        for cluster, centroid in centroids.items()
    }


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    candidates = [
        f"named_struct('gap', {distance}, 'id', {i})"
        for i, distance in _squared_distance_exprs(features, centroids).items()
    ]
    return expr(f"array_min(array({', '.join(candidates)})).id")


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> tuple[float, ...] | None:
    """Return the point farthest from its nearest centroid, to reseed an empty cluster.

    Return None if every point coincides with a centroid.
    """
    distance = expr(
        f"array_min(array({', '.join(_squared_distance_exprs(features, centroids).values())}))"
    )
    row = (
        points.filter(distance > _SQUARED_DISTANCE_EPSILON)
        .orderBy(distance.desc(), *features)
        .select(*features)
        .first()
    )
    return None if row is None else tuple(row)
