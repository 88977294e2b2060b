"""K-means clustering for client segments and service regions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, degrees, lit, log1p, stddev_pop

from billweave.functions.geo import has_valid_location, to_cartesian
from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import is_positive, sum_or_zero
from billweave.operators.joins import union_all
from billweave.operators.kmeans import kmeans
from billweave.sources.scratch import materialize


def segment_clients(
    invoices: DataFrame, expenses: DataFrame, time_entries: DataFrame, k: int = 5
) -> DataFrame:
    """Return each client's totals of positive amounts and hours, and its ``segment``.

    Totals span orders of magnitude, so they are log-transformed and standardised before clustering.
    """
    sources = {
        "total_billed": (invoices, "amount"),
        "total_spent": (expenses, "amount"),
        "total_hours": (time_entries, "hours"),
    }
    values = union_all(
        df.filter(all_not_null("customer_name") & is_positive(column)).select(
            "customer_name", col(column).alias(metric)
        )
        for metric, (df, column) in sources.items()
    )
    clients = materialize(
        values.groupBy("customer_name").agg(
            *[sum_or_zero(metric).alias(metric) for metric in sources]
        )
    )
    moments = clients.agg(
        *[array(avg(log1p(metric)), stddev_pop(log1p(metric))) for metric in sources]
    ).first()
    features = {
        f"scaled_{metric}": (log1p(metric) - mean) / stddev if stddev else lit(0.0)
        for metric, (mean, stddev) in zip(sources, moments)
    }
    points = clients.withColumns(features)
    segments = kmeans(
        points, list(features), k, start_order=["total_billed", "customer_name"]
    )
    return points.select(*clients.columns, segments.cluster.alias("segment"))


def cluster_service_regions(raw_projects: DataFrame, k: int = 12) -> DataFrame:
    """Return each distinct valid location with its ``region`` and that region's centroid.

    Locations are clustered as points on the unit sphere, so regions are not split at the date line.
    """
    coordinates = to_cartesian()
    points = materialize(
        raw_projects.filter(has_valid_location())
        .select("lat", "lon")
        .distinct()
        .withColumns(coordinates)
    )
    regions = kmeans(points, list(coordinates), k, start_order=["lon", "lat"])
    centroids = [regions.means.get(region, (0.0, 0.0, 0.0)) for region in range(k)]

    def get_region_degrees(radians: list[float]) -> Column:
        return degrees(lit(radians)[col("region")])

    return points.withColumn("region", regions.cluster).select(
        "lat",
        "lon",
        "region",
        get_region_degrees(
            [math.atan2(z, math.hypot(x, y)) for x, y, z in centroids]
        ).alias("centre_lat"),
        get_region_degrees([math.atan2(y, x) for x, y, _ in centroids]).alias(
            "centre_lon"
        ),
    )
