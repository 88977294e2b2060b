"""Resolve one location per project, so that joins to the project list do not fan out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from billweave.cleaning.feeds import PLACEHOLDER_COORDINATE
from billweave.functions.geo import has_valid_location, valid_location
from billweave.functions.nulls import all_not_null
from billweave.operators.joins import join_skewed
from billweave.sources.schemas import PROJECT_KEY


def project_sites(projects: DataFrame) -> DataFrame:
    """Return one ``site`` per non-null project key: its minimum valid location by lat, then lon, or null."""
    valid_projects = projects.filter(all_not_null(*PROJECT_KEY))
    return valid_projects.groupBy(*PROJECT_KEY).agg(
        F.min(valid_location()).alias("site")
    )


def backfill_locations(projects: DataFrame) -> DataFrame:
    """Return one location per non-null project key, with its origin in ``location_source``.

    A project without a site falls back to the location shared by the most projects of the same
    customer, and then to the placeholder.
    """
    most_common_sites = (
        projects.filter(all_not_null(*PROJECT_KEY) & has_valid_location())
        .groupBy("customer_name", "lat", "lon")
        .agg(count_distinct("project_name").alias("projects"))
        .groupBy("customer_name")
        .agg(F.min(struct(-col("projects"), "lat", "lon")).alias("usual"))
    )
    location_source = (
        when(col("site").isNotNull(), "project")
        .when(col("usual").isNotNull(), "customer")
        .otherwise("placeholder")
    )
    return join_skewed(
        project_sites(projects), most_common_sites, "customer_name", "left"
    ).select(
        *PROJECT_KEY,
        coalesce("site.lat", "usual.lat", lit(PLACEHOLDER_COORDINATE)).alias("lat"),
        coalesce("site.lon", "usual.lon", lit(PLACEHOLDER_COORDINATE)).alias("lon"),
        location_source.alias("location_source"),
    )
