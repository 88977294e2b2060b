"""Nearest-neighbour search over client sites."""

from pyspark.sql import DataFrame

from billweave.functions.geo import has_valid_location
from billweave.functions.nulls import all_not_null
from billweave.operators.nearest import find_nearest_other_owner

VISIT_RADIUS_M = 25_000


def find_nearest_other_client(
    projects: DataFrame, radius_m: int = VISIT_RADIUS_M
) -> DataFrame:
    """Return each client site with the nearest site of another client within ``radius_m``, or nulls if none.

    ``projects`` must not have had its missing values filled with placeholders.
    """
    valid_sites = projects.filter(all_not_null("customer_name") & has_valid_location())
    nearest = find_nearest_other_owner(
        valid_sites.selectExpr("customer_name AS owner", "lat", "lon"), radius_m
    )
    return nearest.withColumnsRenamed(
        {"owner": "customer_name", "other_owner": "other_customer"}
    )
