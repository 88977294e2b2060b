"""Breakdowns of logged hours and hours-based revenue allocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    grouping,
    lit,
    struct,
    when,
)

from billweave.cleaning.locations import project_sites
from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import finite_or_null, is_positive, sum_or_zero
from billweave.operators.joins import SkewSplit, join_skewed, union_all
from billweave.sources.schemas import PROJECT_KEY
from billweave.sources.scratch import materialize


def project_hours(
    projects: DataFrame,
    time_entries: DataFrame | SkewSplit,
    join_key: Sequence[str] = PROJECT_KEY,
) -> DataFrame:
    """Inner join time entries to projects without aggregating.

    Unmatched entries are dropped, and a project with several locations yields one row per entry
    and location. Entries already partitioned by project are not shuffled again.
    """
    if isinstance(time_entries, SkewSplit):
        colocated = projects.join(time_entries.together, list(join_key))
        return colocated.unionByName(
            project_hours(projects, time_entries.scattered, join_key)
        )
    return join_skewed(projects, time_entries, join_key)


def drop_location(df: DataFrame) -> DataFrame:
    """Drop the coordinate columns without deduplicating rows."""
    return df.drop("lat", "lon")


def rollup(time_entries: DataFrame) -> DataFrame:
    """Roll up entry counts and hours by client, project and employee, including all subtotals.

    ``rollup_level`` distinguishes subtotals from null names. Entries are pre-aggregated at the finest
    grain, so the rollup expands those aggregates rather than the individual entries.
    """
    dimensions = ["customer_name", "project_name", "employee_name"]
    level = (
        when(grouping("customer_name") == 1, "total")
        .when(grouping("project_name") == 1, "customer")
        .when(grouping("employee_name") == 1, "project")
        .otherwise("employee")
    )
    return (
        time_entries.groupBy(*dimensions)
        .agg(count("*").alias("entries"), F.sum("hours").alias("hours"))
        .rollup(*dimensions)
        .agg(
            level.alias("rollup_level"),
            F.sum("entries").alias("entry_count"),
            F.sum("hours").alias("total_hours"),
        )
        .select("rollup_level", *dimensions, "entry_count", "total_hours")
    )


def workload(time_entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute each employee's total hours, main client and hours-weighted share of client billing."""
    hours_df = _sum_positive_hours(time_entries, "employee_name")
    client_totals = _client_totals(hours_df, billed=invoices)
    sort_key = struct(-F.round("hours", 6), "customer_name")
    return (
        join_skewed(hours_df, client_totals, "customer_name")
        .groupBy("employee_name")
        .agg(
            F.sum("hours").alias("total_hours"),
            count("*").alias("customer_count"),
            F.min(sort_key)["customer_name"].alias("main_customer"),
            F.sum(col("billed") * (col("hours") / col("client_hours"))).alias(
                "attributed_amount"
            ),
        )
    )


def allocate_revenue(
    time_entries: DataFrame, invoices: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Allocate each client's billing and spending to its projects in proportion to hours worked.

    A client with no hours gets a single row with its full totals and a null project.
    """
    hours_df = _sum_positive_hours(time_entries, "project_name")
    client_totals = materialize(
        _client_totals(hours_df, billed=invoices, spent=expenses)
    )
    with_hours = join_skewed(hours_df, client_totals, "customer_name")
    without_hours = client_totals.filter(col("client_hours").isNull()).withColumn(
        "hours", lit(0.0)
    )
    share = coalesce(col("hours") / col("client_hours"), lit(1.0))
    return union_all([with_hours, without_hours]).select(
        "customer_name",
        "project_name",
        col("hours").alias("total_hours"),
        (col("billed") * share).alias("allocated_billing"),
        (col("spent") * share).alias("allocated_spending"),
    )


def _sum_positive_hours(time_entries: DataFrame, group_col: str) -> DataFrame:
    """Sum positive ``hours`` by client and ``group_col``."""
    valid_entries = time_entries.filter(
        all_not_null("customer_name", group_col) & is_positive("hours")
    )
    return materialize(
        valid_entries.groupBy("customer_name", group_col).agg(
            F.sum("hours").alias("hours")
        )
    )


def _client_totals(hours_df: DataFrame, **feeds: DataFrame) -> DataFrame:
    """Return ``client_hours`` (null if none) and each feed's total amount, aliased to its keyword, per client."""
    amounts = [
        df.select("customer_name", finite_or_null("amount").alias(name))
        for name, df in feeds.items()
    ]
    return (
        union_all([hours_df.select("customer_name", "hours"), *amounts])
        .filter(all_not_null("customer_name"))
        .groupBy("customer_name")
        .agg(
            F.sum("hours").alias("client_hours"),
            *[sum_or_zero(name).alias(name) for name in feeds],
        )
    )


def aggregate_by_map_cell(projects: DataFrame, time_entries: DataFrame) -> DataFrame:
    """Aggregate projects, clients, employees and hours by one-degree grid cell.

    Each project is counted at one site only, and projects without a site are grouped in a null cell.
    ``projects`` must not have had its missing values filled with placeholders.
    """
    project_cells = project_sites(projects).select(
        *PROJECT_KEY,
        floor("site.lat").cast("int").alias("cell_lat"),
        floor("site.lon").cast("int").alias("cell_lon"),
    )
    cell_key = ["cell_lat", "cell_lon"]
    project_counts = project_cells.groupBy(*cell_key, "customer_name").agg(
        count("*").alias("projects")
    )
    assignments = time_entries.groupBy(*PROJECT_KEY, "employee_name").agg(
        F.sum(finite_or_null("hours")).alias("hours")
    )
    employee_hours = (
        join_skewed(assignments, project_cells, PROJECT_KEY)
        .groupBy(*cell_key, "employee_name")
        .agg(F.sum("hours").alias("hours"))
    )
    return (
        union_all([project_counts, employee_hours])
        .groupBy(*cell_key)
        .agg(
            F.sum("projects").alias("project_count"),
            count("customer_name").alias("customer_count"),
            count("employee_name").alias("employee_count"),
            sum_or_zero("hours").alias("total_hours"),
        )
    )
