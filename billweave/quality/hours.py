"""Reconciliation and sampling of booked hours for auditing the extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import finite_or_null, sum_or_zero
from billweave.operators.joins import join_skewed
from billweave.operators.ordered import top_n_per_group
from billweave.sources.schemas import PROJECT_KEY


def find_unmatched_entries(time_entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate the cleaned entries that the project join drops by project and client, with the reason."""
    unmatched = (
        time_entries.groupBy(*PROJECT_KEY)
        .agg(count("*").alias("entry_count"), F.sum("hours").alias("total_hours"))
        .join(projects.select(*PROJECT_KEY).distinct(), list(PROJECT_KEY), "left_anti")
    )
    known_project_names = projects.select(
        "project_name", lit(True).alias("listed")
    ).distinct()
    reason = (
        when(~all_not_null(*PROJECT_KEY), "missing_name")
        .when(col("listed"), "other_customer")
        .otherwise("unknown_project")
    )
    return join_skewed(unmatched, known_project_names, "project_name", "left").select(
        *PROJECT_KEY, reason.alias("reason"), "entry_count", "total_hours"
    )


def reconcile_hours(raw_entries: DataFrame, raw_projects: DataFrame) -> DataFrame:
    """Return each client's hours at each stage: raw, deduplicated, matched to a project, and in the extract.

    The extract total is hours times the number of matching project rows, which avoids building the extract.
    """
    hours = finite_or_null("hours")
    booked_hours = (
        raw_entries.groupBy(*raw_entries.columns)
        .count()
        .groupBy(*PROJECT_KEY)
        .agg(F.sum(hours * col("count")).alias("raw"), F.sum(hours).alias("clean"))
    )
    project_row_counts = (
        raw_projects.distinct().groupBy(*PROJECT_KEY).agg(count("*").alias("listings"))
    )
    return (
        booked_hours.join(project_row_counts, list(PROJECT_KEY), "left")
        .groupBy("customer_name")
        .agg(
            sum_or_zero("raw").alias("raw_hours"),
            sum_or_zero("clean").alias("clean_hours"),
            sum_or_zero(when(all_not_null("listings"), col("clean"))).alias(
                "matched_hours"
            ),
            sum_or_zero(col("clean") * col("listings")).alias("extract_hours"),
        )
    )


def sample_per_client(
    time_entries: DataFrame, sample_size: int = 5, seed: int = 1
) -> DataFrame:
    """Return a uniform sample of each client's cleaned entries, with the client's total entry count.

    Entries are ranked by a seeded hash of their values, so the sample is independent of order and partitioning.
    """
    value_cols = ["employee_name", "project_name", "hours"]
    entries = time_entries.filter(all_not_null("customer_name"))
    # xxhash64 skips nulls, so also hash a null indicator for each value column.
    sample_hash = xxhash64(
        lit(seed), "customer_name", *value_cols, *[isnull(name) for name in value_cols]
    )
    sampled = top_n_per_group(
        entries.withColumn("lot", sample_hash),
        ["customer_name"],
        ["lot", *value_cols],
        sample_size,
        "draw",
    )
    entry_counts = entries.groupBy("customer_name").agg(
        count("*").alias("customer_entries")
    )
    return sampled.join(entry_counts, "customer_name").select(
        "customer_name", "customer_entries", *value_cols
    )
