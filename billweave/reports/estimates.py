"""Cheap estimates from mergeable sketches, for sizing a load before running it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import is_finite, sum_or_zero
from billweave.operators.joins import union_all

# 2**13 HyperLogLog registers give a standard error of about 1.2%; small distinct counts are exact.
DISTINCT_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Tracking this many names bounds the count error to about 0.02% of the feed's rows.
MAX_TRACKED_NAMES = 10_000
# Midpoint of the required bounds: include clients at or above 0.1% and exclude those below 0.05%.
HEAVY_HITTER_THRESHOLD = 0.00075
# Each feed's sketches are merged in this many groups first, so no single task receives all of them.
MERGE_GROUPS = 512


def estimate_distinct_counts(time_entries: DataFrame) -> DataFrame:
    """Estimate distinct employees, projects and assignments per client, plus a grand total with a null name."""
    metrics = {
        "employee_estimate": ["employee_name"],
        "project_estimate": ["project_name"],
        "assignment_estimate": ["employee_name", "project_name"],
    }

    def build_sketch(columns: list[str]) -> Column:
        return hll_sketch_agg(
            when(all_not_null(*columns), xxhash64(*columns)), DISTINCT_SKETCH_BITS
        )

    client_sketches = (
        time_entries.filter(all_not_null("customer_name"))
        .groupBy("customer_name")
        .agg(
            count("*").alias("raw_entries"),
            *[build_sketch(cols).alias(name) for name, cols in metrics.items()],
        )
    )
    global_sketches = client_sketches.agg(
        sum_or_zero("raw_entries").alias("raw_entries"),
        *[hll_union_agg(name).alias(name) for name in metrics],
    )
    estimates = {name: hll_sketch_estimate(name) for name in metrics}
    return union_all([client_sketches, global_sketches]).withColumns(estimates)


def estimate_monthly_quantiles(invoices: DataFrame) -> DataFrame:
    """Compute the invoice count and approximate median, 90th and 99th percentile amounts per month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        invoices.filter(all_not_null("invoice_date") & is_finite("amount"))
        .groupBy(trunc("invoice_date", "month").alias("month_start"))
        .agg(
            count("*").alias("invoice_count"),
            percentile_approx(
                "amount", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("amounts"),
        )
        .withColumns({name: col("amounts")[i] for i, name in enumerate(quantiles)})
        .drop("amounts")
    )


def find_heavy_hitters(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find all clients with at least 0.1% of a raw feed's rows and none below 0.05%, ignoring null names.

    Each task summarises its rows in a frequent-items sketch, which avoids a shuffle by client name.
    """
    names = union_all(
        df.select(lit(feed_name).alias("feed"), "customer_name")
        for feed_name, df in feeds.items()
    )
    max_items = lit(MAX_TRACKED_NAMES)
    return (
        names.filter(all_not_null("customer_name"))
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("feed", "merge_group")
        .agg(
            count("*").alias("feed_rows"),
            call_function("approx_top_k_accumulate", "customer_name", max_items).alias(
                "sketch"
            ),
        )
        .groupBy("feed")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        )
        .select(
            "feed",
            "feed_rows",
            inline(call_function("approx_top_k_estimate", "sketch", max_items)),
        )
        .filter(col("count") >= HEAVY_HITTER_THRESHOLD * col("feed_rows"))
        .withColumnsRenamed({"item": "customer_name", "count": "row_estimate"})
        .select("feed", "customer_name", "feed_rows", "row_estimate")
    )
