"""Client value metrics: billing, hours and return per hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    col,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from billweave.cleaning.feeds import with_numeric_amount
from billweave.functions.numbers import finite_or_null, sum_or_zero
from billweave.operators.joins import union_all

# Offsetting hours can leave floating-point error, so totals within this tolerance are treated as zero.
HOURS_EPSILON = 1e-6


def billed_per_client(invoices: DataFrame) -> DataFrame:
    """Return ``total_amount`` per client, null if no amount can be parsed. Null names form a single group."""
    return (
        with_numeric_amount(invoices)
        .groupBy("customer_name")
        .agg(F.sum("amount").alias("total_amount"))
    )


def hours_per_client(time_entries: DataFrame) -> DataFrame:
    """Return ``total_hours`` per client, null if no entry has hours."""
    hours = col("hours").try_cast("double")
    return time_entries.groupBy("customer_name").agg(F.sum(hours).alias("total_hours"))


def with_roi(totals: DataFrame) -> DataFrame:
    """Add ``roi``, the amount billed per hour worked; null if a total is null or the hours are 0."""
    return totals.withColumn("roi", try_divide("total_amount", "total_hours"))


def client_roi(invoices: DataFrame, time_entries: DataFrame) -> DataFrame:
    """Compute billing, hours and ROI for each non-null client that has both invoices and time entries."""
    return with_roi(
        billed_per_client(invoices).join(
            hours_per_client(time_entries), "customer_name"
        )
    )


def resolved_client_roi(
    invoices: DataFrame, time_entries: DataFrame, identities: DataFrame
) -> DataFrame:
    """Compute ``client_roi`` after mapping each ``customer_name`` to its ``resolved_name`` in ``identities``.

    The feeds are pre-aggregated by spelling, so only the totals are joined to ``identities``.
    """

    def resolve_names(totals: DataFrame, metric: str) -> DataFrame:
        joined = totals.join(identities, "customer_name")
        return joined.select(
            col("resolved_name").alias("customer_name"),
            col(f"total_{metric}").alias(metric),
        )

    billing_totals = billed_per_client(invoices)
    hours_totals = hours_per_client(time_entries)
    return client_roi(
        resolve_names(billing_totals, "amount"), resolve_names(hours_totals, "hours")
    )


def top_clients_by_billing(invoices: DataFrame, count: int = 1) -> DataFrame:
    """Return the top ``count`` clients by total billed."""
    return _top_clients(billed_per_client(invoices), "total_amount", count)


def top_clients_by_roi(
    invoices: DataFrame, time_entries: DataFrame, count: int = 1
) -> DataFrame:
    """Return the top ``count`` clients by amount billed per hour."""
    return _top_clients(client_roi(invoices, time_entries), "roi", count)


def _top_clients(clients: DataFrame, metric: str, count: int) -> DataFrame:
    # NaN ranks highest and null lowest. Break ties by name to keep the result deterministic.
    return clients.orderBy(
        desc_nulls_last(metric), asc_nulls_first("customer_name")
    ).limit(count)


def profitability(
    projects: DataFrame,
    invoices: DataFrame,
    expenses: DataFrame,
    time_entries: DataFrame,
) -> DataFrame:
    """Compute project count, billing, spending, hours and net return for each client in any feed.

    The feeds are unioned and aggregated once, which avoids join fan-out.
    """
    feeds = [
        projects.select("customer_name", "project_name").distinct(),
        invoices.select("customer_name", finite_or_null("amount").alias("billed")),
        expenses.select("customer_name", finite_or_null("amount").alias("spent")),
        time_entries.select("customer_name", finite_or_null("hours").alias("hours")),
    ]
    unioned = union_all(
        df.withColumn("feed_bit", lit(1 << i)) for i, df in enumerate(feeds)
    )
    net = col("total_billed") - col("total_spent")
    hours = col("total_hours")
    return (
        unioned.filter(col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            bit_count(bit_or("feed_bit")).cast("bigint").alias("feed_count"),
            F.count("project_name").alias("project_count"),
            sum_or_zero("billed").alias("total_billed"),
            sum_or_zero("spent").alias("total_spent"),
            sum_or_zero("hours").alias("total_hours"),
        )
        .withColumns(
            {
                "net_amount": net,
                "net_per_hour": when(hours > HOURS_EPSILON, net / hours),
            }
        )
    )
