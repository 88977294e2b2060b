"""Jobs that report on clients, billing and hours."""

from pyspark.sql import DataFrame, SparkSession

from billweave.cleaning.feeds import read_clean, read_clean_feeds
from billweave.quality.names import resolve_identities
from billweave.reports import billing, clients, estimates, hours, sites
from billweave.sources.feeds import read_feed, read_feeds
from billweave.sources.scratch import frees_scratch


@frees_scratch
def billed_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount billed to each client, net of credit notes.

    The total is null if none of the client's amounts can be parsed. Invoices without a client form one row.
    """
    return clients.billed_per_client(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def hours_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hours booked for each client.

    Unlike ``roi_per_client``, this includes clients that were never billed.
    """
    return clients.hours_per_client(read_clean(spark, data_dir, "time_entries"))


@frees_scratch
def highest_billed_client(
    spark: SparkSession, data_dir: str, count: int = 1
) -> DataFrame:
    """Find the client with the highest total amount billed.

    Returns the top ``count`` rows of ``billed_per_client``, breaking ties by name in ascending order.
    """
    return clients.top_clients_by_billing(
        read_clean(spark, data_dir, "invoices"), count
    )


@frees_scratch
def highest_roi_client(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Find the client with the highest amount billed per hour worked.

    Returns the top ``count`` rows of ``roi_per_client``, breaking ties by name in ascending order.
    """
    return clients.top_clients_by_roi(
        *read_clean_feeds(spark, data_dir, "invoices", "time_entries"), count
    )


@frees_scratch
def roi_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's billed total, hours and amount billed per hour.

    Returns one row per client with both invoices and time entries. ``roi`` is null when total hours are 0.
    """
    return clients.client_roi(
        *read_clean_feeds(spark, data_dir, "invoices", "time_entries")
    )


@frees_scratch
def roi_per_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's amount billed per hour after resolving name variants.

    A misspelled name with one invoice and one time entry can rank first in ``roi_per_client``. Here
    it is attributed to the client that ``resolve_customer_identities`` maps it to.
    """
    identities = resolve_identities(read_feeds(spark, data_dir).values())
    return clients.resolved_client_roi(
        *read_clean_feeds(spark, data_dir, "invoices", "time_entries"), identities
    )


@frees_scratch
def client_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all four feeds into one row per client, with its net return per hour.

    Unlike ROI, this subtracts acquisition and retention expenses, and includes prospects.
    """
    feeds = read_clean_feeds(
        spark, data_dir, "projects", "invoices", "expenses", "time_entries"
    )
    return clients.profitability(*feeds)


@frees_scratch
def client_billing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by billing and measure revenue concentration.

    ``cumulative_share`` is the fraction of total revenue from this client and all higher-ranked clients.
    """
    return billing.rank_clients_by_billing(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def top_clients_per_quarter(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each quarter's highest-billed clients and their rank in the previous quarter.

    Returns up to ``count`` rows per quarter. ``previous_rank`` covers all clients, to show how far each has risen.
    """
    return billing.quarterly_leaders(read_clean(spark, data_dir, "invoices"), count)


@frees_scratch
def monthly_client_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's monthly billing, expenses and running balance.

    Returns one row per client and month with an invoice or expense, including that month's prior-year billing.
    """
    return billing.monthly_statements(
        *read_clean_feeds(spark, data_dir, "invoices", "expenses")
    )


@frees_scratch
def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each quarterly cohort of new clients.

    Returns one row per cohort and elapsed quarter, with the number of clients still billed and the amount.
    """
    return billing.cohort_retention(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def client_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's acquisition cost with its first-year billing.

    The cost is the sum of expenses before the first invoice, or of all expenses for an unbilled prospect.
    """
    return billing.acquisition_cost(
        *read_clean_feeds(spark, data_dir, "invoices", "expenses")
    )


@frees_scratch
def expense_to_next_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each business development expense to the client's next invoice.

    Returns one row per expense. ``days_to_invoice`` is the time until that invoice, or null if there is none.
    """
    return billing.match_next_invoices(
        *read_clean_feeds(spark, data_dir, "expenses", "invoices")
    )


@frees_scratch
def hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours by employee, project and client, with a grand total.

    Supports drill-down: each ``rollup_level`` sums to the same entry count and hours.
    """
    return hours.rollup(read_clean(spark, data_dir, "time_entries"))


@frees_scratch
def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's hours, main client and revenue share.

    Invoices do not reference employees, so each client's billing is attributed in proportion to hours worked.
    """
    return hours.workload(
        *read_clean_feeds(spark, data_dir, "time_entries", "invoices")
    )


@frees_scratch
def project_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each client's billing and expenses to its projects in proportion to hours worked.

    Invoices and expenses do not reference projects, so comparing projects requires an allocation.
    Each client's rows sum to its totals.
    """
    return hours.allocate_revenue(
        *read_clean_feeds(spark, data_dir, "time_entries", "invoices", "expenses")
    )


@frees_scratch
def hours_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projects, clients, staff and hours by one-degree grid cell.

    A project with multiple locations is assigned to just one to avoid double-counting hours.
    """
    projects = read_feed(spark, data_dir, "projects")
    return hours.aggregate_by_map_cell(
        projects, read_clean(spark, data_dir, "time_entries")
    )


@frees_scratch
def nearest_other_client_site(
    spark: SparkSession, data_dir: str, radius_m: int = sites.VISIT_RADIUS_M
) -> DataFrame:
    """For each client site, find the nearest site of another client so visits can be combined.

    Returns one row per site; the other site's columns are null if there is none within ``radius_m`` metres.
    """
    return sites.find_nearest_other_client(
        read_feed(spark, data_dir, "projects"), radius_m
    )


@frees_scratch
def approx_client_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of employees, projects and assignments, per client and overall.

    Estimates graph size in a single pass over the raw time entries. The row with a null name is the total.
    """
    return estimates.estimate_distinct_counts(
        read_feed(spark, data_dir, "time_entries")
    )


@frees_scratch
def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts for each month.

    Each quantile is an actual invoice amount from that month, computed without a full sort.
    """
    return estimates.estimate_monthly_quantiles(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter clients in each raw feed, with estimated row counts.

    Lists every client with at least 0.1% of a feed's rows. These are hot keys in joins and hubs in the graph.
    """
    return estimates.find_heavy_hitters(read_feeds(spark, data_dir))
