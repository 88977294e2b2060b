"""Billing and spending over time.

Window functions run over a client's daily, monthly or quarterly aggregates rather than individual
invoices, so partition size is bounded by the date range regardless of invoice volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    desc,
    last,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from billweave.functions.dates import is_placeholder, month_index, quarter_index
from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import is_finite, sum_or_zero
from billweave.operators.joins import join_skewed, union_all
from billweave.operators.ordered import top_n_per_group, with_running_sums
from billweave.sources.scratch import materialize

DAYS_IN_FIRST_YEAR = 365


def dated_billing(invoices: DataFrame) -> DataFrame:
    """Select ``customer_name``, ``day`` and ``billed`` from invoices with a client, date and finite amount."""
    valid_df = invoices.filter(
        all_not_null("customer_name", "invoice_date") & is_finite("amount")
    )
    return valid_df.select(
        "customer_name", col("invoice_date").alias("day"), col("amount").alias("billed")
    )


def dated_spending(expenses: DataFrame) -> DataFrame:
    """Select ``customer_name``, ``day`` and ``spent`` from expenses with a client, date and finite amount."""
    valid_df = expenses.filter(
        all_not_null("customer_name", "expense_date") & is_finite("amount")
    )
    return valid_df.select(
        "customer_name", col("expense_date").alias("day"), col("amount").alias("spent")
    )


def rank_clients_by_billing(invoices: DataFrame) -> DataFrame:
    """Rank all clients by total billed, with the cumulative share of revenue at each rank."""
    totals = (
        invoices.filter(all_not_null("customer_name") & is_finite("amount"))
        .groupBy("customer_name")
        .agg(
            F.count("*").alias("invoice_count"),
            F.round(F.sum("amount"), 2).alias("total_amount"),
        )
    )
    ranked = with_running_sums(
        totals,
        group=[],
        order=[desc("total_amount"), "customer_name"],
        sums={"billing_rank": lit(1), "revenue": col("total_amount")},
    )
    share = try_divide(F.round("revenue", 2), F.round("revenue_total", 2))
    return ranked.select(
        *totals.columns, "billing_rank", share.alias("cumulative_share")
    )


def quarterly_leaders(invoices: DataFrame, count: int = 10) -> DataFrame:
    """Return each quarter's top ``count`` clients by billing, with their overall rank in the previous quarter.

    The previous rank is computed by counting higher-ranked clients, which avoids a full sort of each quarter.
    """
    totals = materialize(
        dated_billing(invoices)
        .groupBy(trunc("day", "quarter").alias("quarter_start"), "customer_name")
        .agg(F.round(F.sum("billed"), 2).alias("total_amount"))
    )
    join_key = ["quarter_start", "customer_name"]
    top_clients = top_n_per_group(
        totals,
        ["quarter_start"],
        [desc("total_amount"), "customer_name"],
        count,
        "billing_rank",
    )
    previous_quarter = totals.select(
        add_months("quarter_start", 3).alias("quarter_start"),
        "customer_name",
        struct(-col("total_amount"), "customer_name").alias("standing"),
    )
    peer_sort_keys = previous_quarter.select(
        "quarter_start", col("standing").alias("rival_standing")
    )
    previous_ranks = (
        join_skewed(
            peer_sort_keys,
            previous_quarter.join(top_clients, join_key, "left_semi"),
            "quarter_start",
        )
        .filter(col("rival_standing") <= col("standing"))
        .groupBy(*join_key)
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_clients.join(previous_ranks, join_key, "left").select(
        "quarter_start",
        col("billing_rank").cast("bigint"),
        "customer_name",
        "total_amount",
        "previous_rank",
    )


def monthly_statements(invoices: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute billing, spending, running balance and prior-year billing per client and month."""
    monthly_totals = (
        union_all([dated_billing(invoices), dated_spending(expenses)])
        .groupBy("customer_name", trunc("day", "month").alias("month_start"))
        .agg(sum_or_zero("billed").alias("billed"), sum_or_zero("spent").alias("spent"))
    )
    client_window = Window.partitionBy("customer_name").orderBy("month")
    return monthly_totals.withColumn("month", month_index("month_start")).select(
        *monthly_totals.columns,
        F.sum(col("billed") - col("spent")).over(client_window).alias("running_net"),
        F.max("billed")
        .over(client_window.rangeBetween(-12, -12))
        .alias("billed_year_before"),
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute quarterly retention and billing for client cohorts defined by first billed quarter."""
    first_quarter = F.min("quarter").over(Window.partitionBy("customer_name"))
    quarters_since = quarter_index("quarter") - quarter_index("cohort_start")
    # Every member is active in the cohort's first quarter, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_start"))
    return (
        dated_billing(invoices)
        .filter(~is_placeholder("day"))
        .groupBy("customer_name", trunc("day", "quarter").alias("quarter"))
        .agg(F.sum("billed").alias("billed"))
        .withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("billed").alias("billed"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_start",
            "quarters_since",
            "cohort_size",
            "active_customers",
            "billed",
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def acquisition_cost(invoices: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute spending on each client or prospect before its first invoice, along with its first-year billing."""
    daily_totals = (
        union_all([dated_billing(invoices), dated_spending(expenses)])
        .filter(~is_placeholder("day"))
        .groupBy("customer_name", "day")
        .agg(F.sum("billed").alias("billed"), F.sum("spent").alias("spent"))
    )
    day = col("day")
    acquisition_date = col("first_invoice_date")
    first_invoice_date = F.min(when(all_not_null("billed"), day)).over(
        Window.partitionBy("customer_name")
    )
    is_acquisition_spend = all_not_null("spent") & (
        acquisition_date.isNull() | (day < acquisition_date)
    )
    in_first_year = datediff(day, acquisition_date) < DAYS_IN_FIRST_YEAR
    return (
        daily_totals.withColumn("first_invoice_date", first_invoice_date)
        .groupBy("customer_name", "first_invoice_date")
        .agg(
            sum_or_zero(when(is_acquisition_spend, col("spent"))).alias(
                "acquisition_cost"
            ),
            datediff(acquisition_date, F.min(when(is_acquisition_spend, day))).alias(
                "days_to_win"
            ),
            sum_or_zero(when(in_first_year, col("billed"))).alias("first_year_billed"),
        )
    )


def match_next_invoices(expenses: DataFrame, invoices: DataFrame) -> DataFrame:
    """Match each expense to its client's first numbered invoice on or after the expense date.

    This as-of join is computed over each client's distinct dates and then joined back to the
    expenses, which avoids a many-to-many join between expenses and invoices.
    """
    join_key = ["customer_name", "expense_date"]
    invoice_days = invoices.groupBy(
        "customer_name", col("invoice_date").alias("expense_date")
    ).agg(F.min("invoice_number").alias("invoice_number"))
    dates = invoice_days.join(
        expenses.select(*join_key).distinct(), join_key, "full"
    ).filter(all_not_null(*join_key))
    invoice = struct("invoice_number", col("expense_date").alias("invoice_date"))
    date_desc_window = Window.partitionBy("customer_name").orderBy(desc("expense_date"))
    next_invoice = last(
        when(all_not_null("invoice_number"), invoice), ignorenulls=True
    ).over(date_desc_window)
    return (
        join_skewed(
            expenses,
            dates.select(*join_key, next_invoice.alias("upcoming")),
            join_key,
            "left",
        )
        .select(*join_key, "amount", "upcoming.*")
        .withColumn("days_to_invoice", datediff("invoice_date", "expense_date"))
    )
