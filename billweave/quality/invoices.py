"""Data quality checks for anomalies that remain in cleaned invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, try_divide, when

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    zero_if_null,
)
from billweave.operators.joins import join_skewed
from billweave.operators.ordered import exact_median, with_previous_row
from billweave.sources.scratch import materialize

DOUBLE_BILLING_DAYS = 7

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
Z_SCORE_FACTOR = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_INVOICES_FOR_OUTLIERS = 5


def find_conflicts(invoices: DataFrame) -> DataFrame:
    """Find duplicate invoice numbers per client, with the conflict type and the excess amount billed."""

    def has_conflicting_values(col_name: str) -> Column:
        return (count(col_name) > 0) & (
            (count(col_name) < count("*")) | (F.min(col_name) != F.max(col_name))
        )

    kind = (
        when(has_conflicting_values("amount"), "amount")
        .when(has_conflicting_values("invoice_date"), "date")
        .otherwise("format")
    )
    return (
        invoices.filter(all_not_null("customer_name", "invoice_number"))
        .withColumn("amount", finite_or_null("amount"))
        .groupBy("customer_name", "invoice_number")
        .agg(
            count("*").alias("row_count"),
            kind.alias("conflict_kind"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            (F.sum("amount") - F.max("amount")).alias("excess_amount"),
        )
        .filter(col("row_count") > 1)
    )


def find_number_gaps(invoices: DataFrame) -> DataFrame:
    """Find gaps in each client's invoice number sequence, which is expected to start at 1."""
    invoice_numbers = (
        invoices.filter(all_not_null("customer_name") & (col("invoice_number") >= 1))
        .select("customer_name", "invoice_number")
        .distinct()
    )
    number = col("invoice_number")
    previous_number = zero_if_null("previous.invoice_number")
    return (
        with_previous_row(invoice_numbers, ["customer_name"], ["invoice_number"])
        .filter(number - previous_number > 1)
        .select(
            "customer_name",
            (previous_number + 1).alias("gap_start"),
            (number - 1).alias("gap_end"),
            (number - previous_number - 1).alias("missing_count"),
        )
    )


def find_double_billing(
    invoices: DataFrame, within_days: int = DOUBLE_BILLING_DAYS
) -> DataFrame:
    """Find invoices that repeat a client and amount under a different number within ``within_days`` days."""
    deduplicated = (
        invoices.filter(
            all_not_null("customer_name", "invoice_number", "invoice_date")
            & is_positive("amount")
        )
        .groupBy("customer_name", "invoice_number", "amount")
        .agg(F.min("invoice_date").alias("invoice_date"))
    )
    return (
        with_previous_row(
            deduplicated,
            ["customer_name", "amount"],
            ["invoice_date", "invoice_number"],
        )
        .select(
            *deduplicated.columns,
            col("previous.invoice_number").alias("earlier_number"),
            datediff("invoice_date", "previous.invoice_date").alias("days_apart"),
        )
        .filter(col("days_apart") <= within_days)
    )


def find_amount_outliers(invoices: DataFrame) -> DataFrame:
    """Find outlier invoice amounts per client using the median absolute deviation (MAD)."""
    client_key = ["customer_name"]
    valid_invoices = materialize(
        invoices.filter(all_not_null(*client_key) & is_finite("amount"))
    )
    medians = (
        exact_median(valid_invoices, client_key, col("amount"))
        .filter(col("value_count") >= MIN_INVOICES_FOR_OUTLIERS)
        .select(*client_key, col("median").alias("median_amount"))
    )
    deviation = col("amount") - col("median_amount")
    client_mads = exact_median(
        join_skewed(valid_invoices, medians, client_key),
        medians.columns,
        F.abs(deviation),
    )
    return (
        join_skewed(valid_invoices, client_mads, client_key)
        .withColumn("score", try_divide(Z_SCORE_FACTOR * deviation, "median"))
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
        .select(
            *client_key,
            "invoice_number",
            "invoice_date",
            "amount",
            "median_amount",
            "score",
        )
    )
