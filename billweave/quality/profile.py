"""Exact column-level profiling of the raw feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from billweave.functions.dates import is_placeholder
from billweave.functions.numbers import is_finite, parse_amount, sum_or_zero
from billweave.operators.joins import union_all


def is_invalid(col_name: str) -> Column:
    """Return a predicate that is true for non-null values that fail the column's validation rule."""
    value = col(col_name)
    match col_name:
        case "customer_name" | "project_name" | "employee_name":
            return (value == "") | value.startswith(" ") | value.endswith(" ")
        case "amount":
            return value.isNotNull() & ~is_finite(parse_amount(value)).eqNullSafe(True)
        case "lat":
            return ~value.between(-90, 90)
        case "lon":
            return ~value.between(-180, 180)
        case "hours":
            return (value < 0) | ~is_finite(value)
        case "invoice_number":
            return value < 1
        case "invoice_date" | "expense_date":
            return is_placeholder(col_name)
    raise ValueError(f"No validity rule for the column {col_name!r}")


def profile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, duplicate rows, nulls, distinct values and invalid values per feed and column."""
    return union_all(_profile_feed(feed_name, df) for feed_name, df in feeds.items())


def _profile_feed(feed_name: str, df: DataFrame) -> DataFrame:
    """Profile a feed in one scan by counting identical rows and deriving every metric from those counts."""

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    column_stats = [
        struct(
            lit(feed_name).alias("feed"),
            lit(col_name).alias("column_name"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(col("count") - 1).alias("repeated_rows"),
            count_rows_where(col(col_name).isNull()).alias("null_count"),
            count_distinct(col_name).alias("distinct_count"),
            count_rows_where(is_invalid(col_name)).alias("invalid_count"),
        )
        for col_name in df.columns
    ]
    row_counts = df.groupBy(*df.columns).count()
    return row_counts.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
