"""Calendar arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, month, quarter, year

# Sentinel values that the billing and CRM systems use for unknown dates.
PLACEHOLDER_DATES = (date(1970, 1, 1), date(2099, 12, 31))


def is_placeholder(date_col: str) -> Column:
    """Return true if the date is a placeholder for an unknown value."""
    return col(date_col).isin(*PLACEHOLDER_DATES)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index, for computing differences in months."""
    return year(date_col) * 12 + month(date_col) - 1


def quarter_index(date_col: Column | str) -> Column:
    """Return a sequential calendar quarter index, for computing differences in quarters."""
    return year(date_col) * 4 + quarter(date_col) - 1
