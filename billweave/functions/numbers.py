"""Numeric parsing, validation and aggregation for amounts and hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nanvl, replace, when


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_amount(text: Column | str) -> Column:
    """Parse a dollar amount such as ``-$1,234.50`` as a double; null if unparseable, like ``($5.00)`` or ``TBD``."""
    return replace(replace(text, lit("$")), lit(",")).try_cast("double")


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(number) < float("inf")


def is_positive(number: Column | str) -> Column:
    """Return true if the number is finite and greater than 0."""
    return (_column(number) > 0) & is_finite(number)


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), _column(number))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(number, lit(0))


def canonicalize_double(number: Column | str) -> Column:
    """Normalize a double to one bit pattern per value: -0.0 becomes 0.0 and any NaN the canonical NaN."""
    return nanvl(_column(number) + 0.0, lit(float("nan")))


def sum_or_zero(number: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(number))


def strict_sum(number: Column | str) -> Column:
    """Sum the values in a group, returning null if any is null, since the true total is then unknown."""
    return when(count("*") == count(number), F.sum(number))
