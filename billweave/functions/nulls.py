"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null.

    Unlike ``dropna``, this treats NaN as non-null and supports predicate pushdown into Parquet scans.
    """
    return reduce(and_, (col(name).isNotNull() for name in columns))
