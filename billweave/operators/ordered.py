"""Order-dependent operations that scale to groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows about evenly, so a large group spans many partitions (``_slice``). Each partition is processed
independently, using one extra carry row that holds the state it needs from preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from billweave.operators.joins import union_all
from billweave.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so no task receives a large group in full.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def with_running_sums(
    df: DataFrame, group: Sequence[str], order: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running sum and a group total (``<name>_total``) for each entry in ``sums``.

    The running sum of the constant 1 is the row's rank. Ties in ``order`` are broken arbitrarily.
    """
    partitioned = _range_partition(df.withColumns(dict(sums)), group, order)
    group_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = (
        partitioned.groupBy(*group, "_slice")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .select(
            *group,
            "_slice",
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sums],
            *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        )
    )
    running_window = _partition_window(group, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = [*sums, *[f"{name}_total" for name in sums]]
    return _carry_across_partitions(
        partitioned,
        carry_rows,
        {name: F.sum(name).over(running_window) for name in columns},
    )


def with_previous_row(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the ``order`` columns in the group's preceding row, if there is one."""
    partitioned = _range_partition(df, group, order)
    # The unpartitioned window is safe because it sees only one row per range partition.
    carry_rows = (
        partitioned.groupBy("_slice")
        .agg(F.max(struct(*group, *order)).alias("last"))
        .withColumn("last", lag("last").over(Window.orderBy("_slice")))
        .filter(col("last").isNotNull())
        .select("_slice", "last.*")
    )
    previous = lag(struct(*order)).over(_partition_window(group, order))
    return _carry_across_partitions(partitioned, carry_rows, {"previous": previous})


def exact_median(df: DataFrame, group: Sequence[str], value: Column) -> DataFrame:
    """Compute the ``median`` and ``value_count`` of the non-null values in each group.

    The median of an even count is the mean of the middle two. Unlike Spark's built-in ``median``, this
    never holds a group's values in one buffer.
    """
    # The tie-breaker is arbitrary; it only needs to spread repeated values across range partitions.
    values = df.filter(value.isNotNull()).select(
        *group, value.alias("_value"), F.hash("*").alias("_tie")
    )
    ranked = with_running_sums(values, group, ["_value", "_tie"], {"_place": lit(1)})
    midpoint = col("_place_total") / 2
    middle_rows = ranked.filter(col("_place").between(midpoint, midpoint + 1))
    return middle_rows.groupBy(*group).agg(
        (F.min("_value") / 2 + F.max("_value") / 2).alias("median"),
        F.max("_place_total").alias("value_count"),
    )


def _range_partition(
    df: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to keep partition IDs stable across both reads.
    return materialize(
        df.repartitionByRange(*group, *order).withColumn("_slice", spark_partition_id())
    )


def _partition_window(group: Sequence[str], order: SortOrder):
    return Window.partitionBy(*group, "_slice").orderBy(desc("_carried"), *order)


def _carry_across_partitions(
    partitioned: DataFrame, carry_rows: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    combined = union_all(
        [
            partitioned.withColumn("_carried", lit(False)),
            carry_rows.withColumn("_carried", lit(True)),
        ]
    )
    return (
        combined.withColumns(columns)
        .filter(~col("_carried"))
        .drop("_slice", "_carried")
    )
