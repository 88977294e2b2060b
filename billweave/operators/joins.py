"""Join, union and repartitioning helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from billweave.session import get_shuffle_partitions
from billweave.sources.scratch import materialize_counted

COPIES_PER_BLOCK = 100_000

# A key with more rows than this is a hot key and is not colocated in a single partition.
MAX_COLOCATED_ROWS = 200_000
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 20_000


class SkewSplit(NamedTuple):
    """Two DataFrames with disjoint keys: ``together`` is partitioned by key, and ``scattered`` holds the hot keys."""

    together: DataFrame
    scattered: DataFrame


def repartition_with_skew_split(
    rows: DataFrame, key: Sequence[str], most_rows: int = MAX_COLOCATED_ROWS
) -> SkewSplit:
    """Repartition by key once so that downstream steps can reuse the partitioning, splitting off hot keys.

    Deduplicating, grouping by columns that include the key, and joining on the key need no further
    shuffle of the first part. Hot keys are detected eagerly and their rows are not repartitioned, so
    those steps can still aggregate them map-side and split them across tasks.
    """
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    key_hash = xxhash64(*key)
    # Counting every key could shuffle one count per row. Count hash buckets first, as only oversized ones can hold hot keys.
    bucket = pmod(key_hash, lit(4 * row_count // max(most_rows, 1) + 1))
    hot_keys, hot_count = _find_hot_keys(rows, bucket, most_rows)
    if hot_count:
        hot_keys, hot_count = _find_hot_keys(
            rows.join(broadcast(hot_keys), bucket == col("_hot_key"), "semi"),
            key_hash,
            most_rows,
        )
    # Scale the partition count with the input to bound partition size, while still using the cores for small inputs.
    num_partitions = max(
        row_count // ROWS_PER_TASK + 1, min(row_count // MIN_ROWS_PER_TASK, cores), 2
    )
    if not hot_count:
        return SkewSplit(rows.repartition(num_partitions, *key), rows.limit(0))
    regular, skewed = (
        rows.join(broadcast(hot_keys), key_hash == col("_hot_key"), how)
        for how in ("anti", "semi")
    )
    return SkewSplit(regular.repartition(num_partitions, *key), skewed)


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on their partitioning. That rules out the common case of joining rows
    to their own per-key aggregates, which would send a third of a feed through one task. Adding a
    hash of the key to the join keys matches the same rows, but forces dedicated shuffles for the join.

    Pass the skewed side first; outer, semi and anti joins can split only that side.
    Spark still uses a broadcast join when one side is below the broadcast threshold.

    Join keys must have the same type on both sides, since equal numbers of different types hash differently.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )
    # One hash bit is enough to force the shuffles. More would only add incompressible bytes to both.
    key_hash = F.hash(*keys).bitwiseAND(1).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        other.select("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def select_new_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row for each key in ``rows`` that is not in ``existing``. Rows sharing a key must be identical.

    Equivalent to ``distinct`` plus an anti-join, in a single shuffle with map-side aggregation of both sides.
    """
    combined = union_all([rows, existing.select(*key, lit(True).alias("_exists"))])
    aggregates = [
        F.max(name).alias(name) for name in combined.columns if name not in key
    ]
    return (
        combined.groupBy(*key)
        .agg(*aggregates)
        .filter(col("_exists").isNull())
        .select(*rows.columns)
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``output_name`` and ``row_count``, including empty tables."""
    row_count = count("*").alias("row_count")
    return union_all(
        rows.agg(lit(name).alias("output_name"), row_count)
        for name, rows in tables.items()
    )


def replicate_rows(
    rows: DataFrame, copies: Column, number: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Replicate each row ``copies`` times (at least once), with a 1-based index in the column ``number``.

    This turns a top-N lookup into an equi-join. Copies are generated in blocks distributed across
    all tasks, so a single row can have billions of them.
    """
    block_starts = explode(sequence(lit(1), copies, lit(block)))
    copy_numbers = explode(
        sequence("_first", least(col("_first") + (block - 1), copies))
    )
    return (
        rows.withColumn("_first", block_starts)
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_first")
        .withColumn(number, copy_numbers)
        .drop("_first")
    )


def _find_hot_keys(
    rows: DataFrame, key_expr: Column, most_rows: int
) -> tuple[DataFrame, int]:
    """Return the keys with more than ``most_rows`` rows, as ``_hot_key``, and the number of such keys."""
    key_counts = rows.groupBy(key_expr.alias("_hot_key")).count()
    return materialize_counted(
        key_counts.filter(col("count") > most_rows).select("_hot_key")
    )
