"""Surrogate id generation that avoids collisions with stored ids."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from billweave.operators.ordered import with_previous_row

MIN_ID = -(2**63)
MAX_ID = 2**63 - 1

# New rows are numbered independently in this many hash buckets (lanes), whose ids interleave.
NUM_ID_LANES = 2**16


@dataclass(frozen=True)
class IdRange:
    """An inclusive range of unused 64-bit ids."""

    first: int
    last: int

    def assign(self, df: DataFrame, id_column: str, key: Sequence[str]) -> DataFrame:
        """Assign each row a unique id from the range. ``key`` must uniquely identify rows.

        The ids are deterministic and independent of row order and partitioning, so a retried task
        assigns the same ids.
        """
        bucket = pmod(xxhash64(*key), lit(NUM_ID_LANES))
        row_index = (
            row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
            - 1
        )
        in_range = col(id_column) <= min(self.last - self.first, MAX_ID)
        overflow_error = raise_error(
            f"The unused ids {self.first} to {self.last} do not suffice"
        )
        return (
            df.withColumn("_lane", bucket)
            .withColumn(id_column, row_index * NUM_ID_LANES + col("_lane"))
            .withColumn(
                id_column,
                when(in_range, col(id_column) + self.first).otherwise(overflow_error),
            )
            .drop("_lane")
        )

    def holds(self, id_column: str) -> Column:
        """Return a predicate that is true for ids in this range."""
        return col(id_column).between(self.first, self.last)


def unused_ids(used: DataFrame) -> IdRange:
    """Find a large contiguous range of ids absent from a single-column DataFrame.

    Return the range above the maximum used id, unless that id is in the top quarter of the id
    space, as happens with hashed ids. In that case, return the largest gap in the used ids.
    """
    ids = used.toDF("id")
    max_used_id = ids.agg(F.max("id")).first()[0] or 0
    if max_used_id < 2**62:
        return IdRange(max(max_used_id, 0) + 1, MAX_ID)
    gaps = with_previous_row(ids.distinct(), [], ["id"]).select(
        coalesce(col("previous.id") + 1, lit(MIN_ID)).alias("start"), "id"
    )
    largest_gap = gaps.orderBy(
        desc(col("id").cast("decimal(20)") - col("start")), "id"
    ).first()
    return IdRange(largest_gap["start"], largest_gap["id"] - 1)
