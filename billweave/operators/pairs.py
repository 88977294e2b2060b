"""Pair generation and pairwise set intersection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from billweave.operators.joins import join_skewed, union_all
from billweave.session import get_shuffle_partitions

TILE_SIZE = 1_000


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Inner join on keys that have many rows on both sides. Each side is read more than once.

    A key's rows are hashed into blocks of about ``tile_side`` rows. Each pair of blocks is joined as
    a separate tile, so no task processes more than a few tiles of the same key.
    """
    sides = {"_row": left, "_column": right}
    tagged = union_all(
        df.select(*join_keys, lit(1).alias(axis)) for axis, df in sides.items()
    )
    block_counts = tagged.groupBy(*join_keys).agg(
        *[ceil(count(axis) / tile_side).alias(f"{axis}s") for axis in sides]
    )
    block_counts, tile_keys = block_counts.filter("_rows > 0 AND _columns > 0"), [
        *join_keys,
        *sides,
    ]

    def assign_tiles(axis: str, other_axis: str) -> DataFrame:
        columns = sides[axis].columns
        block_id = pmod(xxhash64(*columns), col(f"{axis}s")).alias(axis)
        other_block_ids = explode(
            sequence(lit(0).cast("bigint"), col(f"{other_axis}s") - 1)
        ).alias(other_axis)
        tiled = join_skewed(sides[axis], block_counts, join_keys).select(
            *columns, block_id, other_block_ids
        )
        # A fixed partition count stops Spark from coalescing tiles, which have small input but large output.
        return tiled.repartition(get_shuffle_partitions(left.sparkSession), *tile_keys)

    return (
        assign_tiles("_row", "_column")
        .join(assign_tiles("_column", "_row").hint("merge"), tile_keys)
        .drop(*sides)
    )


def pairs_in_groups(
    df: DataFrame, group: Sequence[str], member_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return every pair of distinct members per group, as structs ``a`` and ``b`` of the non-group columns.

    ``a`` is the smaller member. Use this when the pairs themselves are the required output.
    """
    values = struct(*[name for name in df.columns if name not in group])
    sides = [df.select(*group, values.alias(side)) for side in "ab"]
    return join_in_tiles(*sides, group, tile_side).filter(
        col("a")[member_col] < col("b")[member_col]
    )


def find_shared_items(
    pairs: DataFrame, smaller: DataFrame, larger: DataFrame, item_col: str
) -> DataFrame:
    """Return one row per pair and item in the intersection of the pair's sets.

    ``smaller`` and ``larger`` list set contents in two columns: the item, and the owner, named as
    in ``pairs``. The cost of a pair is proportional to the size of its set in ``smaller``,
    regardless of the other set's size or of item frequency.
    """
    smaller_owner_col, larger_owner_col = (
        side.drop(item_col).columns[0] for side in (smaller, larger)
    )
    probes = join_skewed(pairs, smaller, smaller_owner_col)
    return join_skewed(probes, larger, [larger_owner_col, item_col], "left_semi")
