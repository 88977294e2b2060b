"""Fuzzy matching of texts within edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    xxhash64,
)

from billweave.operators.joins import join_skewed
from billweave.session import get_shuffle_partitions


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (``node``, ``neighbour``) that transitively connect all texts within edit distance 1.

    ``texts`` has a unique ``node`` and its ``text``. Each text is expanded into single-wildcard
    patterns, one per code point and one per insertion position. Two texts share a pattern if and only if
    they are equal or differ by one insertion, deletion or substitution. All texts with the same pattern
    are linked to the smallest node, which gives the same connected components as linking every pair.

    Patterns are shuffled as 128-bit hashes, so the shuffle size per text is linear in its length.
    """
    # Even steps insert the wildcard; odd steps substitute it for a code point.
    wildcard_positions = explode(sequence(lit(0), 2 * length("text")))
    prefix = expr("substring(text, 1, shiftright(step, 1))")
    suffix = expr("substring(text, shiftright(step + 1, 1) + 1)")
    hash_cols = ["high", "low"]
    patterns = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "node")
        .withColumn("step", wildcard_positions)
        .select("node", prefix.alias("before"), suffix.alias("after"))
        .select(
            "node",
            *[xxhash64(lit(half), "before", "after").alias(half) for half in hash_cols]
        )
    )
    shared_patterns = (
        patterns.groupBy(*hash_cols)
        .agg(F.min("node").alias("neighbour"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    # Use a sort-merge join: Spark estimates the patterns' size from the input texts and would broadcast them.
    edges = join_skewed(patterns.hint("merge"), shared_patterns, hash_cols)
    return edges.filter(col("node") != col("neighbour")).select("node", "neighbour")
