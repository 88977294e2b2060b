"""Spelling variant detection and entity resolution for client names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from billweave.functions.names import name_key
from billweave.functions.nulls import all_not_null
from billweave.operators.components import connected_components
from billweave.operators.joins import join_skewed, union_all
from billweave.operators.typos import build_single_edit_edges
from billweave.sources.scratch import materialize


def find_name_variants(feeds: Iterable[DataFrame]) -> DataFrame:
    """Find client names that differ only in case, spacing or Unicode form, with their most frequent spelling."""
    spellings = materialize(_count_spellings(feeds))
    groups = _get_most_frequent_spelling(
        spellings, "name_key", "preferred_name"
    ).filter(col("spelling_count") > 1)
    return join_skewed(spellings, groups, "name_key").select(
        "customer_name", "name_key", "row_count", "spelling_count", "preferred_name"
    )


def resolve_identities(feeds: Iterable[DataFrame]) -> DataFrame:
    """Map each client name to the most frequent spelling in its connected component of single-edit matches."""
    # The generated IDs are nondeterministic, so materialize them to keep them stable.
    spellings = materialize(
        _count_spellings(feeds).withColumn("node", monotonically_increasing_id())
    )
    edges = build_single_edit_edges(
        spellings.select("node", col("name_key").alias("text"))
    )
    members = spellings.join(connected_components(edges), "node", "left").withColumn(
        "identity", coalesce("component", "node")
    )
    identities = _get_most_frequent_spelling(members, "identity", "resolved_name")
    return join_skewed(members, identities, "identity").select(
        "customer_name", "resolved_name", "spelling_count"
    )


def _count_spellings(feeds: Iterable[DataFrame]) -> DataFrame:
    """Return each distinct client name with its ``row_count`` across the raw feeds and its ``name_key``."""
    return (
        union_all(df.select("customer_name") for df in feeds)
        .filter(all_not_null("customer_name"))
        .groupBy("customer_name")
        .agg(count("*").alias("row_count"))
        .withColumn("name_key", name_key("customer_name"))
    )


def _get_most_frequent_spelling(
    spellings: DataFrame, group_col: str, alias: str
) -> DataFrame:
    sort_key = struct(-col("row_count"), "customer_name")
    return spellings.groupBy(group_col).agg(
        count("*").alias("spelling_count"),
        F.min(sort_key)["customer_name"].alias(alias),
    )
