"""Graph integrity checks and reconciliation against the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    every,
    explode,
    lit,
    some,
    when,
)

from billweave.functions.nulls import all_not_null
from billweave.graph.model import (
    COMPANY,
    CUSTOMER,
    EDGE_ENDPOINTS,
    EDGE_KEY,
    HAS_INVOICE,
    INVOICE,
    NODE_KEYS,
    OWNS,
    PROJECT,
    WORKED_FOR,
    PropertyGraph,
    StoredGraph,
    natural_key,
)
from billweave.operators.joins import join_skewed, union_all

# Valid (edge type, source label, destination label) combinations. Other edge types are not checked.
ALLOWED_EDGES = [
    *[
        (edge_type, src_label, dst_label)
        for edge_type, (src_label, dst_label) in EDGE_ENDPOINTS.items()
    ],
    (OWNS, CUSTOMER, COMPANY),
    (OWNS, COMPANY, COMPANY),
]


def find_integrity_violations(graph: StoredGraph) -> DataFrame:
    """Return one row per violation for each stored node or edge. Among duplicates, the oldest is not flagged."""
    node_checks = {
        "missing_key": natural_key().isNull(),
        "repeated_key": col("node_id") != col("survivor_id"),
    }
    allowed_edges = array(*[lit(list(rule)) for rule in ALLOWED_EDGES])
    has_endpoints = all_not_null("src_label", "dst_label")
    has_invalid_labels = ~array_contains(
        allowed_edges, array("edge_type", "src_label", "dst_label")
    )
    edge_checks = {
        "dangling": ~has_endpoints,
        "parallel": col("edge_id") != col("first_id"),
        "loop": col("src_id") == col("dst_id"),
        "wrong_labels": has_endpoints
        & col("edge_type").isin(*EDGE_ENDPOINTS)
        & has_invalid_labels,
    }
    parallel_edges = (
        graph.edges.groupBy(*EDGE_KEY)
        .agg(F.min("edge_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    edges = join_skewed(
        graph.edges_with_labels("left"), parallel_edges, EDGE_KEY, "left"
    )
    violations = [
        elements.select(
            lit(kind).alias("element_kind"),
            col(f"{kind}_id").alias("element_id"),
            explode(
                array(*[when(condition, name) for name, condition in checks.items()])
            ).alias("problem"),
        )
        for kind, elements, checks in [
            ("node", graph.survivors(), node_checks),
            ("edge", edges, edge_checks),
        ]
    ]
    return union_all(violations).filter(all_not_null("problem"))


def compute_drift(new_graph: PropertyGraph, stored_graph: StoredGraph) -> DataFrame:
    """Count the edges that replacing the stored graph would add, remove and keep, per customer and edge type."""

    def diff_edges(edge_type: str) -> DataFrame:
        keys = [
            name for label in EDGE_ENDPOINTS[edge_type] for name in NODE_KEYS[label]
        ]
        tagged_edges = [
            new_graph.edges[edge_type].select(*keys, lit(True).alias("is_fresh")),
            stored_graph.links(edge_type)
            .filter(all_not_null(*keys))
            .select(*keys, lit(False).alias("is_fresh")),
        ]
        return (
            union_all(tagged_edges)
            .groupBy(*keys)
            .agg(every("is_fresh").alias("added"), (~some("is_fresh")).alias("removed"))
            .select(
                "customer_name", lit(edge_type).alias("edge_type"), "added", "removed"
            )
        )

    return (
        union_all(
            diff_edges(edge_type) for edge_type in (OWNS, HAS_INVOICE, WORKED_FOR)
        )
        .groupBy("customer_name", "edge_type")
        .agg(
            count_if("added").alias("added_count"),
            count_if("removed").alias("removed_count"),
            count_if(~col("added") & ~col("removed")).alias("kept_count"),
        )
    )


def find_key_collisions(ownership: DataFrame, billing: DataFrame) -> DataFrame:
    """Return the project and invoice keys shared by multiple customers, with one row per key and customer."""

    def find_shared_keys(label: str, facts: DataFrame) -> DataFrame:
        customer_counts = facts.groupBy(*NODE_KEYS[label]).agg(
            count("*").alias("customer_count")
        )
        collisions = join_skewed(
            facts, customer_counts.filter(col("customer_count") > 1), NODE_KEYS[label]
        )
        return collisions.withColumn("node_label", lit(label))

    return union_all(
        [find_shared_keys(PROJECT, ownership), find_shared_keys(INVOICE, billing)]
    ).select(
        "node_label",
        *NODE_KEYS[PROJECT],
        *NODE_KEYS[INVOICE],
        "customer_name",
        "customer_count",
    )
