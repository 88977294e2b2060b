"""Flatten the graph into one node table and one edge table, for browsing and for graph tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, create_map, lit, map_filter

from billweave.graph.build import build_graph
from billweave.graph.model import (
    CUSTOMER,
    EDGE_ENDPOINTS,
    INVOICE,
    NODE_KEYS,
    PropertyGraph,
)
from billweave.operators.joins import join_skewed, union_all

# At or above this amount a double can lose cent precision, so an invoice has no stable readable id.
LARGEST_READABLE_AMOUNT = 1e13


def readable_id(label: str) -> Column:
    """Format a node's label and key as a string, like ``Customer:Acme`` or ``Invoice:7|2023-04-05|1200.50``."""
    key_cols = [F.col(name) for name in NODE_KEYS[label]]
    if label == INVOICE:
        key_cols[-1] = key_cols[-1].cast("decimal(18,2)")
    return concat(
        lit(f"{label}:"), concat_ws("|", *[col.cast("string") for col in key_cols])
    )


def viewable_graph(
    projects: DataFrame, invoices: DataFrame, time_entries: DataFrame
) -> PropertyGraph:
    """Build the graph for the node and edge views from cleaned feeds, excluding invoices with no readable id."""
    return build_graph(
        projects,
        invoices.filter(F.abs("amount") < LARGEST_READABLE_AMOUNT),
        time_entries,
    )


def node_view(graph: PropertyGraph) -> DataFrame:
    """Return all nodes with ``node_id``, ``node_label``, ``properties`` and, for customers, ``lat`` and ``lon``."""

    def build_view(label: str, nodes: DataFrame) -> DataFrame:
        nodes = _deduplicate_rounded_invoices(nodes)
        id_cols = [readable_id(label).alias("node_id"), lit(label).alias("node_label")]
        return nodes.select(
            *id_cols,
            *nodes.drop(*NODE_KEYS[label]).columns,
            _properties_map(nodes.columns),
        )

    return union_all(build_view(label, nodes) for label, nodes in graph.nodes.items())


def edge_view(graph: PropertyGraph) -> DataFrame:
    """Return all edges with ``src`` and ``dst`` ids, ``edge_type``, ``properties`` and, for WORKED_ON, ``hours``."""

    def build_view(edge_type: str, edges: DataFrame) -> DataFrame:
        src_label, dst_label = EDGE_ENDPOINTS[edge_type]
        property_cols = edges.drop(*NODE_KEYS[src_label], *NODE_KEYS[dst_label]).columns
        endpoints = [
            readable_id(src_label).alias("src"),
            readable_id(dst_label).alias("dst"),
        ]
        return _deduplicate_rounded_invoices(edges).select(
            *endpoints,
            lit(edge_type).alias("edge_type"),
            _properties_map(property_cols),
            *property_cols,
        )

    return union_all(
        build_view(edge_type, edges) for edge_type, edges in graph.edges.items()
    )


def edge_listing(graph: PropertyGraph) -> DataFrame:
    """List all edges with their endpoint keys in typed columns and the location of any customer endpoint."""
    edges_by_type = {
        name: edges.withColumn("edge_type", lit(name))
        for name, edges in graph.edges.items()
    }
    customer_edges = union_all(
        edges
        for name, edges in edges_by_type.items()
        if CUSTOMER in EDGE_ENDPOINTS[name]
    )
    other_edges = [
        edges
        for name, edges in edges_by_type.items()
        if CUSTOMER not in EDGE_ENDPOINTS[name]
    ]
    return union_all(
        [
            join_skewed(customer_edges, graph.nodes[CUSTOMER], "customer_name"),
            *other_edges,
        ]
    ).select(
        "edge_type",
        "customer_name",
        "lat",
        "lon",
        "project_name",
        "employee_name",
        *NODE_KEYS[INVOICE],
        "hours",
    )


def _deduplicate_rounded_invoices(df: DataFrame) -> DataFrame:
    """Round invoice amounts to cents and deduplicate, since invoices that are equal after rounding share an id."""
    if "invoice_amount" not in df.columns:
        return df
    return df.withColumn(
        "invoice_amount", F.col("invoice_amount").cast("decimal(18,2)")
    ).distinct()


def _properties_map(columns: list[str]) -> Column:
    """Build a map from column name to string value, omitting nulls."""
    entries = [
        expr for name in columns for expr in (lit(name), F.col(name).cast("string"))
    ]
    properties = create_map(*entries).cast("map<string,string>")
    return map_filter(properties, lambda _, value: value.isNotNull()).alias(
        "properties"
    )
