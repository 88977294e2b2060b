"""Extract each customer's one-hop neighbourhood (ego network) from the stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from billweave.graph.model import CUSTOMER, StoredGraph
from billweave.operators.components import symmetrize_edges
from billweave.operators.joins import join_skewed
from billweave.sources.scratch import materialize


def neighbourhoods(graph: StoredGraph) -> StoredGraph:
    """Return the subgraph induced by each customer and its neighbours, keyed by ``customer_id``.

    Each edge is joined on the endpoint that belongs to fewer neighbourhoods, then filtered to those that
    also contain the other endpoint. This avoids generating all pairs of a hub's neighbours, and avoids
    replicating the edges of a node shared by all customers once per customer.
    """
    customers = graph.labelled(CUSTOMER).select("customer_id")
    adjacency = symmetrize_edges(graph.neighbours()).toDF("customer_id", "node_id")
    neighbours = join_skewed(adjacency, customers, "customer_id", "left_semi")
    members = materialize(
        neighbours.union(customers.select("customer_id", "customer_id")).distinct()
    )

    edges = graph.edges
    membership_counts = members.groupBy("node_id").count()
    for endpoint in ("src", "dst"):
        edges = join_skewed(
            edges,
            membership_counts.toDF(f"{endpoint}_id", f"{endpoint}_count"),
            f"{endpoint}_id",
        )
    edges = edges.selectExpr(
        "*",
        "if(src_count <= dst_count, src_id, dst_id) AS node_id",
        "if(src_count <= dst_count, dst_id, src_id) AS other_id",
    )
    candidates = join_skewed(edges, members, "node_id")
    induced_edges = join_skewed(
        candidates,
        members.toDF("customer_id", "other_id"),
        ["customer_id", "other_id"],
        "left_semi",
    )
    return StoredGraph(
        join_skewed(members, graph.nodes, "node_id").select(
            "customer_id", *graph.nodes.columns
        ),
        induced_edges.select("customer_id", *graph.edges.columns),
    )


def edge_listing(subgraphs: StoredGraph) -> DataFrame:
    """List each neighbourhood's edges with its ``node_count``, or one row with null edge columns if it has none."""
    node_counts = subgraphs.nodes.groupBy("customer_id").agg(
        count("*").alias("node_count")
    )
    isolated_customers = node_counts.join(
        subgraphs.edges.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return isolated_customers.unionByName(
        join_skewed(subgraphs.edges, node_counts, "customer_id"),
        allowMissingColumns=True,
    )
