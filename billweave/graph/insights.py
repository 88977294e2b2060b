"""Analytical queries on the stored graph. Nodes are identified by id; dangling edges are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from billweave.functions.numbers import zero_if_null, sum_or_zero
from billweave.graph.model import (
    COMPANY,
    CUSTOMER,
    EMPLOYEE,
    HAS_INVOICE,
    INVOICE,
    OWNS,
    PROJECT,
    WORKED_FOR,
    WORKED_ON,
    StoredGraph,
    id_column,
)
from billweave.operators.components import connected_components
from billweave.operators.joins import join_skewed, union_all
from billweave.operators.pairs import find_shared_items
from billweave.operators.paths import shortest_paths
from billweave.operators.propagation import pagerank
from billweave.sources.scratch import materialize, materialize_all


def customer_summary(graph: StoredGraph) -> DataFrame:
    """Return project, invoice and employee counts, total billed and project hours for each Customer node."""
    # Look up each edge endpoint only once: projects in the ownership join, customers in the final totals join.
    worked_on = join_skewed(
        graph.typed(WORKED_ON), graph.labelled(EMPLOYEE), "employee_id"
    )
    project_hours = worked_on.groupBy("project_id").agg(F.sum("hours").alias("hours"))

    def get_linked_nodes(edge_type: str, label: str, *properties: str) -> DataFrame:
        pairs = (
            graph.typed(edge_type).select("customer_id", id_column(label)).distinct()
        )
        return join_skewed(
            pairs,
            graph.labelled(label).select(id_column(label), *properties),
            id_column(label),
        )

    customers = graph.labelled(CUSTOMER).select("customer_id", "customer_name")
    metric_inputs = [
        customers.select("customer_id"),
        join_skewed(
            get_linked_nodes(OWNS, PROJECT), project_hours, "project_id", "left"
        ),
        get_linked_nodes(HAS_INVOICE, INVOICE, "invoice_amount"),
        get_linked_nodes(WORKED_FOR, EMPLOYEE),
    ]
    totals = (
        union_all(metric_inputs)
        .groupBy("customer_id")
        .agg(
            count("project_id").alias("project_count"),
            count("invoice_id").alias("invoice_count"),
            sum_or_zero("invoice_amount").alias("total_billed"),
            count("employee_id").alias("employee_count"),
            sum_or_zero("hours").alias("project_hours"),
        )
    )
    return customers.join(totals, "customer_id")


def degree_distribution(graph: StoredGraph) -> DataFrame:
    """Count nodes by degree, including degree 0, for each label, edge type and direction in use."""
    group_keys = ["node_label", "edge_type", "direction"]
    endpoints = [
        struct(
            col(f"{endpoint}_id").alias("node_id"),
            col(f"{endpoint}_label").alias("node_label"),
            lit(direction).alias("direction"),
        )
        for endpoint, direction in [("src", "out"), ("dst", "in")]
    ]
    degree_counts = materialize(
        graph.edges_with_labels()
        .select("edge_type", inline(array(*endpoints)))
        .groupBy(*group_keys, "node_id")
        .agg(count("*").alias("degree"))
        .groupBy(*group_keys, "degree")
        .agg(count("*").alias("node_count"))
    )
    zero_degree_counts = (
        degree_counts.groupBy(*group_keys)
        .agg(F.sum("node_count").alias("linked"))
        .join(graph.nodes.groupBy("node_label").count(), "node_label")
        .select(
            *group_keys,
            lit(0).alias("degree"),
            (col("count") - col("linked")).alias("node_count"),
        )
    )
    return degree_counts.unionByName(zero_degree_counts.filter(col("node_count") > 0))


def find_work_without_customer_project(graph: StoredGraph) -> DataFrame:
    """Find employees who worked for a customer but on none of its projects, and count their other projects.

    Each pair is checked from the side with fewer projects, to avoid join fan-out on hub nodes.
    """
    keys = ["employee_id", "customer_id"]
    columns = ["employee_id", "employee_name", "customer_id", "customer_name"]
    assignments, ownership = materialize_all(
        graph.links(WORKED_ON).select("employee_id", "project_id").distinct(),
        graph.links(OWNS).select("customer_id", "project_id").distinct(),
    )
    pairs = graph.links(WORKED_FOR).select(*columns).distinct()
    for projects, join_key, alias in [
        (assignments, "employee_id", "staffed"),
        (ownership, "customer_id", "owned"),
    ]:
        pairs = join_skewed(
            pairs,
            projects.groupBy(join_key).agg(count("*").alias(alias)),
            join_key,
            "left",
        )
    pairs = materialize(pairs)
    matched_pairs = union_all(
        [
            find_shared_items(
                pairs.filter("staffed <= owned").select(*keys),
                assignments,
                ownership,
                "project_id",
            ),
            find_shared_items(
                pairs.filter("staffed > owned").select(*keys),
                ownership,
                assignments,
                "project_id",
            ),
        ]
    )
    unmatched_pairs = pairs.join(
        matched_pairs.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_pairs.select(
        *columns, zero_if_null("staffed").alias("other_project_count")
    )


def company_holdings(graph: StoredGraph) -> DataFrame:
    """Return the companies each customer owns, directly or transitively, with the shortest path length in ``hops``."""
    ownership_graph = StoredGraph(
        graph.nodes.filter(col("node_label").isin(CUSTOMER, COMPANY)),
        graph.edges.filter(col("edge_type") == OWNS),
    )
    ownership_edges = materialize(
        ownership_graph.edges_with_labels()
        .filter(col("dst_label") == COMPANY)
        .selectExpr("src_id AS node", "dst_id AS neighbour", "src_label")
        .distinct()
    )
    customers = (
        ownership_edges.filter(col("src_label") == CUSTOMER)
        .selectExpr("node AS source")
        .distinct()
    )
    holdings = (
        shortest_paths(ownership_edges.drop("src_label"), customers, symmetric=False)
        .filter(col("hops") > 0)
        .withColumnsRenamed({"source": "customer_id", "node": "company_id"})
    )
    for label in (CUSTOMER, COMPANY):
        holdings = join_skewed(holdings, graph.labelled(label), id_column(label))
    return holdings.select(
        "customer_id", "customer_name", "company_id", "company_name", "hops"
    )


def component_membership(graph: StoredGraph) -> DataFrame:
    """Return each node with its connected component's id (the minimum node id), size and customer count."""
    components = connected_components(graph.neighbours()).withColumnRenamed(
        "node", "node_id"
    )
    members = graph.nodes.join(components, "node_id", "left").select(
        "node_id", "node_label", coalesce("component", "node_id").alias("component")
    )
    component_stats = members.groupBy("component").agg(
        F.min("node_id").alias("component_id"),
        count("*").alias("component_size"),
        count_if(col("node_label") == CUSTOMER).alias("customer_count"),
    )
    return join_skewed(members, component_stats, "component").drop("component")


def pagerank_centrality(graph: StoredGraph) -> DataFrame:
    """Compute each node's PageRank ``score`` over 20 iterations, treating edges of all types as undirected."""
    nodes = graph.nodes.select(col("node_id").alias("node"), "node_label", "node_name")
    return pagerank(nodes, graph.neighbours()).withColumnRenamed("node", "node_id")
