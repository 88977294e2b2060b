"""Jobs that audit and analyse the stored graph and the staffing network."""

from pyspark.sql import DataFrame, SparkSession

from billweave.cleaning.feeds import read_clean, read_clean_feeds
from billweave.graph import audit, build, insights, neighbourhoods, staffing
from billweave.graph.model import StoredGraph
from billweave.graph.store import read_stored_graph
from billweave.sources.scratch import frees_scratch, resolve_output_folder
from billweave.sources.tables import write_tables


@frees_scratch
def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored nodes and edges that violate the graph's integrity constraints.

    The store does not enforce constraints. Returns one row per element and ``problem``: missing_key
    or repeated_key for nodes, and dangling, parallel, loop or wrong_labels for edges.
    """
    return audit.find_integrity_violations(read_stored_graph(spark, data_dir))


@frees_scratch
def graph_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges that a rebuild would add, remove and keep for each client.

    This is a dry run; a large number of removals suggests a truncated feed. Returns one row per
    client and edge type. Edges are compared by their endpoints' natural keys, not by id.
    """
    rebuilt_graph = build.build_graph(
        *read_clean_feeds(spark, data_dir, *build.GRAPH_FEEDS)
    )
    return audit.compute_drift(rebuilt_graph, read_stored_graph(spark, data_dir))


@frees_scratch
def graph_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural key collisions that merge different clients' projects or invoices into one node.

    Neither key includes the client, so two clients' projects with the same name share their hours in
    the graph. Returns one row per colliding key and client.
    """
    projects, invoices = read_clean_feeds(spark, data_dir, "projects", "invoices")
    return audit.find_key_collisions(
        build.ownership_facts(projects), build.billing_facts(invoices)
    )


@frees_scratch
def graph_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stored customer's projects, invoices, billing, staff and hours.

    Metrics are computed from the graph instead of the feeds. Returns one row per Customer node; a
    shared project or invoice counts in full for each customer.
    """
    return insights.customer_summary(read_stored_graph(spark, data_dir))


@frees_scratch
def graph_client_neighbourhoods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each client's ego network from the stored graph: its neighbours and all edges among them.

    The full graph is too large to visualise. Overwrites ``neighbourhood_nodes`` and ``neighbourhood_edges``,
    sorted within partitions for fast ``customer_id`` lookups. Returns one row per client and edge.
    """
    subgraphs = neighbourhoods.neighbourhoods(read_stored_graph(spark, data_dir))
    tables = {
        "neighbourhood_nodes": subgraphs.nodes.sortWithinPartitions("customer_id"),
        "neighbourhood_edges": subgraphs.edges.sortWithinPartitions("customer_id"),
    }
    return neighbourhoods.edge_listing(
        StoredGraph(
            *write_tables(tables, resolve_output_folder(spark, out_dir)).values()
        )
    )


@frees_scratch
def graph_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored graph's degree distribution by node label and edge type.

    High-degree nodes are hubs that slow down loads and queries; degree 0 indicates unlinked nodes.
    """
    return insights.degree_distribution(read_stored_graph(spark, data_dir))


@frees_scratch
def worked_for_without_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees in the stored graph who worked for a client but on none of its projects.

    This indicates time booked to the wrong client or an unlisted project. Returns one row per node pair.
    """
    return insights.find_work_without_customer_project(
        read_stored_graph(spark, data_dir)
    )


@frees_scratch
def customer_company_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every company that a stored customer owns, directly or transitively.

    Returns one row per customer and company; ``hops`` is the length of the shortest ownership path.
    """
    return insights.company_holdings(read_stored_graph(spark, data_dir))


@frees_scratch
def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the stored graph.

    Small components are isolated groups of clients and staff, or orphan nodes. Returns one row per
    node, with the smallest node id in its component as ``component_id``.
    """
    return insights.component_membership(read_stored_graph(spark, data_dir))


@frees_scratch
def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each stored node.

    Uses all edge types and ignores direction. Returns one row per node; the scores sum to 1.
    """
    return insights.pagerank_centrality(read_stored_graph(spark, data_dir))


@frees_scratch
def coworker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coworker pairs and their overlapping hours.

    Returns one row per pair of employees who booked time on the same project for the same client.
    """
    return staffing.coworkers(read_clean(spark, data_dir, "time_entries"))


@frees_scratch
def clients_sharing_staff(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each client, find the other clients with the greatest staff overlap.

    These clients compete for the same employees. Returns up to ``count`` rows per client;
    ``similarity`` is the Jaccard similarity of the two clients' employee sets.
    """
    return staffing.similar_clients(read_clean(spark, data_dir, "time_entries"), count)


@frees_scratch
def approx_similar_employees(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find employees with similar project sets who could cover for each other.

    Returns one row per pair whose project sets have a Jaccard similarity of at least ``threshold``.
    """
    return staffing.similar_employees(
        read_clean(spark, data_dir, "time_entries"), threshold
    )


@frees_scratch
def staffing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of employees and the clients they mainly serve.

    No source system records teams, so they are inferred from time entries. Returns one row per
    employee and per client; each ``community`` is labelled with a client name.
    """
    return staffing.communities(read_clean(spark, data_dir, "time_entries"))


@frees_scratch
def hops_from_top_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from the highest-billed client through the staffing network.

    Returns one row per reachable employee or client; ``via_name`` is its predecessor on the path.
    """
    return staffing.reachable_from_top_client(
        *read_clean_feeds(spark, data_dir, "time_entries", "invoices")
    )


@frees_scratch
def approx_broker_scores(
    spark: SparkSession,
    data_dir: str,
    relative_error: float = 0.1,
    leaders: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Estimate betweenness centrality to find employees who bridge separate groups of clients.

    Returns one row per employee; a higher ``broker_score`` means more shortest paths pass through
    them. Paths are sampled until each of the top ``leaders`` employees has a ``standard_error`` below
    ``relative_error`` times their score. Halving the error quadruples the cost.
    """
    return staffing.estimate_betweenness(
        read_clean(spark, data_dir, "time_entries"), relative_error, leaders, seed
    )
