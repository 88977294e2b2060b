"""Analytics on the staffing network, the bipartite graph of employees and the clients they book time for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    substring_index,
    try_divide,
    xxhash64,
)

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import is_finite, is_positive
from billweave.graph.model import CUSTOMER, EMPLOYEE
from billweave.graph.views import readable_id
from billweave.operators.components import symmetrize_edges
from billweave.operators.joins import join_skewed, union_all
from billweave.operators.pairs import pairs_in_groups
from billweave.operators.paths import path_shares, shortest_paths, orient_edges
from billweave.operators.propagation import propagate_labels
from billweave.operators.similarity import find_most_similar, find_similar_pairs
from billweave.session import sparing_disk
from billweave.sources.schemas import PROJECT_KEY
from billweave.sources.scratch import (
    discard,
    frees_scratch,
    materialize,
    materialize_counted,
)

_STAFFING_KEY = ("employee_name", "customer_name")

# Approximate number of source nodes needed for an initial estimate of the error.
_INITIAL_SAMPLE_SIZE = 64

# Budget for sources times edges per search. Larger samples are split into batches to bound disk usage.
_VISITS_PER_SEARCH = 250_000_000


def coworkers(time_entries: DataFrame) -> DataFrame:
    """Return the pairs of employees who worked on the same project for the same client.

    ``shared_hours`` sums the smaller of the two employees' hours on each shared project.
    The output size is quadratic in the number of employees per project.
    """
    project_hours = materialize(
        time_entries.filter(
            all_not_null("employee_name", *PROJECT_KEY) & is_positive("hours")
        )
        .groupBy(*PROJECT_KEY, "employee_name")
        .agg(F.sum("hours").alias("hours"))
    )
    return (
        pairs_in_groups(project_hours, PROJECT_KEY, "employee_name")
        .groupBy(
            col("a.employee_name").alias("employee_a"),
            col("b.employee_name").alias("employee_b"),
        )
        .agg(
            F.count("*").alias("shared_projects"),
            F.sum(least("a.hours", "b.hours")).alias("shared_hours"),
        )
    )


def similar_clients(time_entries: DataFrame, count: int = 5) -> DataFrame:
    """For each client, return the top ``count`` other clients ranked by staff overlap."""
    staff = _staffing_pairs(time_entries).selectExpr(
        "customer_name AS owner", "employee_name AS item"
    )
    return find_most_similar(materialize(staff), count).selectExpr(
        "owner_a AS customer_name",
        "rank AS similarity_rank",
        "owner_b AS other_customer",
        "shared AS shared_employees",
        "similarity",
    )


def similar_employees(time_entries: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the pairs of employees whose project sets have a Jaccard similarity of at least ``threshold``."""
    employee_projects = (
        time_entries.filter(all_not_null("employee_name", *PROJECT_KEY))
        .select("employee_name", *PROJECT_KEY)
        .distinct()
        .select(col("employee_name").alias("owner"), struct(*PROJECT_KEY).alias("item"))
    )
    return find_similar_pairs(materialize(employee_projects), threshold).toDF(
        "employee_a", "employee_b", "similarity"
    )


def communities(time_entries: DataFrame, steps: int = 10) -> DataFrame:
    """Return the community and community size of each employee and client, using label propagation.

    Each community is named after one of its clients. Edges are weighted by the employee's number of
    cleaned time entries for the client.
    """
    edges = (
        time_entries.filter(all_not_null(*_STAFFING_KEY))
        .groupBy(*_STAFFING_KEY)
        .agg(F.count("*").alias("weight"))
    )
    customers, employees = propagate_labels(
        materialize(edges), "customer_name", "employee_name", steps
    )
    columns = ["node_label", "node_name", "community"]
    members = (
        customers.select(lit(CUSTOMER), "*")
        .union(employees.select(lit(EMPLOYEE), "*"))
        .toDF(*columns)
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return join_skewed(members, sizes, "community").select(*columns, "community_size")


def reachable_from_top_client(
    time_entries: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the nodes reachable from the highest-billed client that has staff, with ``hops`` and predecessor."""
    edges = materialize(_build_staffing_edges(time_entries))
    top_client = (
        invoices.filter(all_not_null("customer_name") & is_finite("amount"))
        .groupBy(readable_id(CUSTOMER).alias("source"))
        .agg(F.round(F.sum("amount"), 2).alias("billed"))
        .join(edges.selectExpr("node AS source").distinct(), "source")
        .orderBy(desc("billed"), "source")
        .limit(1)
    )
    return shortest_paths(edges, top_client, symmetric=True).select(
        substring_index("node", ":", 1).alias("node_label"),
        _name_from_node_id("node").alias("node_name"),
        "hops",
        _name_from_node_id("via").alias("via_name"),
    )


def estimate_betweenness(
    time_entries: DataFrame, relative_error: float = 0.1, top_n: int = 20, seed: int = 1
) -> DataFrame:
    """Return each employee's client count, estimated betweenness centrality and its ``standard_error``.

    ``broker_score`` estimates the probability that a shortest path between two other randomly chosen
    nodes passes through the employee. Shortest paths are computed over the whole network from a
    uniform sample of source nodes. The sample grows until each of the ``top_n`` highest-scoring
    employees has a standard error of at most ``relative_error`` times their score. In the worst
    case, or if ``relative_error`` is 0, every node is sampled and the scores are exact.
    """
    # Every edge is traversed once per source node, so the search uses hashes instead of names.
    hash_cols = [
        xxhash64(endpoint).alias(endpoint) for endpoint in ("node", "neighbour")
    ]
    named_edges, edge_count = materialize_counted(
        _build_staffing_edges(time_entries).select(
            col("node").alias("name"), *hash_cols
        )
    )
    nodes, node_count = materialize_counted(
        named_edges.groupBy("name", "node").agg(F.count("*").alias("customer_count"))
    )
    employees = nodes.filter(col("name").startswith(f"{EMPLOYEE}:"))
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "name"), 12) / 2**52
    edges = materialize(
        orient_edges(named_edges.drop("name"), _find_hubs(nodes, edge_count))
    )

    sums = nodes.selectExpr("node", "0D AS total", "0D AS squares")
    sample_size = 0
    prev_fraction = 0.0
    fraction = _INITIAL_SAMPLE_SIZE / max(node_count, 1)
    while True:
        sources, source_count = materialize_counted(
            nodes.filter(
                (sample_key >= prev_fraction) & (sample_key < fraction)
            ).selectExpr("node AS source")
        )
        batch_count = min(
            source_count * edge_count // _VISITS_PER_SEARCH + 1, source_count
        )
        for batch in range(batch_count):
            prev_sums = sums
            sums = _accumulate_path_shares(
                sums, edges, sources.filter(pmod("source", lit(batch_count)) == batch)
            )
            discard(prev_sums)
        discard(sources)
        sample_size += source_count
        scores = _estimate_scores(employees.join(sums, "node"), sample_size, node_count)
        top_scores = scores.orderBy(desc("broker_score"), "employee_name").limit(top_n)
        max_error = top_scores.agg(
            F.max(try_divide("standard_error", "broker_score"))
        ).first()[0]
        if (
            sample_size == node_count
            or max_error is not None
            and max_error < relative_error
        ):
            return scores
        # Oversample slightly for the observed error, but cap the growth because early error estimates are noisy.
        variance_ratio = (relative_error / max_error) ** 2 if max_error else 0.0
        prev_fraction = fraction
        fraction = fraction * min(
            1.25 / (fraction + (1 - fraction) * variance_ratio), 16
        )


def _find_hubs(nodes: DataFrame, edge_count: int) -> DataFrame:
    """Return the highest-degree node and all nodes whose degree exceeds the square root of the edge count.

    The choice of hubs does not affect the expected scores. But if a hub is omitted, a rarely sampled source
    credits its path to that hub with all of the hub's neighbours, and the added variance requires a larger sample.
    """
    highest_degree = nodes.orderBy(desc("customer_count"), "name").limit(1)
    return (
        highest_degree.union(nodes.filter(col("customer_count") > edge_count**0.5))
        .selectExpr("node AS source")
        .distinct()
    )


@frees_scratch
def _accumulate_path_shares(
    sums: DataFrame, links: DataFrame, sources: DataFrame
) -> DataFrame:
    with sparing_disk(links.sparkSession):
        shares = path_shares(links, sources).selectExpr(
            "node", "share AS total", "share * share AS squares"
        )
    sum_exprs = [F.sum(name).alias(name) for name in ("total", "squares")]
    return materialize(union_all([sums, shares]).groupBy("node").agg(*sum_exprs))


def _estimate_scores(sums: DataFrame, sample_size: int, node_count: int) -> DataFrame:
    """Compute the mean path share per source and its standard error, scaled to all node pairs.

    Sources are sampled without replacement, so the error includes a finite population correction.
    """
    scale = node_count / max((node_count - 1) * (node_count - 2), 1)
    mean = col("total") / max(sample_size, 1)
    variance = greatest(col("squares") / max(sample_size, 1) - mean * mean, lit(0.0))
    unsampled_fraction = (node_count - sample_size) / max(node_count, 1)
    return sums.select(
        _name_from_node_id("name").alias("employee_name"),
        "customer_count",
        (scale * mean).alias("broker_score"),
        (scale * sqrt(variance * unsampled_fraction / max(sample_size - 1, 1))).alias(
            "standard_error"
        ),
    )


def _staffing_pairs(time_entries: DataFrame) -> DataFrame:
    return (
        time_entries.filter(all_not_null(*_STAFFING_KEY))
        .select(*_STAFFING_KEY)
        .distinct()
    )


def _build_staffing_edges(time_entries: DataFrame) -> DataFrame:
    """Build edges in both directions, using readable ids because an employee and a client may share a name."""
    endpoints = [
        readable_id(EMPLOYEE).alias("node"),
        readable_id(CUSTOMER).alias("neighbour"),
    ]
    return symmetrize_edges(_staffing_pairs(time_entries).select(*endpoints))


def _name_from_node_id(node_id: str) -> Column:
    return split(node_id, ":", 2)[1]
