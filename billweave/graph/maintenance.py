"""Maintenance operations on the stored graph, other than feed merges. Each publishes one new version."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import strict_sum
from billweave.graph.model import (
    ALWAYS_WIPED_EDGE_TYPES,
    BELONGS_TO,
    COMPANY,
    CUSTOMER,
    EDGE_KEY,
    MANAGED_LABELS,
    OWNS,
    PROJECT,
    StoredGraph,
)
from billweave.graph.store import EDGES, NODES, GraphStore
from billweave.operators.joins import join_skewed, select_new_keys
from billweave.session import run_concurrently
from billweave.sources.scratch import discard, materialize, materialize_counted

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WipeResult:
    """The graph that a wipe leaves or would leave, and whether it was applied. Edges include ``blocks_wipe``."""

    remainder: StoredGraph
    applied: bool

    def elements(self) -> DataFrame:
        """Return the remaining nodes and edges as a single DataFrame."""
        nodes = self.remainder.nodes.select(
            lit("node"), "node_id", "node_label", lit(False)
        )
        edges = self.remainder.edges.select(
            lit("edge"), "edge_id", "edge_type", "blocks_wipe"
        )
        return nodes.union(edges).toDF(
            "element_kind", "element_id", "element_type", "blocks_wipe"
        )


def wipe(store: GraphStore) -> WipeResult:
    """Delete all feed-derived data from the graph, preserving other applications' data.

    If a retained edge would be left dangling, the old graph stays current. The remaining graph
    and ``blocking_edges`` are written either way.
    """
    commit, graph = store.begin(), store.current()
    is_managed = col("node_label").isin(*MANAGED_LABELS)
    other_edges = graph.edges.filter(~col("edge_type").isin(*ALWAYS_WIPED_EDGE_TYPES))
    # Join labels only from the nodes being deleted, so a non-null label marks an endpoint that would be lost.
    labelled_edges = StoredGraph(
        graph.nodes.filter(is_managed), other_edges
    ).edges_with_labels("left")
    has_customer_endpoint = col("src_label").eqNullSafe(CUSTOMER) | col(
        "dst_label"
    ).eqNullSafe(CUSTOMER)
    retained_edges = labelled_edges.filter(
        ~((col("edge_type") == OWNS) & has_customer_endpoint)
    ).select(
        *graph.edges.columns,
        (all_not_null("src_label") | all_not_null("dst_label")).alias("blocks_wipe"),
    )
    retained_edges, blocking_count = materialize_counted(
        retained_edges, col("blocks_wipe")
    )
    stored_tables = commit.write_all(
        {
            NODES: graph.nodes.filter(~is_managed),
            EDGES: retained_edges.drop("blocks_wipe"),
            "blocking_edges": retained_edges.filter("blocks_wipe").drop("blocks_wipe"),
        }
    )
    if blocking_count:
        logger.warning(
            "Nothing was wiped: %d edges would lose a node; see %s/blocking_edges",
            blocking_count,
            commit.folder,
        )
    else:
        commit.publish()
    return WipeResult(
        StoredGraph(stored_tables[NODES], retained_edges), applied=not blocking_count
    )


def link_companies(store: GraphStore, time_entries: DataFrame) -> DataFrame:
    """Add a BELONGS_TO edge from each customer with time entries to each company it owns directly.

    Returns all pairs linked by BELONGS_TO after the update, with ``is_new`` flagging the new edges.
    """
    commit, graph = store.begin(), store.current()
    active_customers = (
        time_entries.filter(all_not_null("employee_name"))
        .select("customer_name")
        .distinct()
    )
    owned_companies = join_skewed(
        graph.links(OWNS, to=COMPANY), active_customers, "customer_name", "left_semi"
    )
    candidate_edges = owned_companies.select(
        "customer_id", "company_id", lit(BELONGS_TO)
    ).toDF(*EDGE_KEY)
    new_edges = select_new_keys(
        candidate_edges, graph.edges.filter(col("edge_type") == BELONGS_TO), EDGE_KEY
    )
    setup_tasks = {
        "ids": partial(store.reserve_edge_ids, commit, graph),
        NODES: partial(store.add_nodes, commit, graph.nodes),
    }
    ids, nodes = run_concurrently(commit.spark, setup_tasks).values()
    edges = store.add_edges(
        commit, graph.edges, ids.assign(new_edges, "edge_id", EDGE_KEY)
    )
    commit.publish()
    return (
        StoredGraph(nodes, edges)
        .links(BELONGS_TO)
        .select(
            "customer_id",
            "customer_name",
            "company_id",
            "company_name",
            ids.holds("edge_id").alias("is_new"),
        )
        .distinct()
    )


def append_projects(store: GraphStore, raw_projects: DataFrame) -> DataFrame:
    """Append a Project node for every distinct row, even if one already exists, and return a message for each."""
    commit, graph = store.begin(), store.current()
    setup_tasks = {
        "ids": partial(store.reserve_node_ids, commit, graph),
        EDGES: partial(store.add_edges, commit, graph.edges),
    }
    ids = run_concurrently(commit.spark, setup_tasks)["ids"]
    new_nodes = ids.assign(
        raw_projects.distinct(), "node_id", raw_projects.columns
    ).select(
        "node_id",
        lit(PROJECT).alias("node_label"),
        col("project_name").alias("node_name"),
    )
    nodes = store.add_nodes(commit, graph.nodes, new_nodes)
    commit.publish()
    message = concat("node_name", lit(", from node "), col("node_id").cast("string"))
    return nodes.filter(ids.holds("node_id")).select(
        "node_id", col("node_name").alias("project_name"), message.alias("message")
    )


def merge_duplicates(store: GraphStore) -> DataFrame:
    """Deduplicate nodes by label and key, keeping the oldest, and merge the resulting parallel edges.

    Dangling edges are written to ``dropped_edges``. Returns the merged edges with their
    ``merged_count`` and summed hours, which are null if any input edge has null hours.
    """
    commit, graph = store.begin(), store.current()
    nodes = materialize(graph.survivors())
    edges = graph.edges
    for endpoint in ("src", "dst"):
        id_mapping = nodes.select("node_id", "survivor_id").toDF(
            f"{endpoint}_id", f"new_{endpoint}"
        )
        edges = join_skewed(edges, id_mapping, f"{endpoint}_id", "left")
    edges = materialize(edges)
    has_endpoints = all_not_null("new_src", "new_dst")
    merged_edges = (
        edges.filter(has_endpoints)
        .groupBy(
            col("new_src").alias("src_id"), col("new_dst").alias("dst_id"), "edge_type"
        )
        .agg(
            F.min("edge_id").alias("edge_id"),
            strict_sum("hours").alias("hours"),
            count("*").alias("merged_count"),
        )
        .select(*graph.edges.columns, "merged_count")
    )
    stored_tables = commit.write_all(
        {
            NODES: nodes.filter("node_id = survivor_id").drop("survivor_id"),
            EDGES: merged_edges,
            "dropped_edges": edges.filter(~has_endpoints).select(*graph.edges.columns),
        }
    )
    commit.publish()
    discard(nodes, edges)
    return stored_tables[EDGES]
