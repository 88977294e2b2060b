"""Upsert feeds into the stored graph.

Nodes are matched by label and natural key and inserted if missing; existing nodes are never updated.
If several stored nodes share a key, the edge is created for each of them. Merging the same rows again
creates no nodes or edges, but is not idempotent: their hours are added again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from billweave.cleaning.feeds import clean
from billweave.graph import build
from billweave.graph.model import (
    CUSTOMER,
    EDGE_ENDPOINTS,
    EDGE_KEY,
    EMPLOYEE,
    HAS_INVOICE,
    INVOICE,
    NODE_KEYS,
    OWNS,
    PROJECT,
    WORKED_FOR,
    WORKED_ON,
    PropertyGraph,
    StoredGraph,
    to_stored_nodes,
    id_column,
)
from billweave.graph.store import GraphStore
from billweave.operators.ids import IdRange
from billweave.operators.joins import join_skewed, union_all, select_new_keys
from billweave.session import run_concurrently
from billweave.sources.scratch import discard, materialize


@dataclass(frozen=True)
class MergeResult:
    """The merged graph and the id ranges reserved for its new nodes and edges."""

    graph: StoredGraph
    node_ids: IdRange
    edge_ids: IdRange

    def links(self, edge_type: str) -> DataFrame:
        """Return the graph's ``links`` of one type, with null ids for nodes and edges created by the merge."""
        id_ranges = {"edge_id": self.edge_ids} | {
            id_column(label): self.node_ids for label in EDGE_ENDPOINTS[edge_type]
        }
        existing_ids = {
            name: when(~id_range.holds(name), col(name))
            for name, id_range in id_ranges.items()
        }
        return self.graph.links(edge_type).withColumns(existing_ids)


def merge_projects(store: GraphStore, raw_projects: DataFrame) -> MergeResult:
    """Upsert customers, projects and OWNS edges. A customer's location is set only on insert."""

    def build_delta(ownership: DataFrame) -> PropertyGraph:
        return PropertyGraph(
            nodes={
                CUSTOMER: build.customer_nodes(ownership),
                PROJECT: ownership.select(*NODE_KEYS[PROJECT]),
            },
            edges={OWNS: ownership.drop("location")},
        )

    rejects = build.rejected_rows({"projects": raw_projects})
    return _merge_facts(
        store, build.ownership_facts(clean(raw_projects)), build_delta, rejects
    )


def merge_invoices(store: GraphStore, raw_invoices: DataFrame) -> MergeResult:
    """Upsert customers, invoices and HAS_INVOICE edges."""

    def build_delta(billing: DataFrame) -> PropertyGraph:
        return PropertyGraph(
            nodes={
                label: billing.select(*NODE_KEYS[label])
                for label in (CUSTOMER, INVOICE)
            },
            edges={HAS_INVOICE: billing},
        )

    rejects = build.rejected_rows({"invoices": raw_invoices})
    return _merge_facts(
        store, build.billing_facts(clean(raw_invoices)), build_delta, rejects
    )


def merge_time_entries(store: GraphStore, raw_entries: DataFrame) -> MergeResult:
    """Upsert employees, customers and WORKED_FOR edges, and add hours worked on existing projects."""

    def build_delta(assignments: DataFrame) -> PropertyGraph:
        return PropertyGraph(
            nodes={
                label: assignments.select(*NODE_KEYS[label])
                for label in (EMPLOYEE, CUSTOMER)
            },
            edges={
                WORKED_FOR: build.distinct_keys(assignments, EMPLOYEE, CUSTOMER),
                WORKED_ON: build.aggregate_project_hours(assignments),
            },
        )

    rejects = build.rejected_rows({"time_entries": raw_entries})
    return _merge_facts(
        store, build.assignment_facts(clean(raw_entries)), build_delta, rejects
    )


def _merge_facts(
    store: GraphStore,
    facts: DataFrame,
    build_delta: Callable[[DataFrame], PropertyGraph],
    rejects: DataFrame,
) -> MergeResult:
    """Merge a feed's facts into the stored graph and publish a new version that includes the rejected rows.

    The delta may contain duplicate nodes. Its edges are dropped if an endpoint is in neither the store nor the delta.
    """
    commit, graph = store.begin(), store.current()
    setup_tasks = {
        "facts": partial(materialize, facts),
        "node_ids": partial(store.reserve_node_ids, commit, graph),
        "edge_ids": partial(store.reserve_edge_ids, commit, graph),
        "rejects": partial(
            commit.write, build.REJECTS, build.to_quarantine_rows(rejects)
        ),
    }
    facts, node_ids, edge_ids, _ = run_concurrently(commit.spark, setup_tasks).values()
    delta = build_delta(facts)

    new_nodes = union_all(
        to_stored_nodes(
            label, select_new_keys(nodes, graph.labelled(label), NODE_KEYS[label])
        )
        for label, nodes in delta.nodes.items()
    )
    nodes = store.add_nodes(
        commit, graph.nodes, node_ids.assign(new_nodes, "node_id", new_nodes.columns)
    )

    graph_with_new_nodes = StoredGraph(nodes, graph.edges)
    incoming = {
        name: graph_with_new_nodes.between_ids(name, edges)
        for name, edges in delta.edges.items()
    }
    existing = graph.edges.filter(col("edge_type").isin(*incoming))
    new_edges = edge_ids.assign(
        select_new_keys(union_all(incoming.values()), existing, EDGE_KEY),
        "edge_id",
        EDGE_KEY,
    )
    if WORKED_ON not in incoming:
        edges = store.add_edges(commit, graph.edges, new_edges)
    elif store.is_written_out:
        edges = store.add_edges(
            commit,
            graph.edges,
            new_edges,
            _add_hours(graph.edges, incoming[WORKED_ON], "inner"),
        )
    else:
        # All edges have to be written anyway, so update the hours in the same write.
        other_edges = graph.edges.filter(col("edge_type") != WORKED_ON)
        edges = store.add_edges(
            commit,
            other_edges.union(_add_hours(graph.edges, incoming[WORKED_ON], "left")),
            new_edges,
        )

    commit.publish()
    discard(facts)
    return MergeResult(StoredGraph(nodes, edges), node_ids, edge_ids)


def _add_hours(edges: DataFrame, worked_on: DataFrame, how: str) -> DataFrame:
    """Add incoming hours to the stored WORKED_ON edges. The sum is null if either value is null."""
    new_hours = worked_on.select(*EDGE_KEY, struct("hours").alias("booked"))
    total_hours = when(col("booked").isNull(), col("hours")).otherwise(
        col("hours") + col("booked.hours")
    )
    joined = join_skewed(
        edges.filter(col("edge_type") == WORKED_ON), new_hours, EDGE_KEY, how
    )
    return joined.withColumn("hours", total_hours).select(*edges.columns)
