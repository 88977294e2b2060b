"""Versioned graph storage with atomic commits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from billweave.graph.model import (
    CUSTOMER,
    EDGE_KEY,
    MANAGED_EDGE_TYPES,
    MANAGED_LABELS,
    PropertyGraph,
    StoredGraph,
    to_stored_nodes,
)
from billweave.operators.ids import MAX_ID, IdRange, unused_ids
from billweave.operators.joins import union_all
from billweave.sources.commits import Commit, CommitLog
from billweave.sources.paths import exists, join_path
from billweave.sources.schemas import EDGES_SCHEMA, NODES_SCHEMA
from billweave.sources.scratch import materialize
from billweave.sources.tables import empty_table, read_table, table_path

NODES, EDGES = "nodes", "edges"

# Including the type in the key lets a read of one edge type skip updates to the other types.
_EDGE_IDENTITY = ("edge_type", "edge_id")

# The output subfolder in which jobs that modify the graph store its versions.
STORE_FOLDER = "graph_store"

# Large enough for trillions of new rows, and small enough for about 250,000 commits between scans for unused ids.
IDS_PER_CHANGE = 2**44

# Writes a DataFrame and returns the stored result.
_TableWriter = Callable[[DataFrame], DataFrame]


class GraphStore:
    """A versioned graph stored in one folder, starting from ``initial`` or an empty graph.

    Changes are written to a commit and then published atomically, so an interrupted job leaves either
    the old graph or the new one. The first change to an initial or rebuilt graph writes a full snapshot
    of its nodes and edges with their ids. Later changes write only inserted and updated rows.
    Each label and edge type is written to separate files, so a job reads only the ones it needs.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: StoredGraph | None = None
    ):
        self._log = CommitLog(spark, root)
        self._initial = initial or _empty_graph(spark)

    @property
    def is_written_out(self) -> bool:
        """Whether the current nodes and edges are already stored, so changes can be written incrementally."""
        return self._log.holds(NODES) and self._log.holds(EDGES)

    def current(self) -> StoredGraph:
        """Return the latest published graph. A rebuilt graph is assigned deterministic ids on read."""
        if rebuilt := self._just_rebuilt():
            return _assign_graph_ids(rebuilt, materialize, materialize)
        return StoredGraph(
            self._log.last_version(NODES, NODES_SCHEMA) or self._initial.nodes,
            self._log.last_version(EDGES, EDGES_SCHEMA, _EDGE_IDENTITY)
            or self._initial.edges,
        )

    def write_out(self) -> StoredGraph:
        """Publish a full snapshot of the current graph with its ids, so later readers need not assign them."""
        commit = self.begin()
        write_nodes = partial(commit.write, NODES, apart_by="node_label")
        write_edges = partial(commit.write, EDGES, apart_by="edge_type")
        if rebuilt := self._just_rebuilt():
            snapshot = _assign_graph_ids(rebuilt, write_nodes, write_edges)
        else:
            graph = self.current()
            snapshot = StoredGraph(write_nodes(graph.nodes), write_edges(graph.edges))
        commit.publish()
        return snapshot

    def last_rebuilt(self) -> PropertyGraph:
        """Return the graph from the latest published rebuild, identified by natural keys."""
        for commit in reversed(self._log.published()):
            if rebuilt := _read_rebuilt_graph(commit):
                return rebuilt
        raise FileNotFoundError(f"No graph has been rebuilt in {self._log.root}")

    def begin(self) -> Commit:
        """Start a commit for the next version. Writing ``nodes`` and ``edges`` to it overwrites those tables."""
        return self._log.begin()

    def reserve_node_ids(self, commit: Commit, graph: StoredGraph) -> IdRange:
        """Reserve ids for a commit's new nodes, skipping dangling edges' endpoints so no node inherits an edge."""
        endpoint_ids = graph.edges.select(explode(array("src_id", "dst_id")))
        return self._reserve(
            commit, "UNUSED_NODE_IDS", graph.nodes.select("node_id").union(endpoint_ids)
        )

    def reserve_edge_ids(self, commit: Commit, graph: StoredGraph) -> IdRange:
        """Reserve ids for a commit's new edges."""
        return self._reserve(commit, "UNUSED_EDGE_IDS", graph.edges.select("edge_id"))

    def add_nodes(
        self, commit: Commit, current: DataFrame, added: DataFrame | None = None
    ) -> DataFrame:
        """Record the current nodes and any inserts in the commit, and return the full stored node table."""
        return self._log.extend(commit, NODES, current, added, apart_by="node_label")

    def add_edges(
        self,
        commit: Commit,
        current: DataFrame,
        added: DataFrame | None = None,
        changed: DataFrame | None = None,
    ) -> DataFrame:
        """Record the current edges and any inserts or updates in the commit, and return the full stored edge table."""
        return self._log.extend(
            commit, EDGES, current, added, changed, _EDGE_IDENTITY, apart_by="edge_type"
        )

    def _just_rebuilt(self) -> PropertyGraph | None:
        commits = self._log.published()
        return _read_rebuilt_graph(commits[-1]) if commits else None

    def _reserve(
        self, commit: Commit, metadata_key: str, used_ids: DataFrame
    ) -> IdRange:
        """Reserve an id range and record the remaining free range in the commit metadata.

        ``used_ids`` is scanned only for the first reservation and when the free range runs out.
        """
        free_bounds = self._log.last_note(metadata_key)
        available = (
            IdRange(*free_bounds)
            if free_bounds and free_bounds[1] - free_bounds[0] >= IDS_PER_CHANGE
            else unused_ids(used_ids)
        )
        reserved = IdRange(
            available.first, min(available.first + IDS_PER_CHANGE - 1, available.last)
        )
        commit.note(metadata_key, reserved.last + 1, available.last)
        return reserved


def has_stored_graph(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the folder contains a published graph version, ``stored_nodes`` or ``stored_edges``."""
    has_dump = any(
        exists(spark, table_path(data_dir, name))
        for name in ("stored_nodes", "stored_edges")
    )
    return has_dump or bool(
        CommitLog(spark, join_path(data_dir, STORE_FOLDER)).published()
    )


def read_stored_graph(spark: SparkSession, data_dir: str) -> StoredGraph:
    """Read the latest published graph in a folder, falling back to ``stored_nodes`` and ``stored_edges``."""
    root = join_path(data_dir, STORE_FOLDER)
    if CommitLog(spark, root).published():
        return GraphStore(spark, root).current()
    return StoredGraph(
        read_table(spark, data_dir, "stored_nodes"),
        read_table(spark, data_dir, "stored_edges"),
    )


def _empty_graph(spark: SparkSession) -> StoredGraph:
    return StoredGraph(
        empty_table(spark, NODES_SCHEMA), empty_table(spark, EDGES_SCHEMA)
    )


def _read_rebuilt_graph(commit: Commit) -> PropertyGraph | None:
    if not exists(commit.spark, join_path(commit.folder, CUSTOMER)):
        return None
    tables = {
        name: commit.spark.read.parquet(join_path(commit.folder, name))
        for name in MANAGED_LABELS + MANAGED_EDGE_TYPES
    }
    return PropertyGraph.of(tables)


def _assign_graph_ids(
    graph: PropertyGraph, write_nodes: _TableWriter, write_edges: _TableWriter
) -> StoredGraph:
    empty = _empty_graph(graph.nodes[CUSTOMER].sparkSession)
    id_range = IdRange(1, MAX_ID)
    nodes = union_all(to_stored_nodes(label, df) for label, df in graph.nodes.items())
    nodes = write_nodes(
        union_all([empty.nodes, id_range.assign(nodes, "node_id", nodes.columns)])
    )
    edges = union_all(
        StoredGraph(nodes, empty.edges).between_ids(name, df)
        for name, df in graph.edges.items()
    )
    return StoredGraph(
        nodes,
        write_edges(
            union_all([empty.edges, id_range.assign(edges, "edge_id", EDGE_KEY)])
        ),
    )
