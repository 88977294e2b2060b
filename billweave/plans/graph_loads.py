"""Jobs that build the property graph from the feeds or update the stored graph.

Each rebuild or update atomically publishes a new graph version under ``graph_store``. Later updates
with the same ``out_dir`` start from that version, and the analysis jobs use that folder as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from billweave.cleaning.feeds import read_clean_by_project, read_clean_feeds
from billweave.deliveries.graph_merge import merge_deliveries
from billweave.graph import build, database, insights, maintenance, merge, views
from billweave.graph.bulk_files import write_bulk_files
from billweave.graph.model import (
    HAS_INVOICE,
    INVOICE,
    NODE_KEYS,
    OWNS,
    WORKED_FOR,
    WORKED_ON,
    PropertyGraph,
)
from billweave.graph.store import (
    STORE_FOLDER,
    GraphStore,
    has_stored_graph,
    read_stored_graph,
)
from billweave.operators.joins import SkewSplit, count_rows, union_all
from billweave.session import sparing_disk
from billweave.sources.commits import CommitLog
from billweave.sources.feeds import read_feed
from billweave.sources.scratch import frees_scratch, materialize, resolve_output_folder
from billweave.sources.tables import read_table, write_table


@frees_scratch
def graph_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the graph from the feeds, replacing the previous version, and return its edges.

    Unlike a merge, a rebuild drops data no longer in the feeds and can be rerun without double-counting
    hours. Also overwrites one table per label and edge type, and ``graph_rejects``, under ``graph``.
    """
    folder = resolve_output_folder(spark, out_dir)
    with sparing_disk(spark):
        tables = build.rebuild_graph(
            *_read_partitioned_feeds(spark, data_dir),
            _get_rejected_rows(spark, data_dir),
            folder
        )
    return views.edge_listing(PropertyGraph.of(tables))


@frees_scratch
def graph_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the graph, upsert the incremental exports, and summarise each client after each stage.

    Returns one row per client and ``stage`` (``rebuilt`` or ``merged``). The job starts with a rebuild,
    so reruns do not double-count hours. Invalid deliveries are written to ``unmerged_deliveries``.
    """
    folder = resolve_output_folder(spark, out_dir)
    with sparing_disk(spark):
        build.rebuild_graph(
            *_read_partitioned_feeds(spark, data_dir),
            _get_rejected_rows(spark, data_dir),
            folder
        )
        store = GraphStore(spark, resolve_output_folder(spark, folder, STORE_FOLDER))
        rebuilt = store.write_out()
        files = read_table(spark, data_dir, "export_files")
        merge_deliveries(
            store, files, resolve_output_folder(spark, folder, "unmerged_deliveries")
        )
    return union_all(
        insights.customer_summary(graph)
        .select(lit(stage).alias("stage"), "*")
        .drop("customer_id", "total_billed")
        for stage, graph in [("rebuilt", rebuilt), ("merged", store.current())]
    )


@frees_scratch
def graph_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return all nodes built from the feeds, with human-readable ids.

    Ids such as ``Customer:Acme`` are stable across runs, so they can be bookmarked. Overwrites the
    ``nodes`` table, which also stores each node's properties as a map.
    """
    nodes = views.node_view(views.viewable_graph(*_read_graph_feeds(spark, data_dir)))
    return write_table(nodes, resolve_output_folder(spark, out_dir), "nodes").drop(
        "properties"
    )


@frees_scratch
def graph_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return all edges built from the feeds, with human-readable endpoint ids.

    The ids match those from ``graph_nodes``. Overwrites the ``edges`` table, which also stores each
    edge's properties as a map.
    """
    edges = views.edge_view(views.viewable_graph(*_read_graph_feeds(spark, data_dir)))
    return write_table(edges, resolve_output_folder(spark, out_dir), "edges").drop(
        "properties"
    )


@frees_scratch
def graph_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine feed rows that are missing a required graph key.

    Returns the rows with their raw values so they can be corrected at the source. Overwrites the
    ``graph_rejects`` table, which stores each row as JSON.
    """
    rejects = materialize(_get_rejected_rows(spark, data_dir))
    write_table(
        build.to_quarantine_rows(rejects),
        resolve_output_folder(spark, out_dir),
        build.REJECTS,
    )
    name_cols = ["customer_name", "project_name", "employee_name"]
    value_cols = ["invoice_number", "invoice_date", "amount", "hours", "lat", "lon"]
    return rejects.select("feed", "missing_key", *name_cols, *value_cols)


@frees_scratch
def graph_merge_projects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the project list into the stored graph: customers, projects and OWNS edges.

    Existing customers keep their location. Returns all OWNS edges to projects after the merge, with
    null ids for new nodes and edges.
    """
    merged = merge.merge_projects(
        _open_graph_store(spark, data_dir, out_dir),
        read_feed(spark, data_dir, "projects"),
    )
    return merged.links(OWNS).select(
        "edge_id",
        "customer_id",
        "customer_name",
        "lat",
        "lon",
        "project_id",
        "project_name",
    )


@frees_scratch
def graph_merge_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the invoices into the stored graph: customers, invoices and HAS_INVOICE edges.

    Invoices have a composite key of number, date and amount, so an amended invoice becomes a new node.
    Returns all HAS_INVOICE edges after the merge, with null ids for new nodes and edges.
    """
    merged = merge.merge_invoices(
        _open_graph_store(spark, data_dir, out_dir),
        read_feed(spark, data_dir, "invoices"),
    )
    return merged.links(HAS_INVOICE).select(
        "edge_id", "customer_id", "customer_name", "invoice_id", *NODE_KEYS[INVOICE]
    )


@frees_scratch
def graph_merge_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of time entries into the stored graph, adding its hours to WORKED_ON edges.

    Not idempotent: merging the same batch twice double-counts its hours. Returns all WORKED_FOR and
    WORKED_ON edges after the merge, with null ids for new nodes and edges.
    """
    merged = merge.merge_time_entries(
        _open_graph_store(spark, data_dir, out_dir),
        read_feed(spark, data_dir, "time_entries"),
    )
    common_cols = ["edge_type", "edge_id", "employee_id", "employee_name"]
    worked_for = merged.links(WORKED_FOR).select(
        *common_cols, "customer_id", "customer_name", lit(None)
    )
    worked_on = merged.links(WORKED_ON).select(
        *common_cols, "project_id", "project_name", "hours"
    )
    return worked_for.union(worked_on).toDF(
        *common_cols, "target_id", "target_name", "hours"
    )


@frees_scratch
def graph_link_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add BELONGS_TO edges from customers with booked time to the companies they own.

    Company nodes come from other applications; this is a no-op if there are none. Returns all linked
    pairs after the update, with an ``is_new`` flag.
    """
    entries = read_feed(spark, data_dir, "time_entries")
    return maintenance.link_companies(
        _open_graph_store(spark, data_dir, out_dir), entries
    )


@frees_scratch
def graph_append_projects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a Project node per distinct project row, without merging, and return the node ids.

    Existing nodes are not checked, so this can create duplicates; ``graph_merge_duplicates`` merges them.
    """
    projects = read_feed(spark, data_dir, "projects")
    return maintenance.append_projects(
        _open_graph_store(spark, data_dir, out_dir), projects
    )


@frees_scratch
def graph_merge_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored graph's nodes by natural key and merge their edges.

    Keeps the smallest id, sums hours, and quarantines dangling edges. Returns the resulting edges,
    each with the number of original edges merged into it.
    """
    return maintenance.merge_duplicates(_open_graph_store(spark, data_dir, out_dir))


@frees_scratch
def graph_wipe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete feed-derived nodes and edges from the stored graph, preserving other applications' data.

    Returns the preserved elements. If a preserved edge would be left dangling, it is flagged with
    ``blocks_wipe`` and the graph is left unchanged.
    """
    return maintenance.wipe(_open_graph_store(spark, data_dir, out_dir)).elements()


@frees_scratch
def graph_database_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    connect: database.ConnectionFactory | None = None,
) -> DataFrame:
    """Batch the graph built from the feeds into database transactions and, given a connection, send them.

    The transactions and load id are persisted under ``outbox``, so sending requires an ``out_dir``.
    A rerun resumes an interrupted load without double-counting hours. Without ``connect`` this is a
    dry run. Returns one row per load step.
    """
    if connect and not out_dir:
        raise ValueError("A load needs an out_dir, from which it can be resumed")
    folder = resolve_output_folder(spark, out_dir, database.OUTBOX_FOLDER)
    return database.load(
        spark,
        lambda: build.compute_graph(*_read_partitioned_feeds(spark, data_dir)),
        folder,
        connect,
    )


@frees_scratch
def graph_bulk_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the graph built from the feeds as CSV files for a graph database's offline importer.

    Use this for the initial load of an empty database when the graph is too large for transactions.
    Overwrites one folder per label and edge type under ``bulk_import`` and returns their row counts.
    """
    graph = build.compute_graph(*_read_partitioned_feeds(spark, data_dir))
    return count_rows(
        write_bulk_files(graph, resolve_output_folder(spark, out_dir, "bulk_import"))
    )


def _read_graph_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_clean_feeds(spark, data_dir, *build.GRAPH_FEEDS)


def _read_partitioned_feeds(
    spark: SparkSession, data_dir: str
) -> list[DataFrame | SkewSplit]:
    return [
        *read_clean_feeds(spark, data_dir, "projects", "invoices"),
        read_clean_by_project(spark, data_dir),
    ]


def _get_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.rejected_rows(
        {name: read_feed(spark, data_dir, name) for name in build.GRAPH_FEEDS}
    )


def _open_graph_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> GraphStore:
    """Open the versioned store in the output folder. An empty store starts from the input graph, if any."""
    root = resolve_output_folder(spark, out_dir, STORE_FOLDER)
    bootstrap_from_input = not CommitLog(spark, root).published() and has_stored_graph(
        spark, data_dir
    )
    return GraphStore(
        spark,
        root,
        read_stored_graph(spark, data_dir) if bootstrap_from_input else None,
    )
