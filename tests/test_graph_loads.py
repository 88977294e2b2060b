"""Test graph job outputs, including the stored state after a crash or rerun."""

import json
from datetime import date
from unittest.mock import patch

import pytest

from billweave.graph import maintenance, merge
from billweave.graph.model import EDGE_ENDPOINTS, NODE_KEYS, MANAGED_LABELS, StoredGraph
from billweave.graph.store import STORE_FOLDER, GraphStore, read_stored_graph
from billweave.operators.ids import unused_ids
from billweave.plans import deliveries, graph_analysis, graph_loads
from billweave.sources.feeds import read_feed
from tests.support import (
    SimulatedCrash,
    assert_rows,
    create_df,
    fetch_sql_rows,
    crash_before_publishing,
    write_inputs,
)

MERGE_FUNCTIONS = {
    "projects": merge.merge_projects,
    "invoices": merge.merge_invoices,
    "time_entries": merge.merge_time_entries,
}


def create_graph_store(spark, root, nodes, edges) -> GraphStore:
    initial_graph = StoredGraph(
        create_df(spark, "stored_nodes", nodes), create_df(spark, "stored_edges", edges)
    )
    return GraphStore(spark, str(root), initial_graph)


def read_commit_table(spark, root, table_name):
    """Read a table from the only commit under `root` that contains it, whether or not it was published."""
    (path,) = root.glob(f"data/*/{table_name}")
    return spark.read.parquet(str(path))


@pytest.fixture
def tiny_dir(tmp_path):
    return write_inputs(
        tmp_path / "in",
        projects=[("ROOF", "A", 1.5, None)],
        invoices=[("B", 7, "$1,200.495", date(2023, 4, 5)), ("B", None, "$5", None)],
        time_entries=[("Ann", "ROOF", "B", 2.5)],
    )


def test_rebuild_overwrites_previous_graph(spark, awkward_dir, tiny_dir, tmp_path):
    out_dir = tmp_path / "graph"
    graph_loads.graph_rebuild(spark, awkward_dir, str(tmp_path))
    tables = {path.name: spark.read.parquet(str(path)) for path in out_dir.iterdir()}
    for label in MANAGED_LABELS:
        assert (
            tables[label].count()
            == tables[label].select(*NODE_KEYS[label]).distinct().count()
        )
    for edge_type in tables.keys() & EDGE_ENDPOINTS.keys():
        for label in EDGE_ENDPOINTS[edge_type]:
            assert (
                tables[edge_type]
                .join(tables[label], NODE_KEYS[label], "left_anti")
                .isEmpty()
            )

    graph_loads.graph_rebuild(spark, tiny_dir, str(tmp_path))
    counts = {
        path.name: spark.read.parquet(str(path)).count() for path in out_dir.iterdir()
    }
    assert counts == dict.fromkeys(tables, 1) | {"Customer": 2}
    assert len(counts) == 9


def test_views_store_properties_as_strings(spark, tiny_dir, tmp_path):
    graph_loads.graph_nodes(spark, tiny_dir, str(tmp_path))
    graph_loads.graph_edges(spark, tiny_dir, str(tmp_path))
    nodes, edges = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("nodes", "edges")
    )
    invoice = {
        "invoice_number": "7",
        "invoice_date": "2023-04-05",
        "invoice_amount": "1200.50",
    }
    assert {row.node_id: row.properties for row in nodes} == {
        "Customer:A": {"customer_name": "A", "lat": "1.5", "lon": "0.0"},
        "Customer:B": {"customer_name": "B"},
        "Project:ROOF": {"project_name": "ROOF"},
        "Employee:Ann": {"employee_name": "Ann"},
        "Invoice:7|2023-04-05|1200.50": invoice,
    }
    properties = {row.edge_type: row.properties for row in edges}
    assert properties == {
        "OWNS": {},
        "HAS_INVOICE": {},
        "WORKED_FOR": {},
        "WORKED_ON": {"hours": "2.5"},
    }


def test_rejects_are_quarantined_as_json(spark, tiny_dir, tmp_path):
    graph_loads.graph_rejects(spark, tiny_dir, str(tmp_path))
    (row,) = spark.read.parquet(str(tmp_path / "graph_rejects")).collect()
    assert (row.feed, row.missing_key) == ("invoices", "invoice_number")
    assert json.loads(row.row_json) == {"customer_name": "B", "amount": "$5"}


@pytest.mark.parametrize("feed", MERGE_FUNCTIONS)
def test_merge_preserves_existing_rows_and_inserts_nothing_on_rerun(
    spark, awkward_dir, tmp_path, feed
):
    before = read_stored_graph(spark, awkward_dir)
    feed_df = read_feed(spark, awkward_dir, feed)
    store = GraphStore(spark, str(tmp_path), before)
    MERGE_FUNCTIONS[feed](store, feed_df)
    after = store.current()

    stable_cols = [
        "edge_id",
        "src_id",
        "dst_id",
        "edge_type",
        "if(edge_type = 'WORKED_ON', NULL, hours)",
    ]
    assert before.nodes.exceptAll(after.nodes).isEmpty()
    assert (
        before.edges.selectExpr(*stable_cols)
        .exceptAll(after.edges.selectExpr(*stable_cols))
        .isEmpty()
    )
    assert (
        before.nodes.count()
        < after.nodes.count()
        == after.nodes.select("node_id").dropna().distinct().count()
    )
    assert (
        before.edges.count()
        < after.edges.count()
        == after.edges.select("edge_id").dropna().distinct().count()
    )
    rejects = graph_loads.graph_rejects(spark, awkward_dir)
    assert (
        read_commit_table(spark, tmp_path, "graph_rejects").count()
        == rejects.filter(rejects.feed == feed).count()
    )

    MERGE_FUNCTIONS[feed](store, feed_df)
    assert_rows(store.current().nodes, after.nodes)
    assert_rows(
        store.current().edges.selectExpr(*stable_cols),
        after.edges.selectExpr(*stable_cols),
    )


def test_merge_accumulates_hours_only_on_successful_runs(spark, tmp_path):
    store = create_graph_store(
        spark,
        tmp_path,
        [(1, "Employee", "Ann"), (2, "Project", "ROOF")],
        [(1, 1, 2, "WORKED_ON", 10.0)],
    )
    entries = create_df(spark, "time_entries", [("Ann", "ROOF", "A", 4.0)])
    with crash_before_publishing(), pytest.raises(SimulatedCrash):
        merge.merge_time_entries(store, entries)
    assert store.current().nodes.count() == 2
    for expected_hours in (14.0, 18.0):
        merge.merge_time_entries(store, entries)
        assert_rows(
            store.current().links("WORKED_ON").select("edge_id", "hours"),
            [(1, expected_hours)],
        )


def test_incremental_merge_writes_only_new_rows(spark, tmp_path):
    store = create_graph_store(spark, tmp_path, [(1, "Office", "Docks")], [])
    merge.merge_projects(store, create_df(spark, "projects", [("ROOF", "A")]))
    merge.merge_projects(
        store, create_df(spark, "projects", [("ROOF", "A"), ("WALL", "A")])
    )
    assert read_commit_table(spark, tmp_path, "nodes").count() == 3
    assert_rows(
        read_commit_table(spark, tmp_path, "nodes_added").select("node_name"),
        [("WALL",)],
    )
    assert read_commit_table(spark, tmp_path, "edges_added").count() == 1
    assert_rows(
        store.current().links("OWNS").select("customer_name", "project_name"),
        [("A", "ROOF"), ("A", "WALL")],
    )


@pytest.mark.parametrize(("ids_per_change", "searches"), [(2**44, 2), (2**62, 6)])
def test_merge_scans_for_unused_ids_only_when_range_is_exhausted(
    spark, tmp_path, ids_per_change, searches
):
    store = create_graph_store(
        spark, tmp_path, [(1, "Office", "Docks")], [(1, 1, 1, "NEAR")]
    )
    with (
        patch("billweave.graph.store.IDS_PER_CHANGE", ids_per_change),
        patch("billweave.graph.store.unused_ids", wraps=unused_ids) as unused_ids_spy,
    ):
        for project in ("ROOF", "WALL", "DOOR"):
            merge.merge_projects(store, create_df(spark, "projects", [(project, "A")]))
    assert len(unused_ids_spy.call_args_list) == searches
    assert store.current().nodes.select("node_id").distinct().count() == 5
    assert store.current().edges.select("edge_id").distinct().count() == 4


def test_incremental_time_entry_merge_writes_only_changed_edges(spark, tmp_path):
    store = create_graph_store(spark, tmp_path, [(1, "Project", "ROOF")], [])
    for batch in [[("Ann", 1.0), ("Bo", 2.0)], [("Ann", 4.0)], [("Ann", 8.0)]]:
        entries = create_df(
            spark, "time_entries", [(name, "ROOF", "A", hours) for name, hours in batch]
        )
        merge.merge_time_entries(store, entries)
    assert read_commit_table(spark, tmp_path, "edges").count() == 4
    file_edge_types = (
        read_commit_table(spark, tmp_path, "edges")
        .select("_metadata.file_path", "edge_type")
        .distinct()
        .collect()
    )
    assert len(file_edge_types) == len(dict(file_edge_types))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/data/*/edges_changed").select("hours"),
        [(5.0,), (13.0,)],
    )
    assert_rows(
        store.current().links("WORKED_ON").select("employee_name", "hours"),
        [("Ann", 13.0), ("Bo", 2.0)],
    )


@pytest.mark.parametrize(
    "job", [graph_loads.graph_append_projects, graph_loads.graph_link_companies]
)
def test_first_commit_writes_full_graph_when_only_nodes_or_edges_change(
    spark, small_dir, tmp_path, job
):
    job(spark, small_dir, str(tmp_path))
    summaries = [
        graph_analysis.graph_customer_summary(spark, graph_dir)
        for graph_dir in (str(tmp_path), small_dir)
    ]
    assert_rows(*summaries)


def test_analysis_reads_graph_from_shared_output_dir(spark, tiny_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    graph_loads.graph_merge_projects(spark, tiny_dir, out_dir)
    assert deliveries.merge_invoice_exports(spark, tiny_dir, out_dir).count() == 2
    graph_loads.graph_merge_time_entries(spark, tiny_dir, out_dir)
    summary = graph_analysis.graph_customer_summary(spark, out_dir)
    assert_rows(
        summary.select("customer_name", "employee_count", "project_hours"),
        [("A", 0, 2.5), ("B", 1, 0.0)],
    )


def test_graph_can_be_created_and_updated_in_input_dir(spark, tmp_path):
    for project, expected in [("ROOF", [("ROOF",)]), ("WALL", [("ROOF",), ("WALL",)])]:
        (tmp_path / "projects.csv").write_text(
            f"Project_Name,Customer_Name,lat,lon\n{project},A,1,2\n"
        )
        ownership_df = graph_loads.graph_merge_projects(
            spark, str(tmp_path), str(tmp_path)
        )
        assert_rows(ownership_df.select("project_name"), expected)


def test_new_nodes_do_not_reuse_ids_referenced_by_dangling_edges(spark, tmp_path):
    dangling_edges = spark.range(2, 200_000).selectExpr(
        "id", "1L", "id", "'OWNS'", "double(NULL)"
    )
    edges = create_df(spark, "stored_edges", []).union(dangling_edges)
    store = GraphStore(
        spark,
        str(tmp_path),
        StoredGraph(create_df(spark, "stored_nodes", [(1, "Customer", "A")]), edges),
    )
    merged = merge.merge_projects(store, create_df(spark, "projects", [("ROOF", "B")]))
    assert_rows(
        merged.links("OWNS").select("customer_name", "project_name"), [("B", "ROOF")]
    )


def test_wipe_is_atomic(spark, tmp_path):
    nodes = [(1, "Customer", "A"), (2, "Company", "Holding"), (3, "Office", "Docks")]
    edges = [(1, 1, 2, "OWNS"), (2, 2, 3, "LOCATED_AT"), (3, 99, 2, "BELONGS_TO")]

    unblocked_store = create_graph_store(spark, tmp_path / "free", nodes, edges)
    assert maintenance.wipe(unblocked_store).applied
    assert_rows(unblocked_store.current().nodes.select("node_id"), [(2,), (3,)])
    assert_rows(unblocked_store.current().edges.select("edge_id"), [(2,), (3,)])

    blocked_store = create_graph_store(
        spark, tmp_path / "blocked", nodes, [*edges, (4, 1, 2, "BELONGS_TO")]
    )
    assert not maintenance.wipe(blocked_store).applied
    assert (
        blocked_store.current().nodes.count(),
        blocked_store.current().edges.count(),
    ) == (3, 4)
    assert_rows(
        read_commit_table(spark, tmp_path / "blocked", "blocking_edges"),
        [(4, 1, 2, "BELONGS_TO", None)],
    )


def test_link_companies_is_idempotent(spark, tmp_path):
    nodes = [(1, "Customer", "A"), (2, "Company", "H")]
    store = create_graph_store(
        spark, tmp_path, nodes, [(1, 1, 2, "OWNS"), (2, 1, 2, "OWNS")]
    )
    entries = create_df(spark, "time_entries", [("Ann", None, "A")])
    for is_new in (True, False):
        assert_rows(
            maintenance.link_companies(store, entries), [(1, "A", 2, "H", is_new)]
        )
        assert store.current().edges.select("edge_id").distinct().count() == 3


def test_appended_projects_are_stored_with_returned_ids(spark, data_dir, tmp_path):
    created_rows = graph_loads.graph_append_projects(
        spark, data_dir, str(tmp_path)
    ).collect()
    expected_names = fetch_sql_rows(
        data_dir, "SELECT project_name FROM (SELECT DISTINCT * FROM projects)"
    )
    assert_rows([(row.project_name,) for row in created_rows], expected_names)
    for node_id, name, message in created_rows:
        assert message == (None if name is None else f"{name}, from node {node_id}")
    expected = fetch_sql_rows(data_dir, "FROM stored_nodes") + [
        (i, "Project", name, *[None] * 5) for i, name, _ in created_rows
    ]
    assert len({node[0] for node in expected}) == len(expected)
    assert_rows(
        GraphStore(spark, str(tmp_path / STORE_FOLDER)).current().nodes, expected
    )


def test_merge_duplicates_is_idempotent(spark, awkward_dir, tmp_path):
    before = read_stored_graph(spark, awkward_dir)
    store = GraphStore(spark, str(tmp_path), before)
    merged_count = (
        maintenance.merge_duplicates(store).groupBy().sum("merged_count").first()[0]
    )
    assert (
        0
        < read_commit_table(spark, tmp_path, "dropped_edges").count()
        == before.edges.count() - merged_count
    )
    deduplicated = store.current()
    assert deduplicated.nodes.exceptAll(before.nodes).isEmpty()
    maintenance.merge_duplicates(store)
    assert_rows(store.current().nodes, deduplicated.nodes)
    assert_rows(store.current().edges, deduplicated.edges)
