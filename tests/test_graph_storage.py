"""Graph writes and summaries avoid unnecessary materialization and joins."""

from unittest.mock import patch

from billweave.graph import store
from billweave.graph.insights import customer_summary
from billweave.plans.graph_loads import graph_rebuild
from tests.support import assert_rows, run_and_get_plan, write_inputs


def test_rebuilt_graph_is_written_without_intermediate_materialization(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, projects=[("ROOF", "A")], time_entries=[("Ann", "ROOF", "A", 8.0)]
    )
    graph_rebuild(spark, data_dir, data_dir)
    graph_store = store.GraphStore(spark, f"{data_dir}/{store.STORE_FOLDER}")
    expected_graph = graph_store.current()
    with patch.object(store, "materialize", side_effect=AssertionError):
        written_graph = graph_store.write_out()
    assert (written_graph.nodes.count(), written_graph.edges.count()) == (3, 3)
    assert_rows(written_graph.nodes, expected_graph.nodes)
    assert_rows(written_graph.edges, expected_graph.edges)


def test_summary_joins_each_endpoint_once_and_ignores_dangling_edges(
    spark, tmp_path, as_if_large
):
    nodes = [
        (1, "Customer", "A"),
        (2, "Project", "ROOF"),
        (3, "Employee", "Ann"),
        (4, "Invoice", *[None] * 5, 7.0),
    ]
    valid_edges = [
        (1, 2, "OWNS"),
        (1, 4, "HAS_INVOICE"),
        (3, 1, "WORKED_FOR"),
        (3, 2, "WORKED_ON", 2.5),
    ]
    dangling_edges = [(9, *edge[1:]) for edge in valid_edges] + [
        (edge[0], 9, *edge[2:]) for edge in valid_edges
    ]
    edges = [
        (edge_id, *edge)
        for edge_id, edge in enumerate(valid_edges * 2 + dangling_edges)
    ]
    data_dir = write_inputs(tmp_path, stored_nodes=nodes, stored_edges=edges)
    summary = customer_summary(store.read_stored_graph(spark, data_dir))
    assert run_and_get_plan(summary).count("Join ") == 6
    assert_rows(summary, [(1, "A", 1, 1, 7.0, 1, 5.0)])
