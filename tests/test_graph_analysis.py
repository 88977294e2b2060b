"""Compare the iterative graph jobs with brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from billweave.graph.staffing import estimate_betweenness
from billweave.plans import graph_analysis
from billweave.sources.feeds import read_feed
from tests import brute_force
from tests.support import assert_rows, create_df, fetch_sql_rows, write_inputs

WEIGHTED_STAFFING_SQL = """
    SELECT customer_name, employee_name, count(*) FROM (SELECT DISTINCT * FROM time_entries)
    WHERE customer_name IS NOT NULL AND employee_name IS NOT NULL GROUP BY ALL
"""


def test_pagerank(spark, data_dir):
    nodes = fetch_sql_rows(
        data_dir, "SELECT node_id, node_label, node_name FROM stored_nodes"
    )
    node_ids = {node[0] for node in nodes}
    edges = [
        edge
        for edge in fetch_sql_rows(data_dir, "SELECT src_id, dst_id FROM stored_edges")
        if node_ids.issuperset(edge)
    ]
    scores = brute_force.pagerank(list(node_ids), brute_force.build_adjacency(edges))
    assert sum(scores.values()) == pytest.approx(1)
    assert_rows(
        graph_analysis.graph_pagerank(spark, data_dir),
        [(*node, scores[node[0]]) for node in nodes],
    )


def test_communities(spark, data_dir):
    edges = fetch_sql_rows(data_dir, WEIGHTED_STAFFING_SQL)
    customer_labels = {customer: customer for customer, _, _ in edges}
    for _ in range(10):
        employee_labels = brute_force.update_labels(edges, customer_labels)
        customer_labels = brute_force.update_labels(
            [(e, c, weight) for c, e, weight in edges], employee_labels
        )
    community_sizes = Counter([*customer_labels.values(), *employee_labels.values()])
    expected = [
        (node_label, name, community, community_sizes[community])
        for node_label, assignments in [
            ("Customer", customer_labels),
            ("Employee", employee_labels),
        ]
        for name, community in assignments.items()
    ]
    assert_rows(graph_analysis.staffing_communities(spark, data_dir), expected)


def exact_broker_scores(data_dir) -> list[tuple]:
    edges = [
        (("customer", c), ("employee", e))
        for c, e, _ in fetch_sql_rows(data_dir, WEIGHTED_STAFFING_SQL)
    ]
    adjacency = brute_force.build_adjacency(edges)
    scores = brute_force.betweenness(adjacency)
    return [
        (node[1], len(adjacency[node]), score)
        for node, score in scores.items()
        if node[0] == "employee"
    ]


def test_betweenness_is_one_for_sole_employee_connecting_two_clients(spark):
    entries = create_df(spark, "time_entries", [("Ann", None, "A"), ("Ann", None, "B")])
    assert_rows(estimate_betweenness(entries), [("Ann", 2, 1.0, 0.0)])


def test_broker_scores_are_exact_when_every_node_is_sampled(spark, awkward_dir):
    scores = estimate_betweenness(
        read_feed(spark, awkward_dir, "time_entries"), relative_error=0
    )
    assert_rows(scores, [(*row, 0.0) for row in exact_broker_scores(awkward_dir)])


@pytest.mark.parametrize("seed", [1, 2])
def test_sampled_broker_scores_meet_error_and_top_k_recall_targets(
    spark, medium_dir, seed
):
    actual = {
        row[0]: row[2:]
        for row in graph_analysis.approx_broker_scores(
            spark, medium_dir, seed=seed
        ).collect()
    }
    exact, estimated, errors = np.array(
        [(score, *actual[name]) for name, _, score in exact_broker_scores(medium_dir)]
    ).T
    assert np.corrcoef(exact, estimated)[0, 1] > 0.9
    assert estimated.sum() == pytest.approx(exact.sum(), rel=0.25)
    top_indices = np.argsort(-estimated)[:20]
    assert len(set(top_indices) & set(np.argsort(-exact)[:20])) >= 17
    assert (errors[top_indices] < 0.1 * estimated[top_indices]).all()
    assert (
        np.abs(estimated - exact)[top_indices] <= 4 * errors[top_indices] + 1e-12
    ).all()


def test_neighbourhood_includes_edges_between_customer_neighbours(spark, tmp_path):
    nodes = [
        (1, "Customer", "A"),
        (2, "Customer", "A"),
        (3, "Project", "ROOF"),
        (4, "Employee", "Ann"),
        (5, "Project"),
    ]
    edges = [
        (1, 1, 3, "OWNS"),
        (2, 4, 1, "WORKED_FOR"),
        (3, 4, 3, "WORKED_ON", 2.5),
        (4, 4, 5, "WORKED_ON"),
    ]
    edges += [(5, 3, 3, "OWNS"), (6, 2, 99, "OWNS")]
    data_dir = write_inputs(tmp_path, stored_nodes=nodes, stored_edges=edges)
    result = graph_analysis.graph_client_neighbourhoods(spark, data_dir, data_dir)
    expected = [
        (1, 3, 1, None),
        (1, 3, 2, None),
        (1, 3, 3, 2.5),
        (1, 3, 5, None),
        (2, 1, None, None),
    ]
    assert_rows(
        result.select("customer_id", "node_count", "edge_id", "hours"), expected
    )
    written_nodes = spark.read.parquet(f"{data_dir}/neighbourhood_nodes").select(
        "customer_id", "node_name"
    )
    assert_rows(written_nodes, [(1, "A"), (1, "ROOF"), (1, "Ann"), (2, "A")])
