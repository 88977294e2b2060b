"""Test that shortest-path contributions have low variance across sources and sum to betweenness centrality."""

import pytest

from billweave.graph import staffing
from billweave.operators.components import symmetrize_edges
from billweave.operators.paths import path_shares, orient_edges
from billweave.sources.scratch import materialize
from tests.support import assert_rows, create_df


def test_hub_does_not_inflate_per_source_contribution_to_bridge_node(spark):
    path_edges = [(0, 1), (1, 2), (2, 3), (3, 4)]
    star_edges = [(0, leaf) for leaf in range(10, 30)]
    edges = materialize(
        symmetrize_edges(
            create_df(spark, "node bigint, neighbour bigint", path_edges + star_edges)
        )
    )
    oriented_edges = materialize(
        orient_edges(edges, create_df(spark, "source bigint", [(0,)]))
    )
    shares = (
        path_shares(oriented_edges, edges.selectExpr("node AS source").distinct())
        .filter("node = 1")
        .collect()
    )
    assert sum(row.share for row in shares) == pytest.approx(2 * 3 * 21)
    assert max(row.share for row in shares) == pytest.approx(2 * 3)


def test_batching_sampled_sources_preserves_betweenness(spark, monkeypatch):
    monkeypatch.setattr(staffing, "_VISITS_PER_SEARCH", 8)
    entries = create_df(spark, "time_entries", [("Ann", None, "A"), ("Ann", None, "B")])
    assert_rows(staffing.estimate_betweenness(entries), [("Ann", 2, 1.0, 0.0)])


def test_second_hub_does_not_inflate_per_source_contribution_to_bridge_node(
    spark, monkeypatch
):
    staff = [
        (f"{client} {n}", client)
        for client, size in [("Large", 22), ("Second", 20)]
        for n in range(size)
    ]
    staff += [("Ann", "Large"), ("Ann", "Second"), ("Bob", "Large"), ("Bob", "Small")]
    staff += [
        ("Cy", "Second"),
        ("Cy", "Small"),
        ("Di", "Small"),
        ("Di", "Remote"),
        ("Ed", "Remote"),
    ]
    bridge_node_id = spark.sql("SELECT xxhash64('Employee:Cy')").first()[0]
    contributions = []

    def path_shares_spy(edges, sources):
        shares = path_shares(edges, sources)
        contributions.extend(
            row.share for row in shares.filter(shares.node == bridge_node_id).collect()
        )
        return shares

    monkeypatch.setattr(staffing, "path_shares", path_shares_spy)
    staffing.estimate_betweenness(
        create_df(
            spark, "time_entries", [(name, None, client) for name, client in staff]
        )
    )
    # From Second, Cy is on every shortest path to Small, Di, Remote and Ed, and on one of the two to Bob.
    assert max(contributions) == pytest.approx(2 * 4.5)
