"""Tests that typo matching does not broadcast the large set of patterns generated from names."""

from billweave.operators.typos import build_single_edit_edges
from billweave.sources.scratch import materialize
from tests.support import assert_rows, run_and_get_plan, create_df


def test_does_not_broadcast_patterns_for_small_input(spark):
    texts_df = materialize(
        create_df(
            spark, "node bigint, text string", [(1, "north"), (2, "nort"), (3, "south")]
        )
    )
    edges_df = build_single_edit_edges(texts_df)
    assert "Broadcast" not in run_and_get_plan(edges_df)
    assert_rows(edges_df.distinct(), [(2, 1)])
