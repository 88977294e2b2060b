"""Test that batching a graph into transactions keeps per-task memory usage low."""

import json
import re

from billweave.graph.database import build_outbox
from billweave.graph.model import WORKED_FOR, PropertyGraph
from tests.support import get_executed_plan, create_df


def test_outbox_batches_rows_without_sorting_or_collecting_json(spark):
    edges_df = create_df(
        spark,
        "employee_name string, customer_name string",
        [(name, "North") for name in "ECADB"],
    )
    outbox = build_outbox(
        PropertyGraph(edges={WORKED_FOR: edges_df.coalesce(1)}), rows_per_transaction=2
    )
    batches = [
        json.loads(row.rows_json) for row in outbox.collect() if row.step == WORKED_FOR
    ]
    assert [[row["employee_name"] for row in batch] for batch in batches] == [
        ["A", "B"],
        ["C", "D"],
        ["E"],
    ]
    assert not re.search(r"collect_list|Sort \[.*\brow#", get_executed_plan(outbox))
