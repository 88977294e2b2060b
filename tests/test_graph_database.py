"""Test graph database loads via transactions and bulk import files, using a recording fake for the database."""

import csv
import io
import json
import time
from collections import defaultdict
from contextlib import contextmanager, nullcontext
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from billweave.cleaning.feeds import read_clean_feeds
from billweave.cli import PASSWORD_ENV_VAR, main
from billweave.graph import build, cypher, database
from billweave.graph.model import MANAGED_EDGE_TYPES, MANAGED_LABELS
from billweave.plans.graph_loads import (
    graph_bulk_export,
    graph_database_load,
    graph_rebuild,
)
from tests.support import SimulatedCrash, assert_rows, write_inputs

STEP_BY_STATEMENT = {
    statement: step for step, statement in cypher.LOAD_STATEMENTS.items()
}


def make_recording_connector(
    log_dir: Path, failing_statement: str | None = None, failures: int = 0
):
    """Return a connection factory that records each transaction to a file.

    The first `failures` executions of `failing_statement` raise after being recorded, simulating a lost response.
    """
    log_dir.mkdir()

    def execute(statement, parameters):
        (log_dir / f"{time.time_ns()}-{uuid4().hex}.json").write_text(
            json.dumps([statement, parameters])
        )
        if (
            statement == failing_statement
            and len(list(log_dir.glob("*.failed"))) < failures
        ):
            (log_dir / f"{uuid4().hex}.failed").touch()
            raise ConnectionError("no reply")

    @contextmanager
    def connect():
        yield execute

    return connect


def read_recorded_transactions(log_dir: Path) -> list[tuple[str, dict]]:
    return [json.loads(path.read_text()) for path in sorted(log_dir.glob("*.json"))]


def test_outbox_matches_graph_and_respects_batch_size(spark, awkward_dir):
    graph = build.build_graph(*read_clean_feeds(spark, awkward_dir, *build.GRAPH_FEEDS))
    rows_by_step = defaultdict(list)
    for transaction in database.build_outbox(graph, rows_per_transaction=25).collect():
        rows = json.loads(transaction.rows_json)
        assert len(rows) == transaction.row_count <= 25
        rows_by_step[transaction.step] += rows
    for step, df in (graph.nodes | graph.edges).items():
        converters = {
            name: float if dtype == "double" else str for name, dtype in df.dtypes
        }

        def normalize_row(row: dict, converters=converters) -> list:
            return [
                None if row.get(name) is None else convert(row[name])
                for name, convert in converters.items()
            ]

        assert_rows(
            map(normalize_row, rows_by_step[step]),
            [normalize_row(row.asDict()) for row in df.collect()],
        )


def test_load_sends_all_rows_with_nodes_before_edges(spark, small_dir, tmp_path):
    summary = graph_database_load(
        spark, small_dir, str(tmp_path), make_recording_connector(tmp_path / "sent")
    ).collect()
    transactions = read_recorded_transactions(tmp_path / "sent")
    indexes = transactions[: len(cypher.CREATE_INDEX_STATEMENTS)]
    merges = transactions[len(cypher.CREATE_INDEX_STATEMENTS) :]
    assert [statement for statement, _ in indexes] == cypher.CREATE_INDEX_STATEMENTS
    steps = [STEP_BY_STATEMENT[statement] for statement, _ in merges]
    assert steps == sorted(steps, key=list(cypher.LOAD_STATEMENTS).index)
    assert len({parameters["load_id"] for _, parameters in merges}) == 1
    for step, transaction_count, row_count, was_sent in summary:
        batch_sizes = [
            len(parameters["rows"])
            for statement, parameters in merges
            if STEP_BY_STATEMENT[statement] == step
        ]
        assert (len(batch_sizes), sum(batch_sizes), True) == (
            transaction_count,
            row_count,
            was_sent,
        )


def replay_edge_hours(log_dir: Path) -> float:
    """Replay the recorded transactions and return the total hours on a single WORKED_ON edge.

    Repeated load IDs are skipped only if the statement includes the idempotency guard.
    """
    hours, applied_load_ids = 0.0, []
    for statement, parameters in read_recorded_transactions(log_dir):
        if STEP_BY_STATEMENT.get(statement) == "WORKED_ON":
            if (
                "WHERE NOT $load_id IN edge.loads" not in statement
                or parameters["load_id"] not in applied_load_ids
            ):
                hours += parameters["rows"][0]["hours"]
            if "edge.loads = (edge.loads + $load_id)" in statement:
                applied_load_ids.append(parameters["load_id"])
    return hours


def test_interrupted_load_resumes_without_double_counting_hours(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, projects=[("ROOF", "A")], time_entries=[("Ann", "ROOF", "A", 8.0)]
    )
    connect = make_recording_connector(tmp_path / "sent")
    with patch.object(
        database, "create_marker", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        graph_database_load(spark, data_dir, data_dir, connect)
    # The first rerun resumes the interrupted load; only the second starts a new load.
    for expected_hours in (8.0, 16.0):
        graph_database_load(spark, data_dir, data_dir, connect)
        assert replay_edge_hours(tmp_path / "sent") == expected_hours


def test_dry_run_reports_all_steps_as_unsent(spark, small_dir):
    assert_rows(
        graph_database_load(spark, small_dir).select("step", "sent"),
        [(s, False) for s in cypher.LOAD_STATEMENTS],
    )


@pytest.fixture
def outbox(spark):
    rows_json = json.dumps(
        [{"employee_name": "Ann", "project_name": "ROOF", "hours": 8.0}]
    )
    return spark.createDataFrame(
        [("WORKED_ON", 0, rows_json)],
        "step string, transaction bigint, rows_json string",
    )


def test_retry_resends_transaction_with_same_load_id(outbox, tmp_path):
    statement = cypher.LOAD_STATEMENTS["WORKED_ON"]
    database.send_transactions(
        outbox,
        make_recording_connector(tmp_path / "sent", statement, 2),
        "monday",
        first_pause_seconds=0,
    )
    attempts = [
        parameters
        for sent_statement, parameters in read_recorded_transactions(tmp_path / "sent")
        if sent_statement == statement
    ]
    assert (
        attempts
        == [{"rows": json.loads(outbox.first().rows_json), "load_id": "monday"}] * 3
    )


def test_load_fails_when_retries_are_exhausted(outbox, tmp_path):
    connect = make_recording_connector(
        tmp_path / "sent", cypher.LOAD_STATEMENTS["WORKED_ON"], failures=99
    )
    with pytest.raises(Py4JJavaError, match="no reply"):
        database.send_transactions(
            outbox, connect, "monday", attempts=2, first_pause_seconds=0
        )


def test_blocked_wipe_deletes_nothing():
    statements = []

    def execute(statement, _):
        statements.append(statement)
        return [{"edge_type": "BELONGS_TO"}]

    with pytest.raises(database.WipeBlockedError, match="BELONGS_TO"):
        database.wipe(lambda: nullcontext(execute))
    assert statements == [cypher.BLOCKING_EDGE_QUERY]


def test_load_command_wipes_database_then_loads_rebuilt_graph(
    spark, small_dir, tmp_path, monkeypatch
):
    edge_count = graph_rebuild(spark, small_dir, str(tmp_path)).count()
    # The URI and credentials are dummy values; no real connection is opened.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    monkeypatch.setattr(
        database, "bolt", lambda *_: make_recording_connector(tmp_path / "sent")
    )
    main(
        [
            "load-database",
            str(tmp_path),
            "bolt://graph.invalid",
            "loader",
            "--wipe",
            "--connections",
            "2",
        ]
    )

    transactions = read_recorded_transactions(tmp_path / "sent")
    setup_statements = [
        cypher.BLOCKING_EDGE_QUERY,
        *cypher.WIPE_STATEMENTS,
        *cypher.CREATE_INDEX_STATEMENTS,
    ]
    assert [
        statement for statement, _ in transactions[: len(setup_statements)]
    ] == setup_statements
    batch_sizes = [
        len(parameters["rows"])
        for statement, parameters in transactions[len(setup_statements) :]
        if STEP_BY_STATEMENT[statement] in MANAGED_EDGE_TYPES
    ]
    assert sum(batch_sizes) == edge_count


def test_bulk_export_has_unique_node_ids_and_no_dangling_edges(
    spark, awkward_dir, tmp_path
):
    def read_csv_records(*table_names: str) -> list[dict]:
        part_files = [
            path
            for name in table_names
            for path in (tmp_path / "bulk_import" / name).glob("*.csv")
        ]
        return [
            row
            for path in part_files
            for row in csv.DictReader(
                io.StringIO(path.read_bytes().decode(), newline="")
            )
        ]

    counts = dict(graph_bulk_export(spark, awkward_dir, str(tmp_path)).collect())
    assert counts == {
        name: len(read_csv_records(name))
        for name in MANAGED_LABELS + MANAGED_EDGE_TYPES
    }
    node_ids = [node[":ID"] for node in read_csv_records(*MANAGED_LABELS)]
    assert len(node_ids) == len(set(node_ids))
    assert {
        edge[endpoint]
        for edge in read_csv_records(*MANAGED_EDGE_TYPES)
        for endpoint in (":START_ID", ":END_ID")
    } == set(node_ids)
    assert list(read_csv_records("WORKED_ON")[0]) == [
        ":START_ID",
        ":END_ID",
        ":TYPE",
        "hours:double",
    ]
    assert list(read_csv_records("Invoice")[0])[1:] == [
        ":LABEL",
        "invoice_number:long",
        "invoice_date:date",
        "invoice_amount:double",
    ]
