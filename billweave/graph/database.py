"""Load the property graph into an external Cypher-compatible database.

Spark computes the distinct nodes and edges, batches them into transactions and writes those to an
*outbox* table. Executors then send the outbox, nodes before edges. The statements are idempotent,
so hours are not double-counted when a transaction is retried, a task is rerun on another
executor, or a load is resumed.
"""

import json
import random
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from billweave.graph import cypher
from billweave.graph.build import distinct_keys
from billweave.graph.model import BELONGS_TO, CUSTOMER, WORKED_FOR, PropertyGraph
from billweave.operators.joins import union_all
from billweave.session import session_settings
from billweave.sources.commits import CommitLog
from billweave.sources.paths import create_marker, exists, join_path

# Executes and commits one parameterized statement and returns its rows. Raises on failure.
StatementRunner = Callable[[str, dict], list[dict]]
# Opens a connection. It is called on the executors, so it must be picklable.
ConnectionFactory = Callable[[], AbstractContextManager[StatementRunner]]

ROWS_PER_TRANSACTION = 2_000
DEFAULT_CONNECTIONS = 8

# The output subfolder where loads are stored.
OUTBOX_FOLDER = "outbox"
_TRANSACTIONS, _SENT = "transactions", "_SENT"

# Keys compress so well that a normal-sized partition would have many millions of rows to sort.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


class WipeBlockedError(RuntimeError):
    """Raised when another application's edge references a node that the wipe would delete."""


def wipe(connect: ConnectionFactory) -> None:
    """Delete all feed-derived data from the database, or nothing if another edge depends on it.

    Rerun an interrupted wipe to complete it.
    """
    with connect() as execute:
        if blocking_edges := execute(cypher.BLOCKING_EDGE_QUERY, {}):
            raise WipeBlockedError(
                f"Nothing was deleted: a {blocking_edges[0]['edge_type']} edge would lose a node"
            )
        for statement in cypher.WIPE_STATEMENTS:
            execute(statement, {})


def load(
    spark: SparkSession,
    graph: Callable[[], PropertyGraph],
    folder: str,
    connect: ConnectionFactory | None,
    connections: int = DEFAULT_CONNECTIONS,
    resume: bool = True,
) -> DataFrame:
    """Write the graph's outbox to ``folder``, send it, mark it as sent and return its ``summarize`` output.

    If the last load has no sent marker, ``resume`` resends its stored outbox instead, under the original
    load id, so committed transactions are not applied twice. Without ``connect`` this is a dry run:
    the outbox is written but not recorded as a load.
    """
    commit_log = CommitLog(spark, folder)
    commit = next(reversed(commit_log.published()), None)
    if not (connect and resume and commit) or exists(
        spark, join_path(commit.folder, _SENT)
    ):
        commit = commit_log.begin()
        transactions = build_outbox(graph())
        with session_settings(spark, _SMALL_PARTITION_CONF):
            commit.write(_TRANSACTIONS, transactions)
        if connect:
            commit.publish()
    outbox = spark.read.parquet(join_path(commit.folder, _TRANSACTIONS))
    if connect:
        send_transactions(outbox, connect, commit.name, connections)
        create_marker(spark, join_path(commit.folder, _SENT))
    return summarize(outbox).withColumn("sent", lit(connect is not None))


def build_outbox(
    graph: PropertyGraph, rows_per_transaction: int = ROWS_PER_TRANSACTION
) -> DataFrame:
    """Build the outbox, with ``step``, ``row_count`` and ``rows_json`` per transaction. Store it before sending."""
    steps = {
        **graph.nodes,
        **graph.edges,
        BELONGS_TO: distinct_keys(graph.edges[WORKED_FOR], CUSTOMER),
    }
    # Sorting keeps row numbering deterministic across task retries and batches a hub node's edges together.
    # Sort before serializing, because the JSON is several times larger than the raw values.
    row_json = to_json(struct("*")).alias("row")
    rows = union_all(
        table.sortWithinPartitions(*table.columns).select(
            lit(step).alias("step"), row_json
        )
        for step, table in steps.items()
    )
    numbered = rows.selectExpr(
        "step",
        f"monotonically_increasing_id() DIV {rows_per_transaction} AS number",
        "row",
    )

    # Each transaction's rows are now contiguous, so they can be batched in one pass without another shuffle.
    def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (step, transaction_id), group in groupby(records, itemgetter(0, 1)):
            json_rows = [row for _, _, row in group]
            payload = {
                "row_count": len(json_rows),
                "rows_json": f"[{','.join(json_rows)}]",
            }
            yield pa.RecordBatch.from_pylist(
                [{"step": step, "transaction": transaction_id, **payload}]
            )

    return numbered.mapInArrow(
        batch_rows,
        "step string, transaction bigint, row_count bigint, rows_json string",
    )


def send_transactions(
    outbox: DataFrame,
    connect: ConnectionFactory,
    load_id: str,
    connections: int = DEFAULT_CONNECTIONS,
    attempts: int = 5,
    first_pause_seconds: float = 1.0,
) -> None:
    """Send a stored outbox over the given number of parallel connections.

    A failed transaction, such as one that deadlocks on a hub node, is retried on a new connection
    with exponential backoff. To resume an interrupted load, resend it with the same ``load_id``;
    a new id would add its hours again.
    """

    def send_with_retry(transactions: Iterable[tuple[str, dict]]) -> None:
        queue = iter(transactions)
        pending, failures = next(queue, None), 0
        while pending:
            try:
                with connect() as execute:
                    while pending:
                        execute(*pending)
                        pending, failures = next(queue, None), 0
            except Exception:
                failures += 1
                if failures == attempts:
                    raise
                time.sleep(
                    first_pause_seconds * random.uniform(0.5, 1) * 2 ** (failures - 1)
                )

    def make_partition_sender(statement: str) -> Callable[[Iterable[Row]], None]:
        return lambda partition: send_with_retry(
            (statement, {"rows": json.loads(row.rows_json), "load_id": load_id})
            for row in partition
        )

    send_with_retry((statement, {}) for statement in cypher.CREATE_INDEX_STATEMENTS)
    for step, statement in cypher.LOAD_STATEMENTS.items():
        transactions = outbox.filter(col("step") == step).repartition(
            connections, "transaction"
        )
        transactions.foreachPartition(make_partition_sender(statement))


def summarize(outbox: DataFrame) -> DataFrame:
    """Count the transactions and rows for each step."""
    return outbox.groupBy("step").agg(
        count("*").alias("transaction_count"), F.sum("row_count").alias("row_count")
    )


def bolt(
    uri: str, user: str, password: str, database: str | None = None
) -> ConnectionFactory:
    """Return a connection factory for the Bolt protocol. Requires ``neo4j`` on the driver and all executors."""

    @contextmanager
    def connect() -> Iterator[StatementRunner]:
        try:
            from neo4j import GraphDatabase
        except ImportError as error:
            raise ImportError(
                "Install billweave[bolt] to load a graph database over Bolt"
            ) from error
        with GraphDatabase.driver(uri, auth=(user, password)) as client, client.session(
            database=database
        ) as session:
            yield lambda statement, parameters: session.run(
                statement, parameters
            ).data()

    return connect
