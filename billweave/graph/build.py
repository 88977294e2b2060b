"""Build the property graph from cleaned feeds using set-based rather than row-by-row operations.

Each feed is first reduced to its distinct facts, from which nodes and edges are derived.
Expenses do not contribute to the graph.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct, to_json, when

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import parse_amount, strict_sum
from billweave.graph.model import (
    CUSTOMER,
    EMPLOYEE,
    HAS_INVOICE,
    INVOICE,
    NODE_KEYS,
    OWNS,
    PROJECT,
    WORKED_FOR,
    WORKED_ON,
    PropertyGraph,
)
from billweave.graph.store import STORE_FOLDER, GraphStore
from billweave.operators.joins import SkewSplit, join_skewed, union_all
from billweave.session import run_concurrently
from billweave.sources.paths import join_path
from billweave.sources.scratch import discard, materialize, materialize_all
from billweave.sources.tables import write_tables

# Columns that must be non-null for a feed's row to be merged into the graph.
REQUIRED_KEYS = {
    "projects": ("customer_name", "project_name"),
    "invoices": ("customer_name", "invoice_number", "invoice_date", "amount"),
    "time_entries": ("employee_name", "customer_name"),
}

GRAPH_FEEDS = tuple(REQUIRED_KEYS)

# The output subfolder that a rebuilt graph's tables are copied to, and the name of its quarantine table.
GRAPH_FOLDER = "graph"
REJECTS = "graph_rejects"


def ownership_facts(projects: DataFrame) -> DataFrame:
    """Return one row per customer and project, with the minimum ``location`` for that pair."""
    return (
        projects.filter(all_not_null(*REQUIRED_KEYS["projects"]))
        .groupBy("customer_name", "project_name")
        .agg(F.min(struct("lat", "lon")).alias("location"))
    )


def billing_facts(invoices: DataFrame) -> DataFrame:
    """Return the distinct combinations of customer and invoice key."""
    valid_df = invoices.filter(
        all_not_null(*REQUIRED_KEYS["invoices"])
    ).withColumnRenamed("amount", "invoice_amount")
    return valid_df.select("customer_name", *NODE_KEYS[INVOICE]).distinct()


def assignment_facts(time_entries: DataFrame | SkewSplit) -> DataFrame:
    """Sum ``hours`` per employee, project and customer.

    Entries already partitioned by project are not shuffled again.
    """
    if isinstance(time_entries, SkewSplit):
        return union_all(map(assignment_facts, time_entries))
    return (
        time_entries.filter(all_not_null(*REQUIRED_KEYS["time_entries"]))
        .groupBy("employee_name", "project_name", "customer_name")
        .agg(strict_sum("hours").alias("hours"))
    )


def known_projects(projects: DataFrame) -> DataFrame:
    """Return the distinct names of projects that have a customer. Only these become nodes."""
    return (
        projects.filter(all_not_null(*REQUIRED_KEYS["projects"]))
        .select("project_name")
        .distinct()
    )


def distinct_keys(facts: DataFrame, *labels: str) -> DataFrame:
    """Select the distinct node keys for one label, or the distinct key pairs for two labels."""
    return facts.select(
        *[name for label in labels for name in NODE_KEYS[label]]
    ).distinct()


def customer_nodes(ownership: DataFrame, *other_facts: DataFrame) -> DataFrame:
    """Return every customer in the facts with the location of its first project by name, or null if it has none."""
    projects = ownership.select(
        "customer_name", struct("project_name", "location").alias("project")
    )
    return (
        union_all(
            [projects, *[distinct_keys(facts, CUSTOMER) for facts in other_facts]]
        )
        .groupBy("customer_name")
        .agg(F.min("project").alias("project"))
        .select("customer_name", "project.location.*")
    )


def aggregate_project_hours(assignments: DataFrame) -> DataFrame:
    """Sum hours per employee and project name across customers; null if any entry has null hours."""
    project_assignments = assignments.filter(all_not_null("project_name"))
    return project_assignments.groupBy("employee_name", "project_name").agg(
        strict_sum("hours").alias("hours")
    )


def build_graph(
    projects: DataFrame, invoices: DataFrame, time_entries: DataFrame
) -> PropertyGraph:
    """Build the graph lazily from the three cleaned feeds. Each table reads only the data it needs."""
    valid_entries = time_entries.filter(all_not_null(*REQUIRED_KEYS["time_entries"]))
    return _build_graph_from_facts(
        ownership_facts(projects), billing_facts(invoices), valid_entries
    )


def compute_graph(
    projects: DataFrame, invoices: DataFrame, time_entries: DataFrame | SkewSplit
) -> PropertyGraph:
    """Like ``build_graph``, but eagerly read each feed once. Intended for callers that use every table."""
    facts = materialize_all(
        ownership_facts(projects),
        billing_facts(invoices),
        assignment_facts(time_entries),
    )
    return _build_graph_from_facts(*facts)


def _build_graph_from_facts(
    ownership: DataFrame, billing: DataFrame, assignments: DataFrame
) -> PropertyGraph:
    projects = known_projects(ownership)
    # Time booked on an unknown project still creates a WORKED_FOR edge, but no project node or WORKED_ON edge.
    worked_on = join_skewed(
        aggregate_project_hours(assignments), projects, "project_name", "left_semi"
    )
    return PropertyGraph(
        nodes={
            CUSTOMER: customer_nodes(ownership, billing, assignments),
            PROJECT: projects,
            INVOICE: distinct_keys(billing, INVOICE),
            EMPLOYEE: distinct_keys(assignments, EMPLOYEE),
        },
        edges={
            OWNS: ownership.drop("location"),
            HAS_INVOICE: billing,
            WORKED_FOR: distinct_keys(assignments, EMPLOYEE, CUSTOMER),
            WORKED_ON: worked_on.select("employee_name", "project_name", "hours"),
        },
    )


def rebuild_graph(
    projects: DataFrame,
    invoices: DataFrame,
    time_entries: DataFrame | SkewSplit,
    rejects: DataFrame,
    out_dir: str,
) -> dict[str, DataFrame]:
    """Rebuild the graph in ``out_dir`` from the three cleaned feeds and return the stored tables.

    Writes one table per label and edge type, plus a quarantine table for ``rejects``. They are published
    atomically as a new, independent version in ``graph_store``, so an interrupted run leaves either the
    old graph or the new one. The copies in ``graph`` are then overwritten for readers that need a fixed path.
    """
    commit = GraphStore(projects.sparkSession, join_path(out_dir, STORE_FOLDER)).begin()
    commit.start_over()
    *facts, quarantine = run_concurrently(
        commit.spark,
        {
            "ownership": partial(materialize, ownership_facts(projects)),
            "billing": partial(commit.write, HAS_INVOICE, billing_facts(invoices)),
            "assignments": partial(materialize, assignment_facts(time_entries)),
            "rejects": partial(commit.write, REJECTS, to_quarantine_rows(rejects)),
        },
    ).values()
    graph = _build_graph_from_facts(*facts)
    pending = {**graph.nodes, **graph.edges}
    stored_tables = {
        REJECTS: quarantine,
        HAS_INVOICE: pending.pop(HAS_INVOICE),
    } | commit.write_all(pending)
    commit.publish()
    discard(*facts)
    write_tables(stored_tables, join_path(out_dir, GRAPH_FOLDER))
    return stored_tables


def rejected_rows(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct raw rows missing a required key, with their ``feed`` and first ``missing_key``.

    An unparseable amount counts as missing. Feeds that do not contribute to the graph are skipped.
    """
    return union_all(
        _get_feed_rejects(feed, raw_df)
        for feed, raw_df in raw_feeds.items()
        if feed in REQUIRED_KEYS
    )


def _get_feed_rejects(feed: str, raw_df: DataFrame) -> DataFrame:
    null_checks = {
        name: isnull(parse_amount(name) if name == "amount" else name)
        for name in REQUIRED_KEYS[feed]
    }
    missing_key = coalesce(
        *[when(is_missing, name) for name, is_missing in null_checks.items()]
    )
    rejected_df = raw_df.filter(reduce(or_, null_checks.values())).distinct()
    return rejected_df.select(
        lit(feed).alias("feed"), missing_key.alias("missing_key"), "*"
    )


def to_quarantine_rows(rejects: DataFrame) -> DataFrame:
    """Convert ``rejected_rows`` output to one schema for all feeds: ``feed``, ``missing_key`` and ``row_json``."""
    row = struct(*rejects.drop("feed", "missing_key").columns)
    return rejects.select("feed", "missing_key", to_json(row).alias("row_json"))
