"""Upsert delivered files into the graph store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from billweave.deliveries.records import (
    parse_feed_records,
    quarantined_lines,
    skipped_files,
    filter_valid_records,
)
from billweave.functions.csv_text import first_line
from billweave.graph import merge
from billweave.graph.store import GraphStore
from billweave.operators.joins import union_all
from billweave.sources.schemas import FEEDS, INVOICES, PROJECTS, TIME_ENTRIES
from billweave.sources.scratch import discard, materialize_all
from billweave.sources.tables import write_tables

# Merge projects first, since hours are only added to projects already in the store.
_MERGE_FUNCTIONS = {
    PROJECTS: merge.merge_projects,
    INVOICES: merge.merge_invoices,
    TIME_ENTRIES: merge.merge_time_entries,
}


def merge_deliveries(store: GraphStore, files: DataFrame, quarantine_dir: str) -> None:
    """Merge every file whose header matches a graph feed, regardless of its declared feed.

    Each feed's records are merged as one deduplicated batch. Overwrites ``skipped_files`` and
    ``quarantined_lines``; rows with a missing key are quarantined by their feed's merge.
    """
    feed_by_header = [
        when(first_line("csv_text") == feed.header, name)
        for name, feed in FEEDS.items()
    ]
    files = files.withColumn("feed", coalesce(*feed_by_header, "feed"))
    parsed_feeds = materialize_all(
        *[parse_feed_records(files, feed, required=[]) for feed in _MERGE_FUNCTIONS]
    )
    quarantine_tables = {
        "skipped_files": skipped_files(files),
        "quarantined_lines": union_all(map(quarantined_lines, parsed_feeds)),
    }
    write_tables(quarantine_tables, quarantine_dir)
    for merge_feed, records, feed in zip(
        _MERGE_FUNCTIONS.values(), parsed_feeds, _MERGE_FUNCTIONS
    ):
        merge_feed(store, filter_valid_records(records).select(*feed.columns))
    discard(*parsed_feeds)
