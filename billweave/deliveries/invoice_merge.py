"""Upsert new and amended invoices from deliveries into the cleaned invoice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, some, struct, when

from billweave.cleaning.feeds import with_numeric_amount
from billweave.deliveries.records import (
    parse_feed_records,
    quarantined_lines,
    skipped_files,
    filter_valid_records,
)
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.commits import CommitLog
from billweave.sources.schemas import INVOICES
from billweave.sources.scratch import discard, materialize
from billweave.sources.tables import empty_table

_MERGE_KEY = ["customer_name", "invoice_number"]
_SCHEMA = (
    "customer_name string, invoice_number bigint, amount double, invoice_date date, "
    "origin string, received_at timestamp_ntz, file_id bigint, line_no bigint"
)


class InvoiceTable:
    """The cleaned invoice table, including all deliveries merged so far.

    A row's ``origin`` is ``kept`` if no delivery modified it, ``updated`` if it replaced rows of the
    base table, and ``inserted`` otherwise. Delivered rows are versioned by arrival time, file and line,
    and are only replaced by a later version, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._log = CommitLog(spark, root)

    def rows(self) -> DataFrame:
        """Return the latest published snapshot of the table."""
        snapshot = self._log.last_version("invoices", _SCHEMA, _MERGE_KEY)
        return empty_table(self._log.spark, _SCHEMA) if snapshot is None else snapshot

    def create_if_missing(self, invoices: DataFrame) -> None:
        """Initialize the table from cleaned invoices if it does not exist yet."""
        if not self._log.published():
            commit = self._log.begin()
            commit.write(
                "invoices",
                union_all([self.rows(), invoices.withColumn("origin", lit("kept"))]),
            )
            commit.publish()

    def merge(self, files: DataFrame) -> None:
        """Upsert the invoice deliveries in ``files`` and quarantine invalid input in one atomic commit.

        Only changed rows are written.
        """
        files = files.filter(col("feed") == INVOICES.name)
        records = materialize(
            parse_feed_records(files, INVOICES, required=[*_MERGE_KEY, "invoice_date"])
        )
        commit, target = self._log.begin(), self.rows()
        commit.write_all(
            {
                "quarantined_lines": quarantined_lines(records),
                "skipped_files": skipped_files(files),
            }
        )
        upserts = _get_rows_to_upsert(
            target, with_numeric_amount(filter_valid_records(records))
        )
        self._log.extend(commit, "invoices", target, changed=upserts, key=_MERGE_KEY)
        commit.publish()
        discard(records)


def _get_rows_to_upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per key if newer than the target row. Base rows have no arrival time, so rank oldest."""
    matched = join_skewed(
        target, changes.select(*_MERGE_KEY).distinct(), _MERGE_KEY, "left_semi"
    )
    version = struct(
        "received_at", "file_id", "line_no", "amount", "invoice_date", "origin"
    )
    origin = when(some(col("origin") != "inserted"), "updated").otherwise("inserted")
    latest = (
        union_all([matched, changes])
        .groupBy(*_MERGE_KEY)
        .agg(F.max(version).alias("version"), origin.alias("new"))
    )
    upserts = latest.filter(isnull("version.origin")).select(
        *_MERGE_KEY, "version.*", "new"
    )
    return upserts.drop("origin").withColumnRenamed("new", "origin")
