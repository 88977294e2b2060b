"""Streaming job that maintains per-client expense totals from delivered expense files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from billweave.deliveries import records
from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import finite_or_null, parse_amount
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.commits import Commit, TableSpec
from billweave.sources.schemas import EXPENSES
from billweave.sources.scratch import discard, materialize
from billweave.streaming.buckets import (
    cluster_by_bucket,
    filter_to_batch_buckets,
    with_bucket,
)
from billweave.streaming.job import UpsertJob


class ExpenseTotalsJob(UpsertJob):
    """Maintains per-client expense totals over the latest version of every expense file.

    Each file's contributions are stored. When a newer version arrives, even an invalid one, totals
    for the affected clients are recomputed from the current files. Nothing is ever subtracted, so
    retracting a very large amount leaves no floating-point error. The contributions table is
    periodically compacted, dropping rows from superseded files.
    """

    VERSIONS = TableSpec(
        "file_versions",
        "file_name string, version struct<received_at: timestamp_ntz, file_id: bigint>",
        key=("file_name",),
    )
    CONTRIBUTIONS = TableSpec(
        "file_totals",
        "file_id bigint, customer_name string, expense_count bigint, total_amount double, bucket int",
    )
    # A client with no remaining expenses is deleted by upserting a tombstone (null count).
    TOTALS = TableSpec(
        "client_totals",
        "customer_name string, expense_count bigint, total_amount double",
        key=("customer_name",),
    )
    QUARANTINED_LINES = TableSpec("quarantined_lines", records.QUARANTINED_LINES_SCHEMA)
    SKIPPED_FILES = TableSpec("skipped_files", records.SKIPPED_FILES_SCHEMA)

    def start(self, files: DataFrame) -> StreamingQuery:
        """Start the query on a stream of ``export_files`` rows."""
        return self._launch_upserts(
            files.filter(col("feed") == EXPENSES.name), "append"
        )

    def result(self) -> DataFrame:
        return self.log.read(self.TOTALS).filter(all_not_null("expense_count"))

    def _write(self, commit: Commit, batch: DataFrame) -> None:
        existing_versions = self.log.read(self.VERSIONS)
        new_versions = materialize(
            batch.groupBy("file_name")
            .agg(F.max(records.arrival_order()).alias("version"))
            .join(
                existing_versions.withColumnRenamed("version", "replaced"),
                "file_name",
                "left",
            )
            .filter(col("replaced").isNull() | (col("version") > col("replaced")))
        )
        new_files = batch.join(
            new_versions.select("version.file_id"), "file_id", "left_semi"
        )
        lines = materialize(
            records.parse_feed_records(
                new_files, EXPENSES, required=["customer_name", "expense_date"]
            )
        )
        new_contributions = materialize(
            with_bucket(
                _aggregate_file_contributions(records.filter_valid_records(lines))
            ),
            self.spark,
        )
        commit.write_all(
            {
                self.VERSIONS.name: self.log.upsert(
                    commit, self.VERSIONS, new_versions.drop("replaced")
                ),
                self.QUARANTINED_LINES.name: records.quarantined_lines(lines),
                self.SKIPPED_FILES.name: records.skipped_files(batch),
            }
        )
        existing_contributions = self.log.last_version(
            self.CONTRIBUTIONS.name, self.CONTRIBUTIONS.schema
        ) or new_contributions.limit(0)
        retained_files = existing_versions.join(
            new_versions, "file_name", "left_anti"
        ).select("version.file_id")
        retained_contributions = existing_contributions.join(
            retained_files, "file_id", "left_semi"
        )
        self.log.extend(
            commit,
            self.CONTRIBUTIONS.name,
            cluster_by_bucket(retained_contributions),
            cluster_by_bucket(new_contributions),
        )
        affected_clients = materialize(
            _find_affected_clients(
                existing_contributions,
                new_contributions,
                new_versions.select("replaced.file_id"),
            )
        )
        totals = _recompute_client_totals(
            affected_clients, retained_contributions, new_contributions
        )
        commit.write(self.TOTALS.name, self.log.upsert(commit, self.TOTALS, totals))
        discard(new_versions, lines, new_contributions, affected_clients)


def _aggregate_file_contributions(expenses: DataFrame) -> DataFrame:
    """Aggregate expenses by file and client, deduplicating within each file but not across files."""
    return (
        expenses.select("file_id", *EXPENSES.columns)
        .distinct()
        .withColumn("amount", parse_amount("amount"))
        .groupBy("file_id", "customer_name")
        .agg(
            count("*").alias("expense_count"),
            F.sum(finite_or_null("amount")).alias("total_amount"),
        )
    )


def _find_affected_clients(
    existing_contributions: DataFrame,
    new_contributions: DataFrame,
    superseded_files: DataFrame,
) -> DataFrame:
    """Return the clients with new or retracted contributions.

    The file ID range filter lets the reader skip other batches, or all of them if no file was superseded.
    """
    min_file_id, max_file_id = superseded_files.agg(
        F.min("file_id"), F.max("file_id")
    ).first()
    retracted_contributions = existing_contributions.filter(
        col("file_id").between(min_file_id, max_file_id)
    ).join(superseded_files, "file_id", "left_semi")
    return (
        new_contributions.unionByName(retracted_contributions)
        .select("bucket", "customer_name")
        .distinct()
    )


def _recompute_client_totals(
    clients: DataFrame, retained_contributions: DataFrame, new_contributions: DataFrame
) -> DataFrame:
    client_contributions = join_skewed(
        filter_to_batch_buckets(retained_contributions, clients),
        clients,
        "customer_name",
        "left_semi",
    )
    return (
        union_all([new_contributions, client_contributions, clients])
        .groupBy("customer_name")
        .agg(
            F.sum("expense_count").alias("expense_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
