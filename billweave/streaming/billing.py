"""Streaming jobs that maintain the invoice table and billing metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    every,
    lit,
    some,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from billweave.cleaning.feeds import with_numeric_amount
from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import finite_or_null
from billweave.operators.joins import union_all
from billweave.reports.clients import with_roi
from billweave.sources.commits import Commit, TableSpec
from billweave.sources.paths import join_path
from billweave.sources.scratch import discard, materialize
from billweave.streaming.buckets import (
    cluster_by_bucket,
    filter_to_batch_buckets,
    with_bucket,
)
from billweave.streaming.job import StreamJob, UpsertJob, deduplicate_stream

MAX_SESSION_GAP_DAYS = 90


def _clean_invoice_stream(raw_invoices: DataFrame) -> DataFrame:
    return with_numeric_amount(deduplicate_stream(raw_invoices))


def _clean_dated_invoice_stream(raw_invoices: DataFrame) -> DataFrame:
    valid_invoices = raw_invoices.filter(all_not_null("customer_name", "invoice_date"))
    return _clean_invoice_stream(valid_invoices).withColumn(
        "amount", finite_or_null("amount")
    )


class CleanInvoicesJob(StreamJob):
    """Deduplicates invoice rows, parses their amounts and appends them to the cleaned table."""

    SCHEMA = (
        "customer_name string, invoice_number bigint, amount double, invoice_date date"
    )

    def start(self, raw_invoices: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw invoices."""
        writer = _clean_invoice_stream(raw_invoices).writeStream.format("parquet")
        return self._launch(writer.option("path", join_path(self.out_dir, "invoices")))

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(
            join_path(self.out_dir, "invoices")
        )


class MonthlyBillingJob(UpsertJob):
    """Maintains monthly totals per client. A late-arriving invoice updates the month of its invoice date."""

    TOTALS = TableSpec(
        "monthly_billing",
        "customer_name string, month_start date, invoice_count bigint, total_amount double",
        key=("customer_name", "month_start"),
    )

    def start(self, raw_invoices: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw invoices."""
        monthly_totals = (
            _clean_dated_invoice_stream(raw_invoices)
            .groupBy(
                "customer_name", trunc("invoice_date", "month").alias("month_start")
            )
            .agg(
                count("*").alias("invoice_count"), F.sum("amount").alias("total_amount")
            )
        )
        return self._launch_upserts(monthly_totals, "update")

    def result(self) -> DataFrame:
        return self.log.read(self.TOTALS)

    def _write(self, commit: Commit, batch: DataFrame) -> None:
        commit.write(self.TOTALS.name, self.log.upsert(commit, self.TOTALS, batch))


class ClientRoiJob(UpsertJob):
    """Maintains the amount billed per hour for each client present in both streams.

    The streams are unioned and then aggregated, so the state store holds one row per client. A
    stream-stream join would have to retain every row from both sides.
    """

    ROI = TableSpec(
        "client_roi",
        "customer_name string, total_amount double, total_hours double, roi double",
        key=("customer_name",),
    )

    def start(self, raw_invoices: DataFrame, raw_entries: DataFrame) -> StreamingQuery:
        """Start the query on streams of raw invoices and raw time entries."""
        invoices = _clean_invoice_stream(
            raw_invoices.filter(all_not_null("customer_name"))
        ).withColumn("is_invoice", lit(True))
        entries = deduplicate_stream(
            raw_entries.filter(all_not_null("customer_name"))
        ).withColumn("is_invoice", lit(False))
        totals = (
            union_all([invoices, entries])
            .groupBy("customer_name")
            .agg(
                F.sum("amount").alias("total_amount"),
                F.sum("hours").alias("total_hours"),
                (some("is_invoice") & ~every("is_invoice")).alias("in_both"),
            )
        )
        return self._launch_upserts(totals, "update")

    def result(self) -> DataFrame:
        return self.log.read(self.ROI)

    def _write(self, commit: Commit, batch: DataFrame) -> None:
        updates = with_roi(batch.filter("in_both").drop("in_both"))
        commit.write(self.ROI.name, self.log.upsert(commit, self.ROI, updates))


class BillingSessionsJob(UpsertJob):
    """Maintains each client's billing sessions: sequences of invoices with gaps of at most 90 days.

    Each batch is aggregated by day and merged with its clients' existing sessions, so a late-arriving
    invoice can merge two sessions. A superseded session is deleted by upserting a tombstone (null count).
    """

    SPELLS = TableSpec(
        "billing_spells",
        "customer_name string, first_date date, last_date date, invoice_count bigint, total_amount double, bucket int",
        key=("bucket", "customer_name", "first_date"),
    )

    def start(self, raw_invoices: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw invoices."""
        return self._launch_upserts(_clean_dated_invoice_stream(raw_invoices), "append")

    def result(self) -> DataFrame:
        return self._spells().drop("bucket")

    def _spells(self) -> DataFrame:
        return self.log.read(self.SPELLS).filter(all_not_null("invoice_count"))

    def _write(self, commit: Commit, batch: DataFrame) -> None:
        key_columns = list(self.SPELLS.key)
        daily_totals = batch.groupBy(
            "customer_name", col("invoice_date").alias("first_date")
        ).agg(count("*").alias("invoice_count"), F.sum("amount").alias("total_amount"))
        daily_totals = materialize(
            with_bucket(daily_totals).withColumn("last_date", col("first_date")),
            self.spark,
        )
        clients = daily_totals.select("customer_name").distinct()
        existing_sessions = filter_to_batch_buckets(self._spells(), daily_totals).join(
            clients, "customer_name", "left_semi"
        )
        merged_sessions = with_bucket(
            _merge_sessions(existing_sessions.unionByName(daily_totals))
        )
        updates = merged_sessions.join(
            existing_sessions.select(*key_columns), key_columns, "full"
        )
        commit.write(
            self.SPELLS.name,
            cluster_by_bucket(self.log.upsert(commit, self.SPELLS, updates)),
        )
        discard(daily_totals)


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or fall within the session gap. Rows per client are bounded by the date range."""
    client_window = Window.partitionBy("customer_name").orderBy(
        "first_date", "last_date"
    )
    max_previous_end = F.max("last_date").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause",
            datediff("first_date", max_previous_end) > MAX_SESSION_GAP_DAYS,
        )
        .withColumn("spell", count_if("after_pause").over(client_window))
        .groupBy("customer_name", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("spell")
    )
