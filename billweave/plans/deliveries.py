"""Jobs that process incremental CSV exports from the four source systems, stored one per row in ``export_files``."""

from pyspark.sql import DataFrame, SparkSession

from billweave.cleaning.feeds import read_clean
from billweave.deliveries import any_layout, inspection
from billweave.deliveries.ingest import ingest
from billweave.deliveries.invoice_merge import InvoiceTable
from billweave.deliveries.time_batches import TimeBatchLoader
from billweave.sources.feeds import read_feed
from billweave.sources.scratch import frees_scratch, resolve_output_folder
from billweave.sources.tables import read_table, write_table


@frees_scratch
def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's header against its feed's expected header.

    Fields are mapped to columns by position, so a changed header would misalign values. Returns one
    row per file, with a ``status`` of ok, respelled, reordered, mismatch, empty or unknown_feed.
    """
    return inspection.check_headers(_read_export_files(spark, data_dir))


@frees_scratch
def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column names and types to detect schema drift.

    Returns one row per file and column. The inferred type is the first of int, bigint, double, date
    and string that fits all of the column's values.
    """
    return inspection.infer_schemas(_read_export_files(spark, data_dir))


@frees_scratch
def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the export files into one typed table per feed and quarantine invalid records.

    Only the latest version of a redelivered file is read. Returns each line marked as ok, malformed
    or bad_value. Overwrites the feed tables, ``quarantined_lines`` and ``skipped_files`` under
    ``ingested``, which other jobs can use as their input folder.
    """
    return ingest(
        _read_export_files(spark, data_dir),
        resolve_output_folder(spark, out_dir, "ingested"),
    )


@frees_scratch
def clean_any_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean export files with any schema, write their records, and summarise each file.

    Cleaning is driven by each file's header, so new export types need no code changes. Overwrites
    ``cleaned_records``. Returns one row per file, reporting what was read, kept, totalled and filled.
    """
    files = _read_export_files(spark, data_dir)
    records = write_table(
        any_layout.clean_records(files),
        resolve_output_folder(spark, out_dir),
        "cleaned_records",
    )
    return any_layout.summarize(files, records)


@frees_scratch
def merge_invoice_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and amended invoices from the export files into the cleaned invoice table.

    Keeps the latest record by arrival time for each client and invoice number. The merge is
    idempotent and order-independent. Persists the table under ``merged_invoices`` and returns it.
    """
    table = InvoiceTable(
        spark, resolve_output_folder(spark, out_dir, "merged_invoices")
    )
    table.create_if_missing(read_clean(spark, data_dir, "invoices"))
    table.merge(_read_export_files(spark, data_dir))
    return table.rows().drop("received_at", "line_no")


@frees_scratch
def graph_resume_time_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Add hours from time entry exports to WORKED_ON, applying each file exactly once across restarts.

    Files are processed in arrival order over ``runs`` runs to limit the work lost on failure. The
    hours and the log of applied files are persisted under ``time_batches``. Returns one row per
    employee and project.
    """
    loader = TimeBatchLoader(
        spark, resolve_output_folder(spark, out_dir, "time_batches")
    )
    loader.catch_up(
        _read_export_files(spark, data_dir),
        read_feed(spark, data_dir, "projects"),
        runs,
    )
    return loader.worked_on()


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")
