"""Jobs that replay the stored tables through the streaming jobs in micro-batches.

Each job stores its checkpoint and tables in a folder named after it, and resumes from there when rerun
with the same ``out_dir``. Results are independent of ordering and batching, and late data is never dropped.
To process live data, start the job's class from ``billweave.streaming`` on any streaming DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.sources.feeds import read_feed
from billweave.sources.scratch import frees_scratch, resolve_output_folder
from billweave.streaming.billing import (
    BillingSessionsJob,
    CleanInvoicesJob,
    ClientRoiJob,
    MonthlyBillingJob,
)
from billweave.streaming.expenses import ExpenseTotalsJob
from billweave.streaming.hours import HoursExtractJob, StaffingEdgesJob
from billweave.streaming.inputs import read_backfill_stream
from billweave.streaming.job import StreamJob


@frees_scratch
def stream_clean_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming invoice rows and append them to the cleaned table.

    Produces the same table as ``clean_invoices`` without a full rewrite for every delivery.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_clean_invoices")
    return _run_stream_job(CleanInvoicesJob(spark, folder), data_dir, "invoices")


@frees_scratch
def stream_monthly_billing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each client's monthly billing, correcting past months for late invoices.

    Invoices can arrive over a year late, so months are never finalised. Returns one row per client and month.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_monthly_billing")
    return _run_stream_job(MonthlyBillingJob(spark, folder), data_dir, "invoices")


@frees_scratch
def stream_billing_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each client's invoices into sessions of continuous billing.

    A gap of more than 90 days ends a session, unless a late invoice bridges it. Returns one row per session.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_billing_spells")
    return _run_stream_job(BillingSessionsJob(spark, folder), data_dir, "invoices")


@frees_scratch
def stream_client_roi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each client's amount billed per hour from invoices and time entries.

    Produces the same table as ``roi_per_client``; each micro-batch writes only the clients that changed.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_client_roi")
    return _run_stream_job(
        ClientRoiJob(spark, folder), data_dir, "invoices", "time_entries"
    )


@frees_scratch
def stream_hours_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming time entries with project locations and append them to the hours extract.

    Produces the same rows as ``hours_per_project_per_employee``. The project list is read once per run.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_hours_extract")
    return _run_stream_job(
        HoursExtractJob(spark, folder, read_feed(spark, data_dir, "projects")),
        data_dir,
        "time_entries",
    )


@frees_scratch
def stream_worked_on_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the WORKED_FOR edges and the hours on WORKED_ON edges.

    Also maintains the Employee and Customer nodes, and quarantines entries missing either name.
    Returns one row per edge; ``target_name`` is the client or project name.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_worked_on_hours")
    return _run_stream_job(
        StaffingEdgesJob(spark, folder, read_feed(spark, data_dir, "projects")),
        data_dir,
        "time_entries",
    )


@frees_scratch
def stream_expense_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each client's expense totals from incoming expense files.

    A redelivered file is treated as a correction: the previous version's contribution is retracted.
    Invalid files and lines are quarantined. Returns one row per client.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_expense_files")
    return _run_stream_job(ExpenseTotalsJob(spark, folder), data_dir, "export_files")


def _run_stream_job(job: StreamJob, data_dir: str, *tables: str) -> DataFrame:
    job.start(
        *[
            read_backfill_stream(job.spark, data_dir, table, job.out_dir)
            for table in tables
        ]
    ).awaitTermination()
    return job.result()
