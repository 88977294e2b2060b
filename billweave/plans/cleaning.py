"""Jobs that clean the feeds and publish the extracts.

A feed may be Parquet, or CSV with a header. Jobs with an ``out_dir`` quarantine malformed CSV lines
in ``malformed_lines``; the other jobs fail on them.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.batch import (
    HOURS_EXTRACT_NAME,
    HOURS_NO_LOCATION_EXTRACT_NAME,
    PROJECTS_EXTRACT_NAME,
)
from billweave.cleaning.feeds import (
    CLEANED_FOLDER,
    PROJECT_DIGEST_COLUMN,
    MissingValueStrategy,
    clean,
    read_clean,
    read_clean_by_project,
    with_project_digest,
)
from billweave.cleaning.locations import backfill_locations
from billweave.cleaning.salvage import CLEAN, QUARANTINED, salvage_invoices
from billweave.reports.hours import project_hours, drop_location
from billweave.sources.csv_files import write_extract
from billweave.sources.feeds import read_feed
from billweave.sources.paths import join_path
from billweave.sources.schemas import INVOICES
from billweave.sources.scratch import frees_scratch, materialize, resolve_output_folder
from billweave.sources.tables import write_table


@frees_scratch
def clean_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the invoices, parse their amounts and write the result.

    The billing system exports dollar amounts as text and sends some rows twice. Rows whose amount
    cannot be parsed are kept with a null amount. Overwrites ``cleaned/invoices``.
    """
    return _write_clean_feed(spark, data_dir, out_dir, "invoices")


@frees_scratch
def clean_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the business development expenses, parse their amounts and write the result.

    Expenses have no ID, so separate expenses with the same client, amount and date are treated as
    duplicates. Refunds stay negative. Overwrites ``cleaned/expenses``.
    """
    return _write_clean_feed(spark, data_dir, out_dir, "expenses")


@frees_scratch
def clean_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the time entries and write the result.

    Entries have no ID or date, so equal hours booked twice on the same work are treated as duplicates.
    Values are unchanged. Overwrites ``cleaned/time_entries``.
    """
    return _write_clean_feed(spark, data_dir, out_dir, "time_entries")


@frees_scratch
def clean_projects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the project list, fill missing coordinates with 0.0 and write the result.

    A project keeps one row per listed location. Overwrites ``cleaned/projects``.
    """
    return _write_clean_feed(spark, data_dir, out_dir, "projects")


@frees_scratch
def task_management_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned project list as CSV for manual review.

    Missing coordinates are filled with 0.0 so that no project is dropped. Overwrites the folder
    ``task_management`` and returns the rows read back from it.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    return write_extract(
        read_clean(spark, data_dir, "projects", output_folder),
        output_folder,
        PROJECTS_EXTRACT_NAME,
    )


@frees_scratch
def hours_per_project_per_employee(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every time entry with its project's location as CSV.

    Hours are not aggregated. An entry appears once per matching project row, and unmatched entries are
    dropped. Overwrites the folder named after the job and returns the rows read back from it.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    return write_extract(
        _build_project_hours(spark, data_dir, output_folder),
        output_folder,
        HOURS_EXTRACT_NAME,
    )


@frees_scratch
def hours_per_project_per_employee_no_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the time entries of listed projects as CSV, without coordinates.

    Produces the same rows as ``hours_per_project_per_employee``, in a smaller file.
    Overwrites the folder named after the job and returns the rows read back from it.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    return write_extract(
        drop_location(_build_project_hours(spark, data_dir, output_folder)),
        output_folder,
        HOURS_NO_LOCATION_EXTRACT_NAME,
    )


@frees_scratch
def salvage_invoice_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_name: str = "invoices.csv",
) -> DataFrame:
    """Load a corrupt invoice CSV file, quarantining malformed lines without affecting the rest.

    Returns every invoice and malformed line with its ``status``. Overwrites the CSV folder
    ``salvaged_invoices``, using the source file's header, and the table ``unsalvaged_lines``. Only a
    missing file or an invalid header fails the job.
    """
    df = materialize(salvage_invoices(spark, join_path(data_dir, file_name)))
    output_folder = resolve_output_folder(spark, out_dir)
    write_table(
        df.filter(df.status == QUARANTINED).select("line_text"),
        output_folder,
        "unsalvaged_lines",
    )
    write_extract(
        df.filter(df.status == CLEAN).select(*INVOICES.columns),
        output_folder,
        "salvaged_invoices",
    )
    return df


@frees_scratch
def projects_keep_null_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the project list without filling missing coordinates.

    Intended for maps and averages, where a placeholder of 0.0 would be mistaken for a real location.
    """
    return clean(read_feed(spark, data_dir, "projects"), MissingValueStrategy.KEEP)


@frees_scratch
def projects_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the project list, dropping every row with a null or NaN.

    Intended for consumers that need all four values. A project with no complete row is dropped entirely.
    """
    return clean(read_feed(spark, data_dir, "projects"), MissingValueStrategy.DROP_ROW)


@frees_scratch
def projects_min_three_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the project list, keeping the rows that have at least three of their four values.

    A row may be missing one name or one coordinate, but not both coordinates.
    """
    return clean(
        read_feed(spark, data_dir, "projects"), MissingValueStrategy.REQUIRE_THREE
    )


@frees_scratch
def backfill_project_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly one location to each project, falling back to its customer's most common location.

    The result has one row per project and customer, so joining to it does not double-count hours.
    ``location_source`` is ``project``, ``customer`` or ``placeholder``.
    """
    return backfill_locations(read_feed(spark, data_dir, "projects"))


def _write_clean_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: str
) -> DataFrame:
    output_folder = resolve_output_folder(spark, out_dir)
    return write_table(
        clean(read_feed(spark, data_dir, feed, output_folder)),
        join_path(output_folder, CLEANED_FOLDER),
        feed,
    )


def _build_project_hours(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    projects = with_project_digest(read_clean(spark, data_dir, "projects", out_dir))
    time_entries = read_clean_by_project(spark, data_dir, out_dir, by_digest=True)
    return project_hours(projects, time_entries, [PROJECT_DIGEST_COLUMN]).drop(
        PROJECT_DIGEST_COLUMN
    )
