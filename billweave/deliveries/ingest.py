"""Load delivered files into one typed table per feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from billweave.deliveries.records import (
    arrival_order,
    parse_feed_lines,
    header_error,
    quarantined_lines,
    skipped_files,
    filter_valid_records,
)
from billweave.functions.csv_text import typed_value
from billweave.sources.schemas import FEEDS, Feed
from billweave.sources.scratch import materialize
from billweave.sources.tables import write_tables

# Maps each CSV column to its name and data type in the schema shared by all four feeds.
_SHARED_COLUMNS = {
    "Customer_Name": ("customer_name", "string"),
    "Project_Name": ("project_name", "string"),
    "Employee_Name": ("employee_name", "string"),
    "Invoice_Number": ("invoice_number", "bigint"),
    "Amount": ("amount", "string"),
    "Date": ("row_date", "date"),
    "Hours": ("hours", "double"),
    "lat": ("lat", "double"),
    "lon": ("lon", "double"),
}


def ingest(files: DataFrame, out_dir: str) -> DataFrame:
    """Load the latest version of every file, and return each of its lines with its ``status``.

    Overwrites one table per feed with the ``ok`` lines, ``quarantined_lines`` with those that are
    ``malformed`` or have a ``bad_value``, and ``skipped_files`` with the files that were not read.
    The feed tables match the input layout that downstream jobs expect.
    """
    latest_files = files.groupBy("feed", "file_name").agg(
        F.max(arrival_order())["file_id"].alias("file_id")
    )
    latest_files = latest_files.select("file_id", lit(True).alias("is_latest"))
    records = materialize(
        _parse_records(files.join(latest_files, "file_id", "left_semi"))
    )
    skip_reason = when(col("is_latest"), header_error()).otherwise("superseded")
    write_tables(
        {
            **{
                f"{name}.parquet": _build_feed_table(records, feed)
                for name, feed in FEEDS.items()
            },
            "quarantined_lines": quarantined_lines(records),
            "skipped_files": skipped_files(
                files.join(latest_files, "file_id", "left"), skip_reason
            ),
        },
        out_dir,
    )
    status = coalesce("problem", lit("ok")).alias("status")
    return records.select(
        "file_id",
        "line_no",
        "feed",
        status,
        *[name for name, _ in _SHARED_COLUMNS.values()],
    )


def _parse_records(files: DataFrame) -> DataFrame:
    """Parse all feeds into the shared schema in one pass. Invalid lines keep their raw text and get null values."""
    typed_columns = {
        name: typed_value(_get_field(csv_name), dtype)
        for csv_name, (name, dtype) in _SHARED_COLUMNS.items()
    }
    error_code = when(col("fields").isNull(), "malformed")
    for csv_name, (name, dtype) in _SHARED_COLUMNS.items():
        if dtype != "string":
            error_code = error_code.when(
                (_get_field(csv_name) != "") & col(name).isNull(), "bad_value"
            )
    is_valid = col("problem").isNull()
    return (
        parse_feed_lines(files)
        .withColumns(typed_columns)
        .withColumn("problem", error_code)
        .select(
            "file_id",
            "line_no",
            "feed",
            *[when(is_valid, col(name)).alias(name) for name in typed_columns],
            "problem",
            when(~is_valid, col("line")).alias("line"),
        )
    )


def _get_field(csv_name: str) -> Column:
    """Return the raw value of the given CSV column, or null if the line's feed has no such column."""
    positions = [
        when(col("feed") == feed.name, position)
        for feed in FEEDS.values()
        for position, field in enumerate(feed.fields)
        if field.title == csv_name
    ]
    return get("fields", coalesce(*positions))


def _build_feed_table(records: DataFrame, feed: Feed) -> DataFrame:
    columns = [
        col(_SHARED_COLUMNS[field.title][0]).alias(field.name) for field in feed.fields
    ]
    return (
        filter_valid_records(records)
        .filter(col("feed") == feed.name)
        .select(*columns, "file_id", "line_no")
    )
