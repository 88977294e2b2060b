"""Parse delivered files (the rows of ``export_files``) into lines and fields."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    posexplode,
    size,
    split,
    struct,
    when,
)

from billweave.functions.csv_text import (
    first_line,
    record_fields,
    split_lines,
    split_record,
    typed_value,
)
from billweave.sources.paths import size_in_bytes
from billweave.sources.schemas import FEEDS, Feed

SKIPPED_FILES_SCHEMA = "file_id bigint, feed string, file_name string, reason string"
QUARANTINED_LINES_SCHEMA = "file_id bigint, line_no bigint, problem string, line string"

# A task reads at least one Parquet row group, typically this size, but parsing far less data justifies a task.
ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 2**19


def arrival_order() -> Column:
    """Return a struct that sorts files in arrival order."""
    return struct("received_at", "file_id")


def expected_header() -> Column:
    """Return the expected header for the file's feed, or null for an unknown feed."""
    return coalesce(
        *[when(col("feed") == name, feed.header) for name, feed in FEEDS.items()]
    )


def header_error() -> Column:
    """Return an error code if the file's fields cannot be mapped to its feed's columns by position, else null."""
    header = first_line("csv_text")
    return (
        when(expected_header().isNull(), "unknown_feed")
        .when(header == "", "empty")
        .when(header != expected_header(), "wrong_header")
    )


def with_column_names(files: DataFrame) -> DataFrame:
    """Add each file's first line as ``header`` and split it into ``names``, dropping files where it is empty."""
    with_header = files.withColumn("header", first_line("csv_text")).filter(
        col("header") != ""
    )
    return with_header.withColumn("names", split("header", ","))


def parse_data_lines(files: DataFrame) -> DataFrame:
    """Return each non-empty ``line`` after the header, with its 1-based ``line_no`` and parsed ``fields``.

    ``fields`` is null unless the line is correctly quoted and its field count matches the header.
    """
    return (
        _repartition_if_small(with_column_names(files))
        .select("*", posexplode(split_lines("csv_text")).alias("line_no", "line"))
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
        .filter((col("line_no") > 1) & (col("line") != ""))
        # Wrap the split in a generator so it is evaluated once, rather than again for each filter on a field.
        .withColumn("pieces", explode(array(split_record("line"))))
        .withColumn("fields", record_fields("pieces", size("names")))
        .drop("csv_text", "pieces")
    )


def parse_feed_lines(files: DataFrame) -> DataFrame:
    """Apply ``parse_data_lines`` to files with their feed's expected header, dropping repeated header lines."""
    return parse_data_lines(
        files.filter(first_line("csv_text") == expected_header())
    ).filter("line != header")


def parse_feed_records(
    files: DataFrame, feed: Feed, required: Sequence[str]
) -> DataFrame:
    """Cast the ``parse_feed_lines`` output for one feed to that feed's schema. Unparseable values become null.

    ``problem`` is null for a valid record. Otherwise it is ``malformed`` or identifies the first
    required column that is null, and ``line`` holds the raw text.
    """
    typed_columns = {
        field.name: typed_value(col("fields")[i], field.type)
        for i, field in enumerate(feed.fields)
    }
    error_code = when(col("fields").isNull(), "malformed")
    for name in required:
        error_code = error_code.when(col(name).isNull(), f"no_{name}")
    return (
        parse_feed_lines(files.filter(col("feed") == feed.name))
        .withColumns(typed_columns)
        .withColumn("problem", error_code)
        .withColumn("line", when(col("problem").isNotNull(), col("line")))
        .select("file_id", "received_at", "line_no", *feed.columns, "problem", "line")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("problem").isNull()).drop("problem", "line")


def quarantined_lines(records: DataFrame) -> DataFrame:
    """Return the file ID, line number, error code and raw text of each invalid record."""
    return records.filter(col("problem").isNotNull()).select(
        "file_id", "line_no", "problem", "line"
    )


def skipped_files(files: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return the files with a non-null skip ``reason``, which defaults to ``header_error``."""
    reason = header_error() if reason is None else reason
    return files.select("file_id", "feed", "file_name", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition to increase parallelism if the input table is too small to have one row group per core."""
    spark = files.sparkSession
    input_paths = files.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(input_paths) >= parallelism:
        return files
    total_bytes = sum(size_in_bytes(spark, unquote(path)) for path in input_paths)
    num_partitions = min(total_bytes // MIN_BYTES_PER_TASK, parallelism)
    return (
        files.repartition(num_partitions, "file_id")
        if num_partitions > max(len(input_paths), total_bytes / ROW_GROUP_BYTES)
        else files
    )
