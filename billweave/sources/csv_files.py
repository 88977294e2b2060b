"""CSV readers and writers. Read and write errors always propagate to the caller.

Files are always read line by line, so any file is splittable and a malformed line cannot corrupt
adjacent records. The few lines that do not parse on their own go through a second pass, which
tries to combine them with the following lines into multiline records.
"""

import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from billweave.functions.csv_text import (
    VALUE_TYPES,
    record_fields,
    split_record,
    typed_value,
)
from billweave.sources.paths import join_path
from billweave.sources.schemas import FEEDS, Feed
from billweave.sources.scratch import materialize, materialize_counted
from billweave.sources.tables import empty_table

# RFC 4180 with a header line: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the size of extract files, since many readers cannot split multiline CSV.
ROWS_PER_EXTRACT_FILE = 2_000_000

# A quote that is still open after this many lines is treated as unmatched.
MAX_LINES_PER_RECORD = 1_000

_LINE_POSITION_COLUMNS = ["file", "block", "number"]
_MALFORMED_SCHEMA = "file string, line string"
_HEADERS_BY_COLUMN = {
    field.name: field.title for feed in FEEDS.values() for field in feed.fields
}

logger = logging.getLogger(__name__)


class MalformedCsvError(ValueError):
    """Raised when the input has malformed lines and no quarantine path is set."""


def read_csv(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read a CSV file or directory, taking column names from the header and inferring types from the data.

    Lines are validated as in ``read_feed_csv``.
    """
    column_names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    header = "".join(line for (line,) in spark.read.text(path).take(1))
    raw_df = _read_records(
        spark, path, header, ["string"] * len(column_names), quarantine
    )
    types = raw_df.agg(*[_infer_type(col(name)) for name in raw_df.columns]).first()
    return raw_df.select(
        *[typed_value(col(name), dtype) for name, dtype in zip(raw_df.columns, types)]
    ).toDF(*column_names)


def read_feed_csv(
    spark: SparkSession, path: str, feed: Feed, quarantine: str | None = None
) -> DataFrame:
    """Eagerly parse a raw CSV feed once, validating its header and applying the table's column names.

    Fields that are empty or invalid for their type become null. Blank lines and repeated headers are
    skipped. Lines with invalid quoting or the wrong field count overwrite the table at ``quarantine``,
    or fail the read if it is not set. A quote within an unquoted field, as in ``5" Pipe Co``, is
    allowed. A line that is a valid record on its own is never merged into a multiline record.
    """
    return _read_records(
        spark, path, feed.header, [field.type for field in feed.fields], quarantine
    ).toDF(*feed.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file`` and ``ending``. ``block`` and ``number`` give its order in the file."""
    ends_with_cr = col("value").endswith("\r")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        when(ends_with_cr, expr("left(value, length(value) - 1)"))
        .otherwise(col("value"))
        .alias("line"),
        when(ends_with_cr, "\r\n").otherwise("\n").alias("ending"),
    )


def with_fields(lines: DataFrame, field_count: int) -> DataFrame:
    """Add a ``fields`` array, which is null unless the line has valid quoting and ``field_count`` fields."""
    tokens = when(col("line").contains('"'), split_record("line")).otherwise(
        expr("split(line || ',', ',')")
    )
    # Wrap the split in a generator so it is evaluated once, not once per field reference.
    tokenized = lines.withColumn("fields", explode(array(tokens)))
    return tokenized.withColumn("fields", record_fields("fields", lit(field_count)))


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the ``number`` and text of each file's first line."""
    first_line_aggs = [
        F.min("number").alias("number"),
        min_by("line", "number").alias("line"),
    ]
    return lines.filter("block = 0").groupBy("file").agg(*first_line_aggs)


def check_header(lines: DataFrame, path: str, header: str) -> None:
    """Raise if a file's first line is not the header or there are no lines (a failed export, not an empty feed)."""
    # Aggregate only line numbers: aggregating a string would make Spark sort all the lines.
    has_header = F.min("number").eqNullSafe(
        F.min(when(col("line") == header, col("number")))
    )
    header_checks = (
        lines.filter("block = 0").groupBy("file").agg(has_header.alias("starts_well"))
    )
    file_count, invalid_file = header_checks.agg(
        count("*"), F.min(when(~col("starts_well"), col("file")))
    ).first()
    if invalid_file or not file_count:
        raise ValueError(
            f"{invalid_file or path} does not start with the header {header}"
        )


def write_extract(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the CSV directory ``<folder>/<name>`` and return a DataFrame that reads it back.

    If every column is a feed column, the header uses the feeds' CSV titles. Strings round-trip
    unchanged, except that empty strings become null. ``compression`` names a codec, such as ``gzip``.
    """
    path = join_path(folder, name)
    output_df = (
        rows.withColumnsRenamed(_HEADERS_BY_COLUMN)
        if _HEADERS_BY_COLUMN.keys() >= set(rows.columns)
        else rows
    )
    writer = output_df.write.options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_EXTRACT_FILE
    )
    writer.csv(path, mode="overwrite", compression=compression)
    reader = rows.sparkSession.read.options(
        **CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return reader.schema(rows.schema).csv(path)


def _read_records(
    spark: SparkSession,
    path: str,
    header: str,
    types: list[str],
    quarantine: str | None,
) -> DataFrame:
    value_columns = {
        f"value_{i}": typed_value(col("fields")[i], dtype)
        for i, dtype in enumerate(types)
    }
    is_header = col("line") == header
    # Parsed records keep only their values, plus their position if they could be the first line of a file.
    parsed = (
        with_fields(read_lines(spark, path), len(types))
        .withColumns(
            {**value_columns, "line": when(isnull("fields") | is_header, col("line"))}
        )
        .withColumns(
            {
                name: expr(f"if(line IS NULL AND block > 0, NULL, {name})")
                for name in _LINE_POSITION_COLUMNS
            }
        )
    )
    lines, unparsed_count = materialize_counted(parsed.drop("fields"), ~is_header)
    check_header(lines, path, header)

    records = lines.filter(isnull("line")).select(*value_columns)
    malformed = empty_table(spark, _MALFORMED_SCHEMA)
    if unparsed_count:
        reassembled = materialize(
            _reassemble_records(lines.filter(~is_header), len(types))
        )
        records = records.union(
            reassembled.filter(isnotnull("fields")).select(*value_columns.values())
        )
        malformed = reassembled.filter(isnull("fields")).drop("fields")
        if example := malformed.first():
            message = f"{example.file} has lines without {len(types)} well-quoted fields, like {example.line[:200]!r}"
            if not quarantine:
                raise MalformedCsvError(message)
            logger.warning("%s; see %s", message, quarantine)
    if quarantine:
        malformed.write.parquet(quarantine, "overwrite")
    return records


def _reassemble_records(unparsed_lines: DataFrame, field_count: int) -> DataFrame:
    """Parse lines into ``fields``, combining multiline records. Lines that still fail keep their raw ``line``."""
    quoted = '"[^"]*(?:""[^"]*)*"'
    strict_pattern, lenient_pattern = (
        re.compile(",".join([f"({quoted}|{unquoted})"] * field_count))
        for unquoted in ('[^",\n]*', '(?!")[^,]*')
    )
    schema = pa.schema(
        {"file": pa.string(), "line": pa.string(), "fields": pa.list_(pa.string())}
    )

    def build_output_row(row: dict, match: re.Match | None) -> dict:
        if not match:
            return {"file": row["file"], "line": row["line"]}
        return {
            "fields": [
                field[1:-1].replace('""', '"') if field[:1] == '"' else field
                for field in match.groups()
            ]
        }

    def parse_single_lines(rows: list[dict]) -> list[dict]:
        return [
            build_output_row(row, lenient_pattern.fullmatch(row["line"]))
            for row in rows
            if row["line"]
        ]

    def is_consecutive(row: dict, previous_row: dict) -> bool:
        is_next = (
            row["number"] == previous_row["number"] + 1
            or row["block"] > previous_row["block"]
        )
        return is_next and row["file"] == previous_row["file"]

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Lines of a possible multiline record, starting at the line with the unclosed quote.
        buffer = []
        for batch in batches:
            output_rows = []
            for row in batch.to_pylist():
                if buffer and not (
                    is_consecutive(row, buffer[-1])
                    and len(buffer) < MAX_LINES_PER_RECORD
                ):
                    output_rows += parse_single_lines(buffer)
                    buffer = []
                if row["line"].count('"') % 2:
                    match = strict_pattern.fullmatch(
                        "".join(part["line"] + part["ending"] for part in buffer)
                        + row["line"]
                    )
                    output_rows += (
                        [build_output_row(row, match)]
                        if match
                        else parse_single_lines(buffer)
                    )
                    buffer = [] if match else [row]
                elif buffer:
                    buffer.append(row)
                else:
                    output_rows += parse_single_lines([row])
            yield pa.RecordBatch.from_pylist(output_rows, schema)
        yield pa.RecordBatch.from_pylist(parse_single_lines(buffer), schema)

    sorted_lines = (
        unparsed_lines.select(*_LINE_POSITION_COLUMNS, "line", "ending")
        .repartition("file")
        .sortWithinPartitions(*_LINE_POSITION_COLUMNS)
    )
    return sorted_lines.mapInArrow(
        reassemble_partition, f"{_MALFORMED_SCHEMA}, fields array<string>"
    )


def _infer_type(column: Column) -> Column:
    """Build an aggregate that returns the first type matching all non-null values, defaulting to string."""
    value_count = greatest(count(column), lit(1))
    candidate_types = [
        when(count(typed_value(column, dtype)) == value_count, dtype)
        for dtype in VALUE_TYPES
    ]
    return coalesce(*candidate_types, lit("string"))
