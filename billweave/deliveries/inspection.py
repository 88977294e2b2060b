"""Validate headers and infer schemas of delivered files before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count_if,
    every,
    posexplode,
    size,
    split,
    transform,
    trim,
    when,
)

from billweave.deliveries.records import (
    parse_data_lines,
    expected_header,
    with_column_names,
)
from billweave.functions.csv_text import first_line, is_decimal, typed_value
from billweave.functions.names import ascii_lower
from billweave.operators.joins import union_all


def check_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's expected header, and count missing and extra columns.

    Column names are normalized by trimming spaces and lowercasing ASCII letters. A header is ``respelled``
    if it only matches after normalization, and ``reordered`` if the normalized names match in a different order.
    """

    def normalize_names(header_col: str) -> Column:
        return transform(split(ascii_lower(header_col), ","), lambda name: trim(name))

    actual_names = col("found")
    expected_names = col("wanted")
    missing_count = size(array_except(expected_names, actual_names))
    extra_count = size(
        F.filter(actual_names, lambda name: ~array_contains(expected_names, name))
    )
    status = (
        when(col("expected").isNull(), "unknown_feed")
        .when(col("header") == "", "empty")
        .when(col("header") == col("expected"), "ok")
        .when(actual_names == expected_names, "respelled")
        .when(
            (size(actual_names) == size(expected_names)) & (missing_count == 0),
            "reordered",
        )
        .otherwise("mismatch")
    )
    is_comparable = col("expected").isNotNull() & (col("header") != "")
    return (
        files.withColumns(
            {"header": first_line("csv_text"), "expected": expected_header()}
        )
        .withColumns(
            {"found": normalize_names("header"), "wanted": normalize_names("expected")}
        )
        .select(
            "file_id",
            "feed",
            status.alias("status"),
            when(is_comparable, missing_count).cast("bigint").alias("missing_count"),
            when(is_comparable, extra_count).cast("bigint").alias("extra_count"),
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type, value count and null count of each column in each file."""
    field = col("field")
    type_checks = {
        "int": typed_value(field, "int").isNotNull(),
        "bigint": typed_value(field, "bigint").isNotNull(),
        "double": is_decimal(field),
        "date": typed_value(field, "date").isNotNull(),
    }
    candidate_types = [
        when(every(when(field != "", check)), dtype)
        for dtype, check in type_checks.items()
    ]
    column_names = with_column_names(files).select(
        "file_id", posexplode("names").alias("index", "column_name")
    )
    field_values = parse_data_lines(files).select(
        "file_id", posexplode("fields").alias("index", "field")
    )
    # Aggregate before adding column names so the large input uses a hash aggregate, which cannot buffer strings.
    column_stats = field_values.groupBy("file_id", "index").agg(
        coalesce(*candidate_types).alias("inferred_type"),
        count_if(field != "").alias("value_count"),
        count_if(field == "").alias("null_count"),
    )
    output_cols = ["column_name", "inferred_type", "value_count", "null_count"]
    return (
        union_all([column_names, column_stats])
        .groupBy("file_id", (col("index") + 1).alias("column_no"))
        .agg(*[F.max(name).alias(name) for name in output_cols])
        .fillna({"inferred_type": "string", "value_count": 0, "null_count": 0})
    )
