"""Clean delivered files with arbitrary schemas, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    map_from_arrays,
    split,
    transform,
    transform_values,
    when,
)

from billweave.cleaning.feeds import COORDINATES, PLACEHOLDER_COORDINATE
from billweave.deliveries.records import parse_data_lines, with_column_names
from billweave.functions.numbers import parse_amount, sum_or_zero
from billweave.operators.joins import union_all


def clean_records(files: DataFrame) -> DataFrame:
    """Deduplicate each file's well-formed records and clean any columns named Amount, lat or lon.

    ``record`` maps the file's column names to the cleaned values. For a duplicate column name, every
    occurrence after the first is left uncleaned and suffixed with a comma and its position.
    ``copies`` is the record's count before deduplication, ``amount`` its numeric amount, and
    ``filled_count`` the number of coordinates filled with the placeholder.
    """
    deduplicated = (
        parse_data_lines(files)
        .filter(col("fields").isNotNull())
        .groupBy("file_id", "header", "fields")
        .agg(count("*").alias("copies"))
    )
    names = col("names")
    unique_names = transform(
        names,
        lambda name, i: when(array_position(names, name) > i, name).otherwise(
            concat_ws(",", name, i + 1)
        ),
    )
    filled_flags = [
        when(_is_missing(col("raw")[name]), 1).otherwise(0) for name in COORDINATES
    ]

    def clean_value(name: Column, value: Column) -> Column:
        return (
            when(name == "Amount", col("amount").cast("string"))
            .when(
                name.isin(*COORDINATES) & _is_missing(value),
                str(PLACEHOLDER_COORDINATE),
            )
            .otherwise(value)
        )

    return (
        deduplicated.withColumn("names", split("header", ","))
        .withColumn("raw", map_from_arrays(unique_names, "fields"))
        .withColumn("amount", parse_amount(col("raw")["Amount"]))
        .select(
            "file_id",
            transform_values("raw", clean_value).alias("record"),
            "copies",
            "amount",
            sum(filled_flags).alias("filled_count"),
        )
    )


def summarize(files: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize ``clean_records`` per file with a header: records read and kept, total amount and values filled."""
    return (
        union_all([records, with_column_names(files).select("file_id")])
        .groupBy("file_id")
        .agg(
            sum_or_zero("copies").alias("records_read"),
            count("copies").alias("records_kept"),
            F.sum("amount").alias("total_amount"),
            sum_or_zero("filled_count").alias("filled_count"),
        )
    )


def _is_missing(field: Column) -> Column:
    return field.isin("", "NaN")
