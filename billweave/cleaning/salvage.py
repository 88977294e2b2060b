"""Recover valid records from a corrupt CSV file by parsing each line independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from billweave.cleaning.feeds import with_numeric_amount
from billweave.functions.csv_text import typed_value
from billweave.sources.csv_files import (
    check_header,
    get_header_lines,
    read_lines,
    with_fields,
)
from billweave.sources.schemas import INVOICES
from billweave.sources.scratch import materialize

CLEAN, QUARANTINED = "clean", "quarantined"


def salvage_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Return distinct, correctly quoted four-field lines as ``clean`` invoices and malformed ones as ``quarantined``.

    Unlike the feed reader, this supports neither multiline records nor lenient quoting.
    """
    lines = materialize(read_lines(spark, path))
    check_header(lines, path, INVOICES.header)
    matches_header = col("line") == INVOICES.header
    repeated_headers = lines.filter(matches_header).join(
        get_header_lines(lines.filter(matches_header)), "number", "left_anti"
    )
    data_lines = lines.filter(~matches_header).unionByName(repeated_headers)

    # Keep the line number only for malformed lines, so that they are not deduplicated.
    is_malformed = isnull("fields")
    parsed = with_fields(data_lines, len(INVOICES.fields)).select(
        when(is_malformed, QUARANTINED).otherwise(CLEAN).alias("status"),
        *[
            typed_value(col("fields")[i], field.type).alias(field.name)
            for i, field in enumerate(INVOICES.fields)
        ],
        when(is_malformed, col("line")).alias("line_text"),
        when(is_malformed, col("number")).alias("number"),
        "line",
    )
    return with_numeric_amount(parsed.distinct().drop("line", "number"))
