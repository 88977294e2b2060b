"""Column expressions for parsing CSV text in a string column, one record per line.

``from_csv`` silently repairs malformed quoting and needs one schema for all rows. Deliveries need
strict validation and can have any schema, so they are parsed with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches an RFC 4180 field and its trailing comma, anchored at the end of the previous match.
# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^",]*+)),'

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each type. A plain cast would also accept values like 2d and 0x1p3 as numbers.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]++",
    "bigint": "[+-]?[0-9]++",
    "double": rf"\s*+(?:{_NUMBER_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))\s*+",
    "date": _ISO_DATE_PATTERN,
    "timestamp": f"{_ISO_DATE_PATTERN}(?:[ T].++)?",
    "boolean": "(?i:true|false)",
}
VALUE_TYPES = tuple(_TYPE_PATTERNS)


def first_line(text: Column | str) -> Column:
    """Return the text before the first LF or CRLF without a byte order mark, or an empty string for null."""
    line = regexp_extract(text, rf"(?s)\A{BYTE_ORDER_MARK}?+(.*?)(?:\r?\n|\z)", 1)
    return coalesce(line, lit(""))


def split_lines(text: Column | str) -> Column:
    """Split the text into lines on LF or CRLF."""
    return split(text, r"\r?\n")


def split_record(line: Column | str) -> Column:
    """Split a line into unquoted fields, followed by any remainder with malformed quoting.

    A single pass replaces each field's trailing comma with a line feed, which cannot occur within a
    line. The last element is therefore empty if and only if the whole line is correctly quoted.
    """
    delimited = regexp_replace(concat(line, lit(",")), _FIELD_PATTERN, "$1$2\n")
    return split(replace(delimited, lit('""'), lit('"')), "\n")


def record_fields(tokens: Column | str, field_count: Column) -> Column:
    """Return the fields from ``split_record``, or null if the quoting or field count is invalid."""
    is_valid = (size(tokens) == field_count + 1) & (element_at(tokens, -1) == "")
    return when(is_valid, F.slice(tokens, 1, field_count))


def is_decimal(field: Column) -> Column:
    """Return true if the entire field is a decimal number (with optional sign and exponent) or NaN."""
    return field.rlike(rf"\A(?:{_NUMBER_PATTERN}|NaN)\z")


def typed_value(field: Column, spark_type: str) -> Column:
    """Cast a field to string or one of the ``VALUE_TYPES``, returning null if it is empty or invalid."""
    if spark_type == "string":
        return when(field != "", field)
    return when(
        field.rlike(rf"\A{_TYPE_PATTERNS[spark_type]}\z"), field.try_cast(spark_type)
    )
