"""Cleaning logic shared by all feeds."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from billweave.functions.names import names_digest
from billweave.functions.numbers import parse_amount
from billweave.operators.joins import SkewSplit, repartition_with_skew_split
from billweave.sources.csv_files import read_csv
from billweave.sources.feeds import has_feed, read_feed
from billweave.sources.paths import exists, join_path
from billweave.sources.schemas import PROJECT_KEY

COORDINATES = ("lat", "lon")
PLACEHOLDER_COORDINATE = 0.0

# Subfolder of the output folder that holds the cleaned feeds.
CLEANED_FOLDER = "cleaned"

# Compact surrogate key for the project and customer names.
PROJECT_DIGEST_COLUMN = "project_digest"


class MissingValueStrategy(Enum):
    """How to handle missing values (null or NaN) in a table with coordinate columns."""

    PLACEHOLDER = "replace a missing lat or lon with 0.0, each on its own"
    KEEP = "leave them as they are"
    DROP_ROW = "drop every row that misses any value"
    REQUIRE_THREE = "keep the rows in which at least three values are present"


def clean(
    rows: DataFrame,
    missing: MissingValueStrategy = MissingValueStrategy.PLACEHOLDER,
    amount: str = "amount",
) -> DataFrame:
    """Deduplicate rows, then parse amounts and handle missing coordinates.

    Deduplication compares raw values, so ``$100`` and ``$100.00`` are both kept. The amount and
    coordinate steps only apply if the table has a column with exactly the expected name.
    """
    rows = rows.distinct()
    if amount in rows.columns:
        rows = with_numeric_amount(rows, amount)
    coordinate_cols = [name for name in COORDINATES if name in rows.columns]
    if not coordinate_cols or missing is MissingValueStrategy.KEEP:
        return rows
    if missing is MissingValueStrategy.PLACEHOLDER:
        return rows.fillna(PLACEHOLDER_COORDINATE, coordinate_cols)
    return (
        rows.dropna(thresh=3)
        if missing is MissingValueStrategy.REQUIRE_THREE
        else rows.dropna()
    )


def with_numeric_amount(rows: DataFrame, amount: str = "amount") -> DataFrame:
    """Convert the amount column to double, from either a dollar string or a numeric type."""
    is_string = isinstance(rows.select(amount).schema[0].dataType, StringType)
    return rows.withColumn(
        amount, parse_amount(amount) if is_string else col(amount).cast("double")
    )


def read_clean(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None
) -> DataFrame:
    """Read and clean one of the four feeds. For ``out_dir``, see ``read_feed``.

    Deduplication is the largest shuffle in most jobs, and is skipped if ``data_dir`` holds previously
    cleaned output. A raw feed in the same folder always takes precedence, since it may be newer.
    """
    return _read_precleaned_feed(spark, data_dir, name) or clean(
        read_feed(spark, data_dir, name, out_dir)
    )


def with_project_digest(rows: DataFrame) -> DataFrame:
    """Drop rows with a null project or customer name, and add a digest of both as ``PROJECT_DIGEST_COLUMN``."""
    return rows.dropna(subset=PROJECT_KEY).withColumn(
        PROJECT_DIGEST_COLUMN, names_digest(*PROJECT_KEY)
    )


def clean_by_project(
    time_entries: DataFrame, partition_key: Sequence[str] = PROJECT_KEY
) -> SkewSplit:
    """Repartition and ``clean`` time entries, so that downstream per-project operations reuse the shuffle."""
    return SkewSplit(
        *map(clean, repartition_with_skew_split(time_entries, partition_key))
    )


def read_clean_by_project(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    by_digest: bool = False,
) -> SkewSplit:
    """Read time entries like ``read_clean``, partitioning by project if a shuffle is needed anyway.

    Use ``by_digest`` when a later join to the projects will restore the names: it applies
    ``with_project_digest`` and drops both name columns before the shuffle.
    """
    precleaned = _read_precleaned_feed(spark, data_dir, "time_entries")
    entries = precleaned or read_feed(spark, data_dir, "time_entries", out_dir)
    partition_key = PROJECT_KEY
    if by_digest:
        entries = with_project_digest(entries).drop(*PROJECT_KEY)
        partition_key = [PROJECT_DIGEST_COLUMN]
    return (
        SkewSplit(entries.limit(0), entries)
        if precleaned
        else clean_by_project(entries, partition_key)
    )


def read_clean_feeds(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read and clean several feeds, returning them in the requested order."""
    return [read_clean(spark, data_dir, name) for name in names]


def clean_csv(
    spark: SparkSession,
    folder: str,
    file_name: str,
    missing: MissingValueStrategy = MissingValueStrategy.PLACEHOLDER,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Clean a CSV file with an arbitrary schema, inferring types and preserving the header's column names.

    Malformed lines are written to the table at ``quarantine_path``. If it is not set, they fail the read.
    """
    return clean(
        read_csv(spark, join_path(folder, file_name), quarantine_path),
        missing,
        amount="Amount",
    )


def _read_precleaned_feed(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    path = join_path(data_dir, CLEANED_FOLDER, name)
    return (
        spark.read.parquet(path)
        if exists(spark, path) and not has_feed(spark, data_dir, name)
        else None
    )
