"""Locate and read raw feeds delivered as Parquet or CSV."""

from pyspark.sql import DataFrame, SparkSession

from billweave.sources.csv_files import read_feed_csv
from billweave.sources.paths import exists, join_path
from billweave.sources.schemas import FEEDS
from billweave.sources.tables import read_table, table_path

# Output subdirectory where malformed lines from CSV feeds are quarantined.
MALFORMED_FOLDER = "malformed_lines"


def has_feed(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the raw feed exists in ``data_dir``."""
    return exists(spark, table_path(data_dir, name)) or exists(
        spark, _csv_path(data_dir, name)
    )


def read_feed(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None
) -> DataFrame:
    """Read a raw feed from ``<name>.parquet``, falling back to ``<name>.csv``.

    Malformed CSV lines go to ``<out_dir>/malformed_lines/<name>``; without ``out_dir`` they fail the read.
    """
    if exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    if exists(spark, _csv_path(data_dir, name)):
        quarantine_path = out_dir and join_path(out_dir, MALFORMED_FOLDER, name)
        return read_feed_csv(
            spark, _csv_path(data_dir, name), FEEDS[name], quarantine_path
        )
    raise FileNotFoundError(
        f"This needs the raw feed, but {data_dir} holds neither {name}.parquet nor {name}.csv"
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four raw feeds, keyed by name."""
    return {name: read_feed(spark, data_dir, name) for name in FEEDS}


def _csv_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.csv")
