"""Parquet table readers and writers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit
from pyspark.sql.types import StructType

from billweave.session import run_concurrently
from billweave.sources.paths import join_path
from billweave.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, apart_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``<folder>/<name>`` and return a DataFrame that reads it back.

    If ``apart_by`` is set, partition by a hash of that column so that filters on it can skip files.
    The column stays in the data files, since partition paths cannot distinguish null from an empty string.
    """
    path = join_path(folder, name)
    writer = (
        rows.withColumn("part", crc32(apart_by)).write.partitionBy("part")
        if apart_by
        else rows.write
    )
    writer.mode("overwrite").parquet(path)
    return read_folders(rows.sparkSession, rows.schema, path)


def read_folders(
    spark: SparkSession, schema: StructType | str, *folders: str
) -> DataFrame:
    """Read tables written by ``write_table`` in a single scan."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = {
        name: partial(write_table, df, folder, name) for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)
