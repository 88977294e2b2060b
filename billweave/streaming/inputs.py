"""Read Parquet tables as streaming sources."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64

from billweave.sources.paths import create_marker, join_path, list_names
from billweave.sources.schemas import TABLE_SCHEMAS
from billweave.sources.tables import read_table, table_path

BACKFILL_BATCHES = 3
# Stopping a query loses the in-flight batch, so very large tables use more batches than requested.
MAX_FILES_PER_BATCH = 10_000

# By default, Spark silently skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the table's declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(folder)


def read_backfill_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream an existing table in roughly ``num_batches`` micro-batches to backfill a job.

    The table is streamed in place, so files added to it are picked up on the next run. A file cannot
    span micro-batches, so any file well above the target batch size on the first run is split once
    into chunks under ``<out_dir>/pieces``, which are read instead of the original.
    """
    df = read_table(spark, data_dir, table)
    chunks_dir = join_path(out_dir, "pieces")
    file_key = xxhash64(
        regexp_extract("_metadata.file_path", rf"/{table}\.parquet.*", 0)
    )
    split_file_keys = _split_large_files(
        df, file_key, table_path(chunks_dir, table), num_batches
    )
    # A glob pattern lets Spark stream the path whether it is a directory or a single file.
    source_stream = _read_stream_in_batches(
        spark, table_path(data_dir, f"{{{table}}}"), table, num_batches
    )
    chunk_stream = _read_stream_in_batches(
        spark, table_path(chunks_dir, table), table, num_batches
    )
    return source_stream.filter(~file_key.isin(split_file_keys)).union(chunk_stream)


def _split_large_files(
    df: DataFrame, file_key: Column, folder: str, num_batches: int
) -> list[int]:
    """Split oversized files into ``folder`` and return their keys. A single marker, written last, records the keys."""
    marker_dir = f"{folder}.cut"
    if not list_names(df.sparkSession, marker_dir):
        rows_per_batch = math.ceil(df.count() / num_batches)
        # Safe to collect: fewer than num_batches files can exceed this threshold.
        large_files = (
            df.groupBy(file_key.alias("key"))
            .count()
            .filter(col("count") > 1.25 * rows_per_batch)
            .collect()
        )
        keys = [file.key for file in large_files]
        df.filter(file_key.isin(keys)).write.option(
            "maxRecordsPerFile", rows_per_batch
        ).parquet(folder, "overwrite")
        create_marker(
            df.sparkSession, join_path(marker_dir, "_".join(["files", *map(str, keys)]))
        )
    return [
        int(key) for key in list_names(df.sparkSession, marker_dir)[0].split("_")[1:]
    ]


def _read_stream_in_batches(
    spark: SparkSession, path: str, table: str, num_batches: int
) -> DataFrame:
    file_count = len(spark.read.schema(TABLE_SCHEMAS[table]).parquet(path).inputFiles())
    return read_file_stream(
        spark,
        path,
        table,
        min(max(round(file_count / num_batches), 1), MAX_FILES_PER_BATCH),
    )
