"""Hash-bucket a stream's history by client, so each batch can skip most data for other clients.

Rows are stored sorted by bucket. Bucket filters are pushed down to the Parquet reader, which skips
non-matching row groups and pages. Unlike partitioning by bucket, this does not create small files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

NUM_BUCKETS = 1024


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a ``bucket`` column by hashing ``customer_name``."""
    return df.withColumn(
        "bucket", pmod(xxhash64("customer_name"), lit(NUM_BUCKETS)).cast("int")
    )


def cluster_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance and sort by bucket before writing. Adaptive execution splits skewed buckets across tasks."""
    return df.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def filter_to_batch_buckets(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the history to the buckets in the batch. Collects at most ``NUM_BUCKETS`` IDs to the driver."""
    bucket_ids = batch.agg(collect_set("bucket")).first()[0]
    return history.filter(f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
