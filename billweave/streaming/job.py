"""Base classes and helpers for streaming jobs: exactly-once output and deduplication of arbitrarily late data."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType

from billweave.functions.numbers import canonicalize_double
from billweave.session import session_settings, get_shuffle_partitions
from billweave.sources.commits import Commit, CommitLog
from billweave.sources.paths import join_path

# State grows with the number of distinct rows, so use RocksDB to keep it on disk instead of the heap.
# Changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so query starts must be serialized across threads.
_QUERY_START_LOCK = Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of raw rows, emitting each row on first arrival.

    No watermark is used because the feeds have no ingestion timestamp and duplicates can arrive years
    apart. The state store compares bytes, so doubles are first canonicalized to one bit pattern per value.
    """
    double_cols = [
        field.name
        for field in stream_df.schema
        if isinstance(field.dataType, DoubleType)
    ]
    return drop_local_duplicates(
        stream_df.withColumns({name: canonicalize_double(name) for name in double_cols})
    ).dropDuplicates()


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would shuffle all duplicates of
    a row to a single task, even if they make up a third of the feed.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one directory.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it processes
    the available data and terminates. Restarting with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, out_dir: str, interval: str | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the query on the given raw input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", join_path(self.out_dir, "checkpoint")
        )
        with _QUERY_START_LOCK, session_settings(
            self.spark, _get_state_store_settings(self.spark)
        ):
            return writer.trigger(**self._trigger).start()


class UpsertJob(StreamJob):
    """A streaming job that publishes each micro-batch's changes as one commit, numbered by batch ID."""

    @property
    def log(self) -> CommitLog:
        """The commit log for the job's tables."""
        return CommitLog(self.spark, self.out_dir)

    @abstractmethod
    def _write(self, commit: Commit, batch_df: DataFrame) -> None:
        """Write a micro-batch's changes to the commit. A batch from a stateful stream must be read only once."""

    def _launch_upserts(self, stream_df: DataFrame, output_mode: str) -> StreamingQuery:
        return self._launch(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(self._commit)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        last_published_id = self.log.next_number() - 1
        if batch_id < last_published_id:
            raise RuntimeError(
                f"The checkpoint in {self.out_dir} is behind the tables; start in a new folder"
            )
        if batch_id == last_published_id:
            # Replay of a batch published just before shutdown. It must still run so Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
            return
        commit = self.log.begin(batch_id)
        self._write(commit, batch_df)
        commit.publish()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Each shuffle partition opens a store, so local mode caps them at the core count."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and get_shuffle_partitions(spark) > sc.defaultParallelism
    ):
        return STATE_STORE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    return STATE_STORE_SETTINGS
