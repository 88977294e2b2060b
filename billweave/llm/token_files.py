"""Parquet storage for a tokenized corpus, with selective reads of documents, token ranges or metadata.

``<folder>/tokens`` has one row per document, sorted by ascending ``doc_id`` across files, with
``doc_id``, ``shard``, the shard-relative offsets ``token_begin`` and ``token_end``, and the
``token_ids`` array. Row groups and pages are kept small and all columns have page indexes, so a filter
on the sorted columns reads only a few pages of ids, and a query without ``token_ids`` reads none.
``<folder>/shards`` holds each shard's offset in the global token stream and is written last.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from billweave.llm.batches import Batches, list_column, map_batches, iter_text_slices
from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_id,
    document_key,
    text_or_empty,
)
from billweave.llm.tokenizing import Vocabulary, with_checksum
from billweave.session import session_settings
from billweave.sources.paths import join_path
from billweave.sources.scratch import materialize

_TOKENS_SCHEMA = "doc_id bigint, shard bigint, token_begin bigint, token_end bigint, token_ids array<int>"
_SHARDS_SCHEMA = (
    "shard bigint, documents bigint, shard_tokens bigint, shard_start bigint"
)

_DOCUMENTS_PER_BATCH = 64
_IDS_PER_BATCH = 1 << 20
_ARROW_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenFileConfig:
    """Parquet encoding settings for token files.

    A page, the smallest unit a reader decodes, ends when it reaches ``page_bytes`` or ``page_documents``.
    ``encoding`` (``dictionary`` or ``delta``) applies to the token ids. Other columns are always delta encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer. The v2 writer delta encodes non-dictionary integer columns."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; use 'dictionary' or 'delta'"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A reader for a directory written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the tokenized documents. Filter on ``doc_id`` to avoid a full scan."""
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(
            join_path(self.folder, "tokens")
        )

    def shards(self) -> DataFrame:
        """Read shard metadata: ``shard``, ``documents``, ``shard_tokens`` and the global offset ``shard_start``."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(
            join_path(self.folder, "shards")
        )

    def located(self, df: DataFrame) -> DataFrame:
        """Replace shard-relative offsets with the global ``start`` offset and ``n_tokens``.

        This performs a join, so drop or reduce ``token_ids`` first.
        """
        start = col("shard_start") + col("token_begin")
        length = col("token_end") - col("token_begin")
        other_columns = df.drop("shard", "token_begin", "token_end").columns
        return df.join(self.shards(), "shard").select(
            *other_columns, start.alias("start"), length.alias("n_tokens")
        )

    def index(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``n_tokens`` without reading any token ids."""
        return self.located(self.documents().drop("token_ids"))

    def reading(self) -> AbstractContextManager[None]:
        """Return a context manager that limits batch sizes for actions that read many token ids.

        Each task decodes up to about a million ids at a time, or a single document if it is longer.
        """
        max_tokens = (
            self.documents()
            .agg(F.max(col("token_end") - col("token_begin")))
            .first()[0]
        )
        return _limit_batch_size(
            self.spark,
            min(max(_IDS_PER_BATCH // (max_tokens or 1), 1), _DOCUMENTS_PER_BATCH),
        )

    def checksums(self) -> DataFrame:
        """Eagerly read all token ids and return ``doc_id``, ``ids_crc32``, ``start`` and ``n_tokens`` per document."""
        with self.reading():
            return self.located(materialize(with_checksum(self.documents())))

    def token_range(self, begin: int, end: int) -> DataFrame:
        """Read the global token range [``begin``, ``end``) as ``doc_id``, ``start`` and ``token_ids`` per document."""
        overlapping_shards = self.shards().filter(
            f"shard_start < {end:d} AND shard_start + shard_tokens > {begin:d}"
        )
        bounds = [
            coalesce(agg_fn(name), lit(-1))
            for agg_fn in (F.min, F.max)
            for name in ("shard", "shard_start")
        ]
        first, first_start, last, last_start = overlapping_shards.agg(*bounds).first()
        overlapping_docs = self.documents().filter(
            (
                (col("shard") > first)
                | ((col("shard") == first) & (col("token_end") > begin - first_start))
            )
            & (
                (col("shard") < last)
                | ((col("shard") == last) & (col("token_begin") < end - last_start))
            )
            & lit(begin < end)
        )
        start = greatest("start", lit(begin))
        stop = least(col("start") + col("n_tokens"), lit(end))
        token_ids = F.slice(
            "token_ids",
            (start - col("start") + 1).cast("int"),
            (stop - start).cast("int"),
        )
        return self.located(overlapping_docs).select(
            "doc_id", start.alias("start"), token_ids.alias("token_ids")
        )


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    config: TokenFileConfig = TokenFileConfig(),
) -> TokenFiles:
    """Tokenize every row and write the ids to ``folder``, which must not already contain token files.

    Existing files are never overwritten. A null or empty text is encoded as just the end-of-document
    id. Rows with duplicate ids are all written in a deterministic order, and null ids sort last. An
    empty input produces files with no rows.
    """
    files = TokenFiles(docs.sparkSession, folder)
    texts = docs.select(document_id(), *document_key(), text_or_empty())
    sorted_texts = texts.repartitionByRange(*DOC_KEY_COLUMNS).sortWithinPartitions(
        *DOC_KEY_COLUMNS
    )
    encoded = map_batches(
        sorted_texts, _encode_shard, _TOKENS_SCHEMA, vocabulary=vocabulary
    )
    with _limit_batch_size(files.spark, _DOCUMENTS_PER_BATCH):
        encoded.write.options(**config.writer_options()).parquet(
            join_path(folder, "tokens")
        )

    # The unpartitioned window is safe because it processes only one row per file.
    totals = [count("*").alias("documents"), F.max("token_end").alias("shard_tokens")]
    shard_sizes = files.documents().groupBy("shard").agg(*totals)
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(
        join_path(folder, "shards")
    )
    return files


def _limit_batch_size(
    spark: SparkSession, docs_per_batch: int
) -> AbstractContextManager[None]:
    """Return a context manager that caps the Parquet reader and Arrow batch sizes.

    Spark's default of thousands of rows per batch suits short rows, but uses hundreds of MB per task
    when each row is a document.
    """
    limits = {
        "spark.sql.parquet.columnarReaderBatchSize": str(docs_per_batch),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_ARROW_BATCH_BYTES),
    }
    return session_settings(spark, limits)


def _encode_shard(batches: Batches, vocabulary: Vocabulary) -> Batches:
    tokens_written = 0
    for batch, texts in iter_text_slices(batches):
        token_ids = list_column(vocabulary.encode(texts))
        offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
        tokens_written = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId()),
                "token_begin": offsets[:-1],
                "token_end": offsets[1:],
                "token_ids": token_ids,
            }
        )
