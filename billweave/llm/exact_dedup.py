"""Exact deduplication using counting quotient filters, with byte-level verification.

Each partition counts short text fingerprints in one filter per fingerprint range. Only the filters
are shuffled, and they are merged losslessly per range. A text whose fingerprint occurs once is
unique; the remaining candidates are grouped by their bytes to rule out hash collisions.
"""

from collections.abc import Iterable
from dataclasses import asdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from billweave.llm.batches import Batches, map_batches
from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    filter_documents_by_key,
    document_id,
    document_key,
    repartition_if_small,
    store,
    text_or_empty,
)
from billweave.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.scratch import frees_scratch, materialize_counted

# DuckDB equivalent of ``exact_duplicates``. Assumes that document ids are unique.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS characters,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised ORDER BY characters DESC, doc_id)
"""


@frees_scratch
def exact_duplicates(
    docs: DataFrame, spare_bits: int = 10, shard_documents: int = 1 << 20
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Exactly one row per group is marked ``kept``, even if the input has duplicate rows: the one with
    the most characters in its original text, with ties broken by smallest id. Null, empty and blank
    texts form one group.

    Fingerprints use ``spare_bits`` more bits than are needed to index the documents, so the false
    positive rate is at most 1 in ``2 ** spare_bits``. Each merged filter covers about
    ``shard_documents`` documents. Neither parameter affects the result.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and ``DOC_KEY_COLUMNS``.
    """
    normalised_df = repartition_if_small(
        docs.select(document_id(), *document_key(), text_or_empty())
    ).select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        length("text").alias("characters"),
        regexp_replace("text", f"[{WHITESPACE}]+", "")
        .cast("binary")
        .alias("normalised"),
    )
    hashes_df, num_docs = materialize_counted(
        normalised_df.select(xxhash64("normalised").alias("hash"))
    )
    num_shards = max(
        num_docs // shard_documents, docs.sparkSession.sparkContext.defaultParallelism
    )
    bits = min(max(num_docs.bit_length() + spare_bits, num_shards.bit_length() + 2), 62)
    fingerprints_df = hashes_df.select(_fingerprint(col("hash"), bits))
    duplicate_fingerprints_df = store(
        _find_duplicate_fingerprints(fingerprints_df, bits, num_shards.bit_length())
    )

    normalised_df = normalised_df.select(
        "*", _fingerprint(xxhash64("normalised"), bits)
    )
    flagged_df = join_skewed(
        normalised_df, duplicate_fingerprints_df, "fingerprint", "left"
    )
    flagged_df = store(
        flagged_df.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "characters",
            monotonically_increasing_id().alias("row"),
            sha2("normalised", 256).alias("text_sha256"),
            isnotnull("copies").alias("suspect"),
            when(isnotnull("copies"), col("normalised")).alias("normalised"),
        )
    )
    candidates_df = flagged_df.filter("suspect")
    verified_df = join_skewed(
        candidates_df.drop("normalised"),
        _verify_duplicate_groups(candidates_df),
        "text_sha256",
    )
    unique_df = flagged_df.filter("NOT suspect").selectExpr(
        "*", "doc_id AS keep_id", "row AS keep_row", "1L AS group_size"
    )
    return union_all([verified_df, unique_df.drop("normalised")]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row = keep_row AS kept",
        "text_sha256",
        *DOC_KEY_COLUMNS,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``exact_duplicates``, preserving all input columns."""
    return filter_documents_by_key(
        docs, exact_duplicates(docs).filter("kept"), once=True
    )


def _fingerprint(hash_col: Column, bits: int) -> Column:
    return shiftrightunsigned(hash_col, 64 - bits).alias("fingerprint")


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, bits: int, shard_bits: int
) -> DataFrame:
    """Find fingerprints that occur more than once. The high bits select the shard; its filters store the rest."""
    filters_df = map_batches(
        fingerprints_df,
        _build_filters,
        f"shard bigint, {FILTER_SCHEMA}",
        bits=bits - shard_bits,
    )
    sharded_df = filters_df.repartition(1 << shard_bits, "shard").sortWithinPartitions(
        "shard"
    )
    return map_batches(
        sharded_df,
        _merge_filters,
        "fingerprint bigint, copies bigint",
        bits=bits - shard_bits,
    )


def _build_filters(batches: Batches, bits: int) -> Batches:
    partition = np.concatenate(
        [np.empty(0, np.int64), *[batch["fingerprint"].to_numpy() for batch in batches]]
    )
    fingerprints, counts = np.unique(partition, return_counts=True)
    shards, starts = np.unique(fingerprints >> bits, return_index=True)
    for shard, start, end in zip(shards.tolist(), starts, [*starts[1:], len(counts)]):
        shard_filter = QuotientFilter.of(
            fingerprints[start:end] - (shard << bits), counts[start:end], bits
        )
        yield pa.RecordBatch.from_pylist([{"shard": shard, **asdict(shard_filter)}])


def _merge_filters(batches: Batches, bits: int) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, filter_rows in groupby(rows, lambda row: row.pop("shard")):
        fingerprints, counts = _merged(
            (QuotientFilter(**filter_row) for filter_row in filter_rows), bits
        ).items()
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[counts > 1] + (shard << bits),
                "copies": counts[counts > 1],
            }
        )


def _merged(filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
    """Merge filters, buffering them until they exceed the size of the merged filter to keep total work linear."""
    buffer, pending_bytes = [], 0
    for partial_filter in filters:
        buffer.append(partial_filter)
        pending_bytes += len(partial_filter.occupied)
        if pending_bytes > len(buffer[0].occupied):
            buffer = [QuotientFilter.merge(buffer, bits)]
            pending_bytes = 0
    return QuotientFilter.merge(buffer, bits)


def _verify_duplicate_groups(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by their normalised bytes and select the row to keep from each group.

    Partial aggregation combines duplicates before the shuffle. The digest is only a join key back to the rows.
    """
    canonical_row = F.min(
        struct(-col("characters"), *DOC_KEY_COLUMNS, "row", "doc_id")
    ).alias("best")
    groups_df = candidates_df.groupBy("text_sha256", "normalised").agg(
        canonical_row, count("*").alias("group_size")
    )
    collision_error = raise_error(
        concat(lit("Different texts have the SHA-256 digest "), "text_sha256")
    )
    return groups_df.groupBy("text_sha256").agg(
        F.min("best.doc_id").alias("keep_id"),
        when(count("*") == 1, F.min("best.row"))
        .otherwise(collision_error)
        .alias("keep_row"),
        F.min("group_size").alias("group_size"),
    )
