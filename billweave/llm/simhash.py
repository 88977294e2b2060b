"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance."""

import re
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from billweave.llm.batches import SLICE_BYTES, Batches, map_batches, iter_text_slices
from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    filter_documents_by_key,
    document_id,
    document_key,
    repartition_if_small,
    store,
    text_or_empty,
)
from billweave.llm.pigeonhole import SearchConfig, hamming_links
from billweave.operators.components import connected_components
from billweave.operators.joins import join_skewed
from billweave.sources.scratch import frees_scratch

SEED = 42

_SPACE = re.compile(rb"\s|\Z")


@frees_scratch
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Null texts and texts with no words get fingerprint zero and are linked like any other.
    Fingerprints are deduplicated before the search, so each one is searched only once.

    Returns one row per input row with ``doc_id``, the hex ``fingerprint``, ``component_id`` (the
    component's smallest id), ``kept`` (true for the component's first document, including any
    duplicate rows of it), and ``DOC_KEY_COLUMNS``.
    """
    texts = repartition_if_small(
        docs.select(document_id(), *document_key(), text_or_empty())
    )
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, fingerprint bigint"
    hashed_docs = store(
        map_batches(texts, _fingerprints, schema, shingle_words=shingle_words)
    )
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )

    edges = hamming_links(fingerprints.select("fingerprint"), max_distance, search)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    leaders = (
        components.join(fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    with_leaders = fingerprints.join(
        join_skewed(components, leaders, "component"), "fingerprint", "left"
    )
    representatives = with_leaders.select(
        "fingerprint", coalesce("leader", "first").alias("first")
    )
    return join_skewed(hashed_docs, representatives, "fingerprint").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (struct(*DOC_KEY_COLUMNS, "doc_id") == col("first")).alias("kept"),
        *DOC_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document of each ``near_duplicates`` cluster, with all its columns."""
    return filter_documents_by_key(
        docs,
        near_duplicates(docs, shingle_words, max_distance).filter("kept"),
        once=True,
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Repeated shingles count every time. ASCII letters are lowercased and words are joined by a single
    space. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    bit_counts, num_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        end = _SPACE.search(text, start + SLICE_BYTES).start()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        shingles = zip(
            *[islice(words, offset, None) for offset in range(shingle_words)]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles = num_shingles + len(hashes)
        start = end
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.uint64)[0])


def _fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch, texts in iter_text_slices(batches):
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )
