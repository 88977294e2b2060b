"""Deduplicate passages by hashing sliding windows of sentences, keeping the first occurrence."""

import re
from dataclasses import astuple, dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct
from xxhash import xxh3_128_digest

from billweave.llm.batches import Batches, decode, map_batches, iter_text_slices
from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_id,
    document_key,
    repartition_if_small,
    store,
    text_or_empty,
)
from billweave.llm.spans import (
    SPANS_SCHEMA,
    merged_spans,
    read_spans,
    spans_column,
    remove_spans,
)
from billweave.operators.joins import join_skewed
from billweave.sources.scratch import discard, frees_scratch

# Terminal punctuation with any closing quotes and trailing whitespace, a full-width terminator, or a line break.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？\n]\s*""")
_WORD = re.compile(r"[^\s。！？]+[。！？]?|[。！？]")

_SPAN_HASHES_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, begin bigint, end bigint, hash bigint, second_hash int"
)
_RESULT_SCHEMA = f"doc_id bigint, n_chars bigint, n_removed bigint, spans {SPANS_SCHEMA}, text string"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for when consecutive sentences form a span for deduplication.

    A span needs at least ``sentences`` sentences and, to avoid chance matches, ``min_words`` words. Any run
    of sentences with ``long_words`` words also qualifies, so a passage of two long sentences is not missed.

    A passage of ``passage_words`` words may contain no such span if it lacks punctuation or starts and ends
    inside long sentences. Word runs (n-grams) are the fallback there, so no duplicate passage remains intact.
    """

    sentences: int = 3
    min_words: int = 12
    long_words: int = 25
    passage_words: int = 51

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("A span needs at least one sentence and one word")

    @property
    def run_words(self) -> int:
        """Number of words in a fallback run. The rest of the passage length allows its start position to vary."""
        return max(self.passage_words * 4 // 5, 1)


@frees_scratch
def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence covered by a span that duplicates an earlier one.

    Occurrences are ordered by document ID, then by position in the document. Sentences end at terminal
    punctuation or a line break and are compared by their words. If a long sentence only partly overlaps
    an earlier passage, only words in the overlap are removed. Nothing is removed from null, empty or
    short texts. Duplicate rows are treated as one document and all get the same result.

    Returns one row per input row with ``doc_id``, ``n_chars``, ``n_removed``, the removed ``spans``
    (``begin`` and ``end`` character offsets) and the remaining ``text``.
    """
    texts = repartition_if_small(
        docs.select(document_id(), *document_key(), text_or_empty())
    )
    spans = store(map_batches(texts, _hash_spans, _SPAN_HASHES_SCHEMA, rule=rule))
    # Most spans are unique, and counting by hash alone filters them out cheaply.
    duplicate_hashes = store(
        spans.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_spans = store(join_skewed(spans, duplicate_hashes, "hash", "left_semi"))
    discard(spans, duplicate_hashes)

    hash_columns = ["hash", "second_hash"]
    position = struct(*DOC_KEY_COLUMNS, "begin")
    first_occurrences = candidate_spans.groupBy(*hash_columns).agg(
        F.min(position).alias("first")
    )
    duplicate_spans = join_skewed(
        candidate_spans, first_occurrences, hash_columns
    ).filter(position != col("first"))
    removals = store(
        duplicate_spans.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set(struct("begin", "end")).alias("spans")
        )
    )
    return map_batches(
        texts.join(removals, DOC_KEY_COLUMNS, "left").drop(*DOC_KEY_COLUMNS),
        _cut_sentences,
        _RESULT_SCHEMA,
    )


def split_sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Return (begin, end, words) for each non-blank sentence. The end offset includes trailing whitespace."""
    terminators = _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
    boundaries = [0, *map(re.Match.end, terminators), len(text)]
    return [
        (begin, end, words)
        for begin, end in zip(boundaries, boundaries[1:])
        if (words := text[begin:end].split())
    ]


def _hash_spans(batches: Batches, rule: SpanRule) -> Batches:
    """Emit one row of hashes per span, with ``begin`` and ``end`` as word offsets into its document."""
    for batch, texts in iter_text_slices(batches):
        sentence_counts, word_counts, lines = [], [], []
        for text in texts:
            sentences = [words for _, _, words in split_sentences(decode(text))]
            sentence_counts.append(len(sentences))
            word_counts += map(len, sentences)
            lines += map(" ".join, sentences)
        # Normalise to one sentence per line, with a single separator byte after each word.
        content, word_counts = "\n".join([*lines, ""]).encode(), np.array(
            word_counts, np.int64
        )
        content_bytes = np.frombuffer(content, np.uint8)
        byte_offsets = np.append(
            0,
            np.flatnonzero((content_bytes == ord(" ")) | (content_bytes == ord("\n")))
            + 1,
        )
        doc_indices = np.repeat(np.arange(len(batch)), sentence_counts).repeat(
            word_counts
        )

        spans = _shortest_spans(word_counts, doc_indices, rule)
        word_runs = _select_word_runs(content, doc_indices, spans, rule)
        digests = [
            xxh3_128_digest(content[begin : end - 1], seed)
            for seed, ranges in enumerate([spans, word_runs])
            for begin, end in zip(*byte_offsets[ranges].tolist())
        ]
        hashes, (starts, ends) = np.frombuffer(b"".join(digests), np.int64), np.hstack(
            [spans, word_runs]
        )
        doc_starts = doc_indices.searchsorted(np.arange(len(batch)))[
            doc_indices[starts]
        ]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices[starts])
                    for name in DOC_KEY_COLUMNS
                },
                "begin": starts - doc_starts,
                "end": ends - doc_starts,
                "hash": hashes[::2],
                "second_hash": hashes[1::2].astype(np.int32),
            }
        )


def _shortest_spans(
    word_counts: np.ndarray, doc_indices: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the shortest spans starting or ending at each sentence, as start and exclusive end word offsets.

    Every sentence of a longer span is covered by one of these spans inside it, so longer spans need no hash.
    """
    word_offsets = np.append(0, np.cumsum(word_counts))
    boundaries = np.arange(len(word_offsets))
    forward_ends = np.minimum(
        np.maximum(
            boundaries + rule.sentences,
            word_offsets.searchsorted(word_offsets + rule.min_words),
        ),
        word_offsets.searchsorted(word_offsets + rule.long_words),
    )
    backward_starts = np.maximum(
        np.minimum(
            boundaries - rule.sentences,
            word_offsets.searchsorted(word_offsets - rule.min_words, "right") - 1,
        ),
        word_offsets.searchsorted(word_offsets - rule.long_words, "right") - 1,
    )
    forward_mask = forward_ends < len(boundaries)
    backward_mask = (backward_starts >= 0) & (
        forward_ends[backward_starts] != boundaries
    )
    starts = np.append(boundaries[forward_mask], backward_starts[backward_mask])
    ends = np.append(forward_ends[forward_mask], boundaries[backward_mask])
    starts = word_offsets[starts]
    ends = word_offsets[ends]
    return np.array([starts, ends])[:, doc_indices[starts] == doc_indices[ends - 1]]


def _select_word_runs(
    content: bytes, doc_indices: np.ndarray, spans: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Select one word run per passage, skipping runs that contain a span. The result has the same layout as ``spans``.

    Each run starts at the candidate word with the smallest checksum, so every occurrence of a passage
    selects the same run and overlapping passages usually share one (Schleimer, Wilkerson and Aiken,
    "Winnowing", 2003).
    """
    num_passages = max(len(doc_indices) - rule.passage_words + 1, 0)
    max_shift = rule.passage_words - rule.run_words
    ranks = np.fromiter(map(crc32, content.split()), np.uint64) << 32 | np.arange(
        len(doc_indices), dtype=np.uint64
    )
    min_ranks = reduce(
        np.minimum,
        (ranks[shift : shift + num_passages] for shift in range(max_shift + 1)),
    )
    is_selected = np.zeros(len(doc_indices), bool)
    is_selected[
        min_ranks[
            doc_indices[:num_passages] == doc_indices[len(doc_indices) - num_passages :]
        ].astype(np.uint32)
    ] = True
    starts = np.flatnonzero(is_selected)

    # For each word, find the earliest end of any span that starts at or after it.
    earliest_ends = np.full(len(doc_indices) + 1, len(doc_indices))
    np.minimum.at(earliest_ends, *spans)
    earliest_ends = np.minimum.accumulate(earliest_ends[::-1])[::-1]
    starts = starts[earliest_ends[starts + 1] >= starts + rule.run_words]
    return np.array([starts, starts + rule.run_words])


def _to_character_spans(text: str, spans: np.ndarray) -> np.ndarray:
    """Convert word offsets to character offsets. Whitespace belongs to the preceding word, or to the first if leading."""
    if not len(spans):
        return spans
    starts = np.fromiter(map(re.Match.start, _WORD.finditer(text)), np.int64)
    return np.concatenate([[0], starts[1:], [len(text)]])[spans]


def _cut_sentences(batches: Batches) -> Batches:
    for batch, encoded_texts in iter_text_slices(batches):
        texts = [decode(text) for text in encoded_texts]
        spans = list(
            map(
                _to_character_spans,
                texts,
                map(merged_spans, read_spans(batch["spans"])),
            )
        )
        deduped_texts = [
            remove_spans(text, doc_spans) for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(deduped_text)
                    for text, deduped_text in zip(texts, deduped_texts)
                ],
                "spans": spans_column(spans),
                "text": pa.array(deduped_texts, pa.string()),
            }
        )
