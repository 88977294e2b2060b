"""Pack documents into training sequences using the Karmarkar-Karp largest differencing method.

Packing needs no shuffle: each partition tokenizes its documents and packs them in groups of bounded size.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from billweave.llm.batches import Batches, list_column, map_batches, iter_text_slices
from billweave.llm.corpus import (
    document_id,
    group_key,
    repartition_if_small,
    text_or_empty,
)
from billweave.llm.tokenizing import Vocabulary, checksum

_PIECE_FIELDS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "offset",
    "row_id",
]
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_PIECE_SCHEMA = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
_SEQUENCES_SCHEMA = (
    f"sequence_id bigint, token_ids array<int>, pieces array<struct<{_PIECE_SCHEMA}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing groups of about ``group_tokens`` tokens into sequences of at most ``capacity``.

    A document shorter than a sequence is split only if keeping documents whole would require more
    padding than the ``max_padding`` fraction of the group's sequences plus one extra sequence.
    """

    capacity: int = 2048
    max_padding: float = 0.01
    group_tokens: int = 1 << 20

    def __post_init__(self):
        if self.capacity < 1 or not 0 < self.max_padding < 1:
            raise ValueError(
                "capacity must be positive, and max_padding between 0 and 1"
            )


class Piece(NamedTuple):
    """A document slice of ``length`` tokens from ``start``; ``document`` is the document's index in its group."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """The pieces assigned to one sequence, with their total token count as ``load``."""

    load: int
    pieces: tuple[Piece, ...]


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack each token into exactly one sequence. Null or empty text yields only the end token.

    Returns one row per sequence with a unique ``sequence_id``, unpadded ``token_ids`` and ordered ``pieces``.
    Each piece has ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``offset`` in the sequence, and ``row_id``. Duplicate rows are all packed and get distinct row IDs.
    A partition's output does not depend on its row order, so task retries are safe.
    """
    texts = repartition_if_small(
        docs.select(document_id(), text_or_empty())
    ).sortWithinPartitions(group_key("doc_id", "text"))
    return map_batches(
        texts,
        _pack_partition,
        _SEQUENCES_SCHEMA,
        vocabulary=vocabulary,
        packing=packing,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    metadata_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    ]
    return pieces.selectExpr(
        *metadata_columns, "slice(token_ids, int(offset) + 1, int(length)) AS token_ids"
    )


def pack_lengths(lengths: list[int], packing: PackingConfig) -> list[Window]:
    """Pack documents of the given lengths into windows, first splitting full windows off long documents.

    The remainders are balanced across the minimum number of windows, adding windows while any overflow.
    Once the padding limit is reached, the remaining overflow is trimmed and redistributed.
    """
    capacity = packing.capacity
    full_windows = []
    pieces = []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_windows += [
            Window(capacity, (Piece(capacity, doc_index, start),))
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            pieces.append(Piece(remainder, doc_index, length - remainder))
    min_windows = sum(piece.length for piece in pieces) / capacity
    num_windows = math.ceil(min_windows)
    max_windows = math.ceil(min_windows / (1 - packing.max_padding))
    windows = balance_pieces(pieces, num_windows)
    while overflow := sum(max(window.load - capacity, 0) for window in windows):
        if num_windows < max_windows:
            num_windows = min(num_windows + math.ceil(overflow / capacity), max_windows)
            windows = balance_pieces(pieces, num_windows)
        else:
            trimmed, overflow_pieces = zip(
                *[_trim_window(window, capacity) for window in windows]
            )
            windows = balance_pieces(
                list(chain(*overflow_pieces)), num_windows, sorted(trimmed)
            )
    return full_windows + windows


def balance_pieces(
    pieces: list[Piece], num_windows: int, initial_windows: list[Window] | None = None
) -> list[Window]:
    """Distribute pieces across at most ``num_windows`` windows of nearly equal load, sorted by ascending load.

    Each piece starts as a partial partition whose other windows are empty and not stored.
    ``initial_windows``, if given, is an additional partition. The two most unbalanced partitions are
    repeatedly merged, pairing their windows in opposite load order, until one remains.
    """

    def make_heap_entry(index: int, windows: list[Window]) -> tuple:
        imbalance = windows[-1].load - (
            windows[0].load if len(windows) == num_windows else 0
        )
        return -imbalance, index, windows

    partitions = [[Window(piece.length, (piece,))] for piece in pieces] + (
        [initial_windows] if initial_windows else []
    )
    heap = sorted(
        make_heap_entry(index, windows) for index, windows in enumerate(partitions)
    )
    while len(heap) > 1:
        (_, index, windows), (_, _, other_windows) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The fullest windows pair with implicit empty ones, so only the least loaded on each side need merging.
        num_pairs = max(len(windows) + len(other_windows) - num_windows, 0)
        pairs = zip(windows[:num_pairs], reversed(other_windows[:num_pairs]))
        other_windows[:num_pairs] = [
            Window(left.load + right.load, left.pieces + right.pieces)
            for left, right in pairs
        ]
        del windows[:num_pairs]
        for window in other_windows:
            insort(windows, window)
        heapq.heappush(heap, make_heap_entry(index, windows))
    return heap[0][2] if heap else []


def _trim_window(window: Window, capacity: int) -> tuple[Window, list[Piece]]:
    """Return the window trimmed to capacity and its overflow: the shortest pieces and the tail of at most one more."""
    retained_pieces = []
    overflow_pieces = []
    remaining_capacity = capacity
    for piece in sorted(window.pieces, reverse=True):
        retained_length = min(piece.length, remaining_capacity)
        if retained_length:
            retained_pieces.append(piece._replace(length=retained_length))
        if retained_length < piece.length:
            overflow_pieces.append(
                Piece(
                    piece.length - retained_length,
                    piece.document,
                    piece.start + retained_length,
                )
            )
        remaining_capacity -= retained_length
    return (
        Window(capacity - remaining_capacity, tuple(retained_pieces)),
        overflow_pieces,
    )


def _pack_partition(
    batches: Batches, vocabulary: Vocabulary, packing: PackingConfig
) -> Batches:
    next_sequence_id = next_row_id = TaskContext.get().partitionId() << 33
    for doc_ids, documents in _iter_tokenized_groups(
        batches, vocabulary, packing.group_tokens
    ):
        sequences, sequence_metadata = [], []
        for window in pack_lengths(
            [len(token_ids) for token_ids in documents], packing
        ):
            token_slices, piece_metadata, offset = [], [], 0
            for length, doc_index, start in window.pieces:
                token_ids = documents[doc_index]
                token_slices.append(token_ids[start : start + length])
                row_id = next_row_id + doc_index
                piece_metadata.append(
                    (
                        doc_ids[doc_index],
                        start,
                        length,
                        checksum(token_slices[-1]),
                        len(token_ids),
                        offset,
                        row_id,
                    )
                )
                offset += length
            sequences.append(np.concatenate(token_slices))
            sequence_metadata.append(piece_metadata)
        yield pa.record_batch(
            {
                "sequence_id": next_sequence_id + np.arange(len(sequences)),
                "token_ids": list_column(sequences),
                "pieces": pa.array(sequence_metadata, _PIECES_TYPE),
            }
        )
        next_sequence_id = next_sequence_id + len(sequences)
        next_row_id = next_row_id + len(documents)


def _iter_tokenized_groups(
    batches: Batches, vocabulary: Vocabulary, group_tokens: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield doc IDs and token IDs for groups of consecutive documents. A minimum size per document covers its overhead."""
    doc_ids, documents, group_size = [], [], 0
    for batch, texts in iter_text_slices(batches):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(texts)
        ):
            doc_ids.append(doc_id)
            documents.append(token_ids)
            group_size += max(len(token_ids), 64)
            if group_size >= group_tokens:
                yield doc_ids, documents
                doc_ids, documents, group_size = [], [], 0
    if documents:
        yield doc_ids, documents
