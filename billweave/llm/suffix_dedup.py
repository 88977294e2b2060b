"""Exact substring deduplication using suffix arrays built by external induced sorting.

A *window* is a byte string of the minimum match length. To send equal windows to the same shard, each
is assigned an *anchor*: the position, among its first ``reach``, whose next eight bytes have the
smallest hash. The *core* is the bytes starting at the anchor that are guaranteed to fall inside the
window. Both depend only on the window's contents. Consecutive windows with the same anchor form a
*segment*.

Segments are partitioned by core after three reductions that preserve every match:

- Cores that occur once are dropped, as they have no repeated window. This step shuffles only hashes.
- Identical segments are counted and deduplicated, so a text with a billion copies costs one sort.
  All windows of a duplicated segment repeat, and it is sorted only if a different segment shares
  its core.
- Within a shard, each core is replaced by its eight-byte hash. The compacted segment is a *piece*.

Each shard is then suffix sorted, and windows are marked as repeated where adjacent suffixes have a
long enough common prefix. A skewed core with too many distinct segments for one shard, such as the
boundary of a boilerplate passage, is split by re-segmenting those segments with a shorter reach.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from xxhash import xxh3_64_intdigest

from billweave.llm.batches import Batches, map_batches, iter_text_slices
from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_id,
    document_key,
    repartition_if_small,
    store,
    text_or_empty,
)
from billweave.llm.induced_sorting import filter_suffixes, shift_right, sorted_suffixes
from billweave.llm.spans import (
    SPANS_SCHEMA,
    merged_spans,
    read_spans,
    spans_column,
    remove_spans,
)
from billweave.llm.spill import Spool, spooled_zeros
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.scratch import discard, frees_scratch

_HASH_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MIN_SHARD_BYTES = 1 << 16
_PIECES_PER_BATCH = 4096
_WINDOWS_PER_CHUNK = 1 << 16

_SEGMENTS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start int, windows int, anchor int, core bigint, content bigint"
)
_PIECES_SCHEMA = "core bigint, content bigint, recut boolean, text binary"
_RUNS_SCHEMA = "core bigint, content bigint, begin bigint, end bigint"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_SCHEMA}, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. None of them affects the result.

    Reach values are powers of two. A longer reach shuffles fewer hashes but leaves more bytes to sort,
    so texts are segmented with ``reach`` and the remaining candidates again with ``sort_reach``. Each
    shard holds about ``shard_bytes`` and at most ``max_variants`` segments per core. While sorting,
    any array or queue run larger than ``memory_bytes`` spills to disk.
    """

    reach: int = 128
    sort_reach: int = 64
    shard_bytes: int = 2 << 20
    max_variants: int = 4096
    memory_bytes: int = 8 << 20


@frees_scratch
def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as unmodified UTF-8 bytes. All occurrences are removed, including the first.
    They may overlap or fall within the same document, but never cross document boundaries. Duplicate
    rows count as separate occurrences. Nothing is removed from null, empty or too-short texts.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (``begin``, ``end``) and the ``kept`` bytes. Removing a span can split a multi-byte
    character, so ``kept`` may not be valid UTF-8.
    """
    if min_bytes < _HASH_BYTES:
        raise ValueError(f"min_bytes must be at least {_HASH_BYTES}")
    texts = repartition_if_small(
        docs.select(
            document_id(), *document_key(), text_or_empty().cast("binary").alias("text")
        )
    )
    byte_span = struct("begin", (col("end") + (min_bytes - 1)).alias("end"))
    runs = _find_repeated_windows(texts.drop("doc_id"), min_bytes, sharding)
    spans = store(
        runs.groupBy(*DOC_KEY_COLUMNS).agg(collect_list(byte_span).alias("spans"))
    )
    return map_batches(
        texts.join(spans, DOC_KEY_COLUMNS, "left").drop(*DOC_KEY_COLUMNS),
        _cut_spans,
        _RESULT_SCHEMA,
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return runs (``begin``, ``end``) of offsets where a repeated window starts, keyed by ``DOC_KEY_COLUMNS``."""
    reach = 1 << (min(sharding.reach, length - _HASH_BYTES + 1).bit_length() - 1)
    segments = store(
        map_batches(texts, _cut_segments, _SEGMENTS_SCHEMA, length=length, reach=reach)
    )
    shared_cores = segments.groupBy("core").count().filter("count > 1")
    candidates = store(join_skewed(segments, shared_cores, "core", "left_semi"))
    discard(segments)

    first_occurrence = F.min(
        struct(*DOC_KEY_COLUMNS, "start", "windows", "anchor")
    ).alias("example")
    variants = candidates.groupBy("core", "content").agg(
        count("*").alias("copies"), first_occurrence
    )
    variants = store(variants.select("core", "content", "copies", "example.*"))
    duplicate_runs = variants.filter("copies > 1").selectExpr(
        "core", "content", "0L AS begin", "bigint(windows) AS end"
    )

    max_variants = sharding.max_variants if reach <= sharding.sort_reach else 0
    pieces = store(_find_candidate_pieces(texts, variants, length, reach, max_variants))
    runs = union_all(
        [
            duplicate_runs,
            *_compare_pieces(
                pieces, reach - 1 + _HASH_BYTES, replace(sharding, reach=reach)
            ),
        ]
    )
    segment_runs = join_skewed(candidates, store(runs), ["core", "content"])
    return segment_runs.selectExpr(
        *DOC_KEY_COLUMNS, "start + begin AS begin", "start + end AS end"
    )


def _find_candidate_pieces(
    texts: DataFrame, variants: DataFrame, length: int, reach: int, max_variants: int
) -> DataFrame:
    """Return the compacted bytes of each segment that shares its core with a different segment."""
    shared_cores = variants.groupBy("core").count().filter("count > 1")
    candidates = join_skewed(
        variants,
        shared_cores.select("core", (col("count") > max_variants).alias("recut")),
        "core",
    )
    segment = struct("core", "content", "recut", "start", "windows", "anchor")
    doc_segments = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(segment).alias("segments")
    )
    return map_batches(
        join_skewed(texts, doc_segments, DOC_KEY_COLUMNS),
        _abridge_segments,
        _PIECES_SCHEMA,
        length=length,
        reach=reach,
    )


def _compare_pieces(
    pieces: DataFrame, length: int, sharding: ShardingConfig
) -> Iterator[DataFrame]:
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    for needs_split, size in (
        pieces.groupBy("recut").agg(F.sum(F.length("text"))).collect()
    ):
        subset = pieces.filter(col("recut") == needs_split).drop("recut")
        if needs_split:
            # The recursion terminates: at a reach of 1, a core is a whole window and has no variants.
            reach = (
                sharding.sort_reach
                if sharding.reach > sharding.sort_reach
                else max(sharding.reach // 8, 1)
            )
            finer_sharding = replace(sharding, reach=reach)
            yield _find_repeated_windows(
                subset.toDF(*DOC_KEY_COLUMNS, "text"), length, finer_sharding
            ).toDF("core", "content", "begin", "end")
        else:
            num_shards = max(
                math.ceil(size / sharding.shard_bytes),
                min(parallelism, math.ceil(size / _MIN_SHARD_BYTES)),
            )
            shards = subset.repartition(num_shards, "core")
            yield map_batches(
                shards,
                _sort_shard,
                _RUNS_SCHEMA,
                length=length,
                memory_bytes=sharding.memory_bytes,
            )


def _cut_segments(batches: Batches, length: int, reach: int) -> Batches:
    core_bytes = length - reach + 1
    for batch, texts in iter_text_slices(batches):
        offsets_per_text = [_segment_offsets(text, length, reach) for text in texts]
        core_hashes, content_hashes = [], []
        for text, (starts, ends, anchors) in zip(
            texts, map(np.ndarray.tolist, offsets_per_text)
        ):
            core_hashes += [
                xxh3_64_intdigest(text[anchor : anchor + core_bytes])
                for anchor in anchors
            ]
            content_hashes += [
                xxh3_64_intdigest(text[start : end + length - 1])
                for start, end in zip(starts, ends)
            ]
        starts, ends, anchors = np.concatenate(offsets_per_text, axis=1)
        row_indices = np.repeat(
            np.arange(len(batch)), [offsets.shape[1] for offsets in offsets_per_text]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS},
                "start": starts,
                "windows": ends - starts,
                "anchor": anchors - starts,
                "core": np.array(core_hashes, np.uint64).view(np.int64),
                "content": np.array(content_hashes, np.uint64).view(np.int64),
            }
        )


def _segment_offsets(text: bytes, length: int, reach: int) -> np.ndarray:
    """Return a (3, n) array of offsets: each segment's first window, end window (exclusive) and anchor."""
    offsets = [np.empty((3, 0), np.int32)]
    for chunk_start in range(0, len(text) - length + 1, _WINDOWS_PER_CHUNK):
        num_windows = min(len(text) - length + 1 - chunk_start, _WINDOWS_PER_CHUNK)
        min_hashes = (
            np.ndarray(num_windows + reach - 1, "<u8", text, chunk_start, strides=(1,))
            * _HASH_MULTIPLIER
        )
        min_hashes &= ~_LOW_32_BITS_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        for level in range(reach.bit_length() - 1):
            min_hashes = np.minimum(
                min_hashes[: -(1 << level)], min_hashes[1 << level :]
            )
        ends = np.append(
            np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, num_windows
        )
        offsets.append(
            chunk_start
            + np.array(
                [shift_right(ends, 0), ends, min_hashes[ends - 1] & _LOW_32_BITS_MASK],
                np.int32,
            )
        )
    return np.concatenate(offsets, axis=1)


def _abridge_segments(batches: Batches, length: int, reach: int) -> Batches:
    for batch, texts in iter_text_slices(batches):
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        row_indices = np.repeat(
            np.arange(len(batch)), batch["segments"].value_lengths()
        ).tolist()
        fields = [
            segments[name].to_numpy().tolist()
            for name in ("core", "start", "windows", "anchor")
        ]
        pieces = [
            texts[row_index][start : start + anchor]
            + core_hash.to_bytes(_HASH_BYTES, "little", signed=True)
            + texts[row_index][
                start + anchor + length - reach + 1 : start + num_windows + length - 1
            ]
            for row_index, core_hash, start, num_windows, anchor in zip(
                row_indices, *fields
            )
        ]
        yield segments.select(["core", "content", "recut"]).append_column(
            "text", pa.array(pieces, pa.binary())
        )


def _sort_shard(batches: Batches, length: int, memory_bytes: int) -> Batches:
    """Suffix sort one partition's concatenated pieces and yield the runs of repeated windows in each piece."""
    shard, is_window_start, pieces = _spool_shard(batches, length, memory_bytes)
    is_repeated = spooled_zeros(len(shard), np.int8, memory_bytes)
    prev_position = 0
    for positions, lcp_lengths in filter_suffixes(
        sorted_suffixes(shard, 256, memory_bytes), is_window_start.take
    ):
        is_match = lcp_lengths >= length
        is_repeated[positions[is_match]] = is_repeated[
            shift_right(positions, prev_position)[is_match]
        ] = 1
        prev_position = positions[-1]

    for batch_start in range(0, len(pieces), _PIECES_PER_BATCH):
        cores, contents, starts, ends = pieces[
            batch_start : batch_start + _PIECES_PER_BATCH
        ].T
        # No window starts at a piece's last byte, so every run ends within its piece.
        boundaries = starts[0] + np.flatnonzero(
            np.diff(is_repeated[starts[0] : ends[-1]], prepend=0)
        )
        piece_idx = ends.searchsorted(boundaries[::2], "right")
        begin = boundaries[::2] - starts[piece_idx]
        end = boundaries[1::2] - starts[piece_idx]
        yield pa.record_batch(
            {
                "core": cores[piece_idx],
                "content": contents[piece_idx],
                "begin": begin,
                "end": end,
            }
        )


def _spool_shard(batches: Batches, length: int, memory_bytes: int) -> list[np.ndarray]:
    """Load a shard into three arrays that can spill to disk.

    Returns the concatenated bytes of its pieces, a mask of the offsets where a full window starts,
    and one (core, content, start, end) row per piece.
    """
    shard, is_window_start, pieces = spools = [Spool(memory_bytes) for _ in range(3)]
    offset = 0
    for batch, texts in iter_text_slices(batches):
        lengths = np.array([len(text) for text in texts])
        ends = offset + np.cumsum(lengths)
        shard.append(np.frombuffer(b"".join(texts), np.uint8))
        is_window_start.append(
            np.arange(offset, ends[-1]) + length <= np.repeat(ends, lengths)
        )
        pieces.append(
            np.column_stack([batch["core"], batch["content"], ends - lengths, ends])
        )
        offset = ends[-1]
    return [spool.finish() for spool in spools]


def _cut_spans(batches: Batches) -> Batches:
    for batch, texts in iter_text_slices(batches):
        spans = [merged_spans(doc_spans) for doc_spans in read_spans(batch["spans"])]
        deduped_texts = [
            remove_spans(text, doc_spans) for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(deduped)
                    for text, deduped in zip(texts, deduped_texts)
                ],
                "spans": spans_column(spans),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
