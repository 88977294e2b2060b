"""Suffix array and LCP array construction for one shard, using induced sorting with disk-backed queues.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013).
A suffix is *S-type* if it is smaller than the next one, and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix, called a "valley" in method and attribute names, is an S-type suffix that follows an
L-type one. Given the sorted LMS suffixes, an ascending pass through a priority queue sorts all L-type
suffixes, and a descending pass sorts all S-type ones. The LMS suffixes are sorted by recursing on
the reduced text of LMS substring names until it fits in memory.

Suffixes are streamed in blocks of (positions, lcp), where ``lcp`` is the length of the longest common
prefix with the previous suffix. All text-sized arrays are spooled to disk, so memory usage is a
constant multiple of ``memory_bytes``.
"""

from collections.abc import Callable, Iterator

import numpy as np

from billweave.llm.spill import (
    DiskQueue,
    Spool,
    rows_per_block,
    spool_blocks,
    spooled_zeros,
)

Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]

_INT64_MAX = np.iinfo(np.int64).max


def sorted_suffixes(
    text: np.ndarray, alphabet_size: int, memory_bytes: int
) -> Suffixes:
    """Return all suffixes of ``text`` in descending order. Symbols must be less than ``alphabet_size``."""
    if not len(text):
        return iter(())
    level = _RecursionLevel(text, alphabet_size, memory_bytes)
    return level.induce_all(level.sorted_valleys())


def filter_suffixes(
    suffixes: Suffixes, predicate: Callable[[np.ndarray], np.ndarray]
) -> Suffixes:
    """Yield suffixes whose positions match ``predicate``, recomputing each LCP against the previous match."""
    carry = 0
    for positions, lcp in suffixes:
        selected = np.flatnonzero(predicate(positions))
        minima = np.minimum.reduceat(
            np.concatenate(([carry], lcp, [_INT64_MAX])), np.append(0, selected + 2)
        )
        carry = minima[-1]
        if len(selected):
            yield positions[selected], minima[:-1]


def shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift ``values`` right by one position, inserting ``fill_value`` at the start."""
    return np.concatenate(([fill_value], values[:-1]))


class _RecursionLevel:
    """One recursion level of the induced sort.

    A suffix's bucket is twice its first symbol, plus one if it is S-type; buckets are in suffix order.
    ``repeats`` holds the run length of each suffix's first symbol.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, memory_bytes: int):
        self.text = text
        self.alphabet = alphabet_size
        self.memory = memory_bytes
        self.block = rows_per_block(memory_bytes)
        self.rank_bits = len(text).bit_length()
        self.bucket_bits = (2 * alphabet_size - 1).bit_length()
        if self.rank_bits > 32:
            raise ValueError("A shard must be smaller than 4 GiB")
        self.buckets, self.repeats = self._classify()
        lms_positions = Spool(memory_bytes)
        for positions in self._ranges(len(text)):
            lms_positions.append(positions[self._is_valley(positions)])
        # A sentinel at the end of the text terminates the last LMS substring.
        lms_positions.append(np.array([len(text)]))
        self.valleys = lms_positions.finish()

    def induce_all(self, lms_suffixes: Suffixes) -> Suffixes:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        l_suffixes = filter_suffixes(
            self._sweep(lms_suffixes, downwards=False),
            lambda positions: self.buckets[positions] & 1 == 0,
        )
        return self._sweep(self._reversed(l_suffixes), downwards=True)

    def sorted_valleys(self) -> Suffixes:
        """Yield LMS suffixes in ascending order, converting LCPs from whole LMS substrings to exact symbol counts."""
        previous_position = len(self.text)
        for lms_indices, reduced_lcp in self._sorted_stretch_suffixes():
            positions = self.valleys[lms_indices]
            lcp = self.valleys[lms_indices + reduced_lcp] - positions
            yield positions, self._extended(
                lcp, positions, shift_right(positions, previous_position)
            )
            previous_position = positions[-1]

    def _sorted_stretch_suffixes(self) -> Suffixes:
        """Name each LMS substring by its rank and sort the suffixes of the resulting reduced text."""
        reduced_text = spooled_zeros(len(self.valleys) - 1, np.int64, self.memory)
        num_names = previous_length = 0
        for positions, lcp in self._reversed(
            filter_suffixes(self.induce_all(self._valleys_by_symbol()), self._is_valley)
        ):
            lms_indices = self.valleys.searchsorted(positions)
            lengths = self.valleys[lms_indices + 1] - positions + 1
            ranks = num_names + np.cumsum(
                (lcp < lengths) | (lengths != shift_right(lengths, previous_length))
            )
            reduced_text[lms_indices] = ranks - 1
            num_names = int(ranks[-1])
            previous_length = lengths[-1]
        if reduced_text.nbytes > self.memory:
            return self._reversed(sorted_suffixes(reduced_text, num_names, self.memory))
        lms_indices, lcp = _sort_by_prefix_doubling(reduced_text)
        return (
            (lms_indices[ranks], lcp[ranks])
            for ranks in self._ranges(len(reduced_text))
        )

    def _valleys_by_symbol(self) -> Suffixes:
        queue = DiskQueue(self.memory)
        for lms_indices in self._ranges(len(self.valleys) - 1):
            positions = self.valleys[lms_indices]
            queue.push(
                (self._bucket_of(positions) << self.rank_bits | positions)[:, None]
            )
        for tuples in queue.drain():
            yield tuples[:, 0] & ((1 << self.rank_bits) - 1), np.ones(
                len(tuples), np.int64
            )

    def _sweep(self, seeds: Suffixes, downwards: bool) -> Suffixes:
        """Merge the seeds with the suffixes they induce: L-type when ascending, S-type when descending.

        The queue holds (bucket and rank of the following suffix, position, LCP). The descending pass
        inverts the bucket bits, so induced suffixes go to even buckets in both directions.
        """
        flip_mask = (1 << self.bucket_bits) - 1 if downwards else 0
        queue = DiskQueue(self.memory, self._seed_tuples(seeds, flip_mask))
        if not downwards:
            last_position = np.array([len(self.text) - 1])
            queue.push(
                self._tuples(self._bucket_of(last_position), 0, last_position, 0)
            )
        lcp_rmq = _LcpRangeMinimum()
        last_source_rank = spooled_zeros(self.alphabet, np.int64, self.memory)
        previous_bucket = -2
        previous_position = 0
        lookahead = self.block
        while len(head := queue.peek()[:lookahead]):
            buckets = head[:, 0] >> self.rank_bits
            positions = head[:, 1]
            targets = self._bucket_of(positions - 1) ^ flip_mask
            can_induce = (targets & 1 == 0) & (positions > 0)

            # Pop tuples until one would sort after a suffix induced earlier in this batch.
            out_of_order = (
                buckets[1:]
                > np.minimum.accumulate(np.where(can_induce, targets, _INT64_MAX))[:-1]
            )
            batch_size = len(head) - np.count_nonzero(out_of_order)
            queue.pop(batch_size)
            lookahead = 2 * batch_size + 512
            buckets = buckets[:batch_size]
            positions = positions[:batch_size]
            lcp = head[:batch_size, 2].copy()

            # A tuple's LCP is valid within its bucket. Across buckets, only a run of the first symbol can match.
            bucket_diff = buckets ^ shift_right(buckets, previous_bucket)
            lcp *= bucket_diff == 0
            type_boundaries = np.flatnonzero(bucket_diff == 1)
            predecessors = shift_right(positions, previous_position)[type_boundaries]
            lcp[type_boundaries] = np.minimum(
                self.repeats[positions[type_boundaries]], self.repeats[predecessors]
            )
            previous_bucket = buckets[-1]
            previous_position = positions[-1]
            yield positions, lcp

            # The LCP of two suffixes induced consecutively into a bucket is the LCP of their sources plus one.
            first_rank = lcp_rmq.extend(lcp)
            sources = np.flatnonzero(can_induce[:batch_size])
            if len(sources):
                sorted_keys = np.sort(targets[sources] << self.rank_bits | sources)
                targets = sorted_keys >> self.rank_bits
                sources = sorted_keys & ((1 << self.rank_bits) - 1)
                symbols = (targets ^ flip_mask) >> 1
                ranks = first_rank + sources
                is_group_start = symbols != shift_right(symbols, -1)
                previous_ranks = np.where(
                    is_group_start, last_source_rank[symbols], shift_right(ranks, 0)
                )
                is_group_end = np.append(is_group_start[1:], True)
                last_source_rank[symbols[is_group_end]] = ranks[is_group_end]
                queue.push(
                    self._tuples(
                        targets,
                        ranks,
                        positions[sources] - 1,
                        lcp_rmq.shared(previous_ranks, ranks) + 1,
                    )
                )

    def _seed_tuples(self, seeds: Suffixes, flip_mask: int) -> Iterator[np.ndarray]:
        offset = 0
        for positions, lcp in seeds:
            yield self._tuples(
                self._bucket_of(positions) ^ flip_mask,
                offset + np.arange(len(positions)),
                positions,
                lcp,
            )
            offset += len(positions)

    def _tuples(
        self, buckets: np.ndarray, ranks, positions: np.ndarray, lcp
    ) -> np.ndarray:
        tuples = np.empty((len(buckets), 3), np.int64)
        tuples[:, 0], tuples[:, 1], tuples[:, 2] = (
            buckets << self.rank_bits | ranks,
            positions,
            lcp,
        )
        return tuples

    def _reversed(self, suffixes: Suffixes) -> Suffixes:
        reversed_rows = spool_blocks(
            (np.column_stack(block).astype(np.uint32) for block in suffixes),
            self.memory,
        )[::-1]
        carry = 0
        for start in range(0, len(reversed_rows), self.block):
            positions, lcp = reversed_rows[start : start + self.block].T.astype(
                np.int64, order="C"
            )
            yield positions, shift_right(lcp, carry)
            carry = lcp[-1]

    def _extended(
        self, lcp: np.ndarray, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Extend each suffix pair's known common prefix in place, up to the first mismatch or the end of the text."""
        active = np.arange(len(lcp))
        while len(active):
            active = active[
                np.maximum(positions[active], other_positions[active]) + lcp[active]
                < len(self.text)
            ]
            left = positions[active] + lcp[active]
            right = other_positions[active] + lcp[active]
            is_match = self.text[left] == self.text[right]
            active = active[is_match]
            lcp[active] += np.minimum(
                self.repeats[left[is_match]], self.repeats[right[is_match]]
            )
        return lcp

    def _classify(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute buckets and run lengths from right to left, assuming an end sentinel smaller than every symbol."""
        buckets = spooled_zeros(
            len(self.text), np.min_scalar_type(2 * self.alphabet), self.memory
        )
        run_lengths = spooled_zeros(len(self.text), np.uint32, self.memory)
        next_bucket, next_run_length = -2, 0
        for start in reversed(range(0, len(self.text), self.block)):
            symbols = self.text[start : start + self.block].astype(np.int64)
            size = len(symbols)
            offsets = np.arange(len(symbols))
            diffs = np.diff(symbols, append=next_bucket >> 1)
            run_ends = np.minimum.accumulate(np.where(diffs != 0, offsets, size)[::-1])[
                ::-1
            ]
            buckets[start : start + size] = (
                2 * symbols + np.append(diffs > 0, next_bucket & 1)[run_ends]
            )
            run_lengths[start : start + size] = (
                run_ends - offsets + np.where(run_ends < size, 1, next_run_length)
            )
            next_bucket = int(buckets[start])
            next_run_length = int(run_lengths[start])
        return buckets, run_lengths

    def _bucket_of(self, positions: np.ndarray) -> np.ndarray:
        return self.buckets[positions].astype(np.int64)

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (self.buckets[positions] & 1 > self.buckets[positions - 1] & 1) & (
            positions > 0
        )

    def _ranges(self, count: int) -> Iterator[np.ndarray]:
        return (
            np.arange(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        )


def _sort_by_prefix_doubling(reduced_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the base case in memory: rank prefixes of length 1, 2, 4, ..., then compute LCPs from those ranks."""
    size = len(reduced_text)
    ranks = [np.append(reduced_text + 1, 0)]
    while ranks[-1].max() < size:
        shifted_ranks = ranks[-1].take(
            np.arange(size + 1) + (1 << (len(ranks) - 1)), mode="clip"
        )
        ranks.append(
            np.unique(
                ranks[-1].astype(np.int64) << 32 | shifted_ranks, return_inverse=True
            )[1].astype(np.int32)
        )
    suffix_array = ranks.pop().argsort()
    lcp = np.zeros(size, np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (
            ranks[level][suffix_array[1:] + lcp]
            == ranks[level][suffix_array[:-1] + lcp]
        ) << level
    return suffix_array[1:], lcp


class _LcpRangeMinimum:
    """Range minimum queries (RMQ) for the LCP between a suffix in a pass's latest block and any earlier suffix.

    From earlier blocks, only values smaller than all later values are retained.
    """

    def __init__(self):
        self._ranks = self._common = np.zeros(1, np.int64)

    def extend(self, lcp: np.ndarray) -> int:
        """Append a block of LCP values and return the 1-based rank of its first suffix."""
        trailing_minima = np.minimum.accumulate(self._common[::-1])[::-1]
        retained_indices = np.append(
            np.flatnonzero(trailing_minima[:-1] < trailing_minima[1:]),
            len(trailing_minima) - 1,
        )
        first_rank = self._ranks[-1] + 1
        self._ranks = np.concatenate(
            (
                self._ranks[retained_indices],
                np.arange(first_rank, first_rank + len(lcp)),
            )
        )
        self._common = np.concatenate((self._common[retained_indices], lcp))
        self._older = len(retained_indices)
        return first_rank

    def shared(self, previous_ranks: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the LCP of each pair of ranks, using a sparse table."""
        first_rank = self._ranks[self._older]
        starts = self._ranks[: self._older].searchsorted(
            previous_ranks, "right"
        ) + np.maximum(previous_ranks - first_rank + 1, 0)
        ends = ranks - first_rank + self._older + 1
        levels = np.frexp(ends - starts)[1] - 1
        sparse_table = np.empty((levels.max() + 1, len(self._common)), np.uint32)
        sparse_table[0] = self._common
        for level in range(1, len(sparse_table)):
            half = 1 << (level - 1)
            np.minimum(
                sparse_table[level - 1, :-half],
                sparse_table[level - 1, half:],
                out=sparse_table[level, :-half],
            )
        row_offsets = levels * len(self._common)
        return np.minimum(
            sparse_table.take(row_offsets + starts),
            sparse_table.take(row_offsets + ends - (1 << levels)),
        )
