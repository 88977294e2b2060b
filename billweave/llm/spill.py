"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Data is written to anonymous temporary files in Spark's local directories, so it is private to the
task and deleted when the task ends. A retried task starts again from its shuffle input.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

_MAX_RUNS = 16
_SAMPLES_PER_BLOCK = 32


class Spool:
    """An array builder that spills to a file above ``memory_bytes`` and memory-maps it when finished."""

    def __init__(self, memory_bytes: int):
        self._memory_bytes = memory_bytes
        self._blocks: list[np.ndarray] = []
        self._bytes = 0
        self._file = None

    def append(self, block: np.ndarray) -> None:
        """Append a block of rows. All blocks must have the same dtype and row shape."""
        self._dtype, self._row_shape = block.dtype, block.shape[1:]
        self._blocks.append(block)
        self._bytes += block.nbytes
        if self._bytes > self._memory_bytes:
            self._file = self._file or tempfile.TemporaryFile(dir=_spill_folder())
            self._file.writelines(
                buffered_block.tobytes() for buffered_block in self._blocks
            )
            self._blocks.clear()

    def finish(self) -> np.ndarray:
        """Return all rows as a single writable array."""
        if not self._file:
            return (
                np.concatenate(self._blocks) if self._blocks else np.empty(0, np.int64)
            )
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+")).reshape(
                -1, *self._row_shape
            )


def spool_blocks(blocks: Iterable[np.ndarray], memory_bytes: int) -> np.ndarray:
    """Concatenate blocks with a ``Spool``, spilling to disk above ``memory_bytes``."""
    spool = Spool(memory_bytes)
    for block in blocks:
        spool.append(block)
    return spool.finish()


def spooled_zeros(length: int, dtype: type, memory_bytes: int) -> np.ndarray:
    """Create a zero-filled array, backed by disk if it exceeds ``memory_bytes``."""
    block_rows = rows_per_block(memory_bytes)
    blocks = (
        np.zeros(min(block_rows, length - start), dtype)
        for start in range(0, length + 1, block_rows)
    )
    return spool_blocks(blocks, memory_bytes)


def rows_per_block(memory_bytes: int) -> int:
    """Return how many rows to process at a time within the memory budget, capped to fit the CPU cache."""
    return min(max(memory_bytes // 32, 2), 8192)


class DiskQueue:
    """A min-priority queue of integer tuples, keyed on the first column and pushed and popped in blocks.

    Implemented as a sequence heap (Sanders, "Fast priority queues for cached memory", 2000): new
    tuples are buffered and flushed as sorted runs, long runs spill to disk, and the smallest tuples
    across all runs are held in a sorted head buffer. Priorities must be unique.
    """

    def __init__(self, memory_bytes: int, sorted_blocks: Iterable[np.ndarray] = ()):
        self._memory_bytes = memory_bytes
        self._block = rows_per_block(memory_bytes)
        self._head = np.empty((0, 1), np.int64)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        first_run = spool_blocks(sorted_blocks, memory_bytes)
        self._runs = [first_run] if len(first_run) else []

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, one per row, in any order."""
        if (
            len(self._head)
            and (belongs_in_head := tuples[:, 0] < self._head[-1, 0]).any()
        ):
            head = _sort_blocks([self._head, tuples[belongs_in_head]], kind="stable")
            self._head, overflow = head[: 2 * self._block], head[2 * self._block :]
            tuples = np.concatenate(
                [np.compress(~belongs_in_head, tuples, axis=0), overflow]
            )
        if len(tuples):
            self._buffer.append(tuples)
            self._buffered += len(tuples)
        if self._buffered >= self._block:
            self._flush()

    def peek(self) -> np.ndarray:
        """Return a sorted block of the smallest tuples. The block is empty only if the queue is empty."""
        if not len(self._head):
            self._flush()
            if self._runs:
                self._head = self._take_smallest(self._runs)
        return self._head

    def pop(self, count: int) -> None:
        """Remove the first ``count`` tuples returned by ``peek``."""
        self._head = self._head[count:]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all tuples in priority order, one block at a time."""
        while len(smallest := self.peek()):
            self.pop(len(smallest))
            yield smallest

    def _flush(self) -> None:
        if self._buffer:
            self._runs.append(_sort_blocks(self._buffer))
            self._buffer, self._buffered = [], 0
        if len(self._runs) > _MAX_RUNS:
            self._runs.sort(key=len)
            shortest_runs = self._runs[: _MAX_RUNS // 2]
            self._runs[: _MAX_RUNS // 2] = [
                spool_blocks(self._merged(shortest_runs), self._memory_bytes)
            ]

    def _merged(self, runs: list[np.ndarray]) -> Iterator[np.ndarray]:
        while runs:
            yield self._take_smallest(runs)

    def _take_smallest(self, runs: list[np.ndarray]) -> np.ndarray:
        """Pop about one block of the smallest tuples from ``runs``, picking the cutoff from evenly spaced samples."""
        step = max(self._block // _SAMPLES_PER_BLOCK, 1)
        cutoff_rank = self._block // step
        samples = np.sort(
            np.concatenate([run[step - 1 : self._block : step, 0] for run in runs])
        )
        cutoff = (
            samples[cutoff_rank - 1]
            if len(samples) >= cutoff_rank
            else np.iinfo(np.int64).max
        )
        splits = [
            run[: self._block + step, 0].searchsorted(cutoff, "right") for run in runs
        ]
        smallest = _sort_blocks(
            [run[:split] for run, split in zip(runs, splits)], kind="stable"
        )
        runs[:] = [run[split:] for run, split in zip(runs, splits) if split < len(run)]
        return smallest


def _sort_blocks(blocks: list[np.ndarray], kind: str = "quicksort") -> np.ndarray:
    """Concatenate blocks and sort the rows by their first column.

    NumPy's stable sort merges presorted sequences, so ``kind="stable"`` is faster for sorted runs.
    """
    tuples = np.concatenate(blocks)
    return tuples.take(tuples[:, 0].argsort(kind=kind), axis=0)


def _spill_folder() -> str | None:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return local_dirs[os.getpid() % len(local_dirs)] or None
