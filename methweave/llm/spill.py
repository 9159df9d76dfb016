"""Arrays and priority queues that spill to disk within a single task.

Spill files are anonymous temporary files in Spark's local directories and are deleted when the task ends. Nothing
else reads them, so a retried task simply recreates them.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

# A queue keeps this many blocks of tuples in memory and spills the rest to disk.
_MAX_BLOCKS_IN_MEMORY = 16


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def spill_to_memmap(blocks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate ``blocks`` on disk and return them as a writable memory-mapped array."""
    with _create_spill_file() as file:
        for block in blocks:
            file.write(np.ascontiguousarray(block, dtype))
        file.flush()
        return (
            np.asarray(np.memmap(file, dtype, "r+"))
            if file.tell()
            else np.empty(0, dtype)
        )


class _SpilledBlock(NamedTuple):
    offset: int
    shape: tuple[int, int]


class BucketQueue:
    """A priority queue of integer tuples with small non-negative integer priorities, FIFO within each priority.

    Tuples are passed in blocks: int64 arrays with one row per field and one column per tuple.
    """

    def __init__(self, block_size: int) -> None:
        self._block_size = block_size
        self._room = _MAX_BLOCKS_IN_MEMORY * block_size
        self._buckets: dict[int, deque[np.ndarray | _SpilledBlock]] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def __enter__(self) -> "BucketQueue":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def push(
        self, priorities: np.ndarray, tuples: np.ndarray, skip: int | None = None
    ) -> None:
        """Enqueue tuples, each with its own priority, except those whose priority is ``skip``."""
        counts = np.bincount(priorities)
        order = np.argsort(
            priorities.astype(np.min_scalar_type(len(counts))), kind="stable"
        )
        distinct_priorities = np.flatnonzero(counts)
        for priority, (start, end) in zip(
            distinct_priorities.tolist(),
            pairwise([0, *np.cumsum(counts[distinct_priorities]).tolist()]),
        ):
            if priority != skip:
                self.append(priority, tuples.take(order[start:end], axis=1))

    def append(self, priority: int, tuples: np.ndarray) -> None:
        """Enqueue tuples that all have the same priority."""
        if not tuples.size:
            return
        if tuples.shape[1] <= self._room:
            self._room -= tuples.shape[1]
            self._buckets[priority].append(tuples)
        else:
            self._file = self._file or _create_spill_file()
            self._buckets[priority].append(
                _SpilledBlock(self._file.seek(0, os.SEEK_END), tuples.shape)
            )
            self._file.write(np.ascontiguousarray(tuples))

    def drain(self, priority: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Dequeue the tuples of one priority block by block, including any added during iteration."""
        bucket = self._buckets[priority]
        while bucket:
            parts, size = [], 0
            while bucket and size < self._block_size:
                parts.append(
                    self._load(bucket.pop())[:, ::-1]
                    if newest_first
                    else self._load(bucket.popleft())
                )
                size += parts[-1].shape[1]
            yield np.concatenate(parts, axis=1)

    def _load(self, entry: np.ndarray | _SpilledBlock) -> np.ndarray:
        if isinstance(entry, np.ndarray):
            self._room += entry.shape[1]
            return entry
        tuples = np.empty(entry.shape, np.int64)
        self._file.seek(entry.offset)
        self._file.readinto(tuples)
        return tuples


def sort_by_first_field(
    blocks: Iterable[np.ndarray], key_limit: int, block_size: int
) -> Iterator[np.ndarray]:
    """Sort tuples by their first field, which must be unique and in ``range(key_limit)``."""
    with BucketQueue(block_size) as queue:
        for block in blocks:
            queue.push(block[0] // block_size, block)
        for priority, min_key in enumerate(range(0, key_limit, block_size)):
            for block in queue.drain(priority):
                slots = np.full(block_size, -1)
                slots[block[0] - min_key] = np.arange(block.shape[1])
                yield block.take(slots.take(np.flatnonzero(slots >= 0)), axis=1)
