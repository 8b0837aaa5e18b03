"""Arrays and a priority queue that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files scoped to one task attempt. They are deleted when the
attempt ends, whether it succeeds or fails, and a retry creates its own.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Approximate bytes of temporary arrays allocated per suffix when processing a chunk.
_WORKING_BYTES = 256


class ScratchSpace(ExitStack):
    """Temporary storage in ``spill_dir``. Each array, buffer or queue holds at most ``memory_bytes`` in memory."""

    def __init__(self, spill_dir: str, memory_bytes: int) -> None:
        super().__init__()
        self.folder = spill_dir
        self.memory_bytes = memory_bytes
        self.step = max(1, memory_bytes // _WORKING_BYTES)

    def file(self) -> BinaryIO:
        return self.enter_context(tempfile.TemporaryFile(dir=self.folder))

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def steps(self, size: int) -> list[slice]:
        """Split ``size`` items into slices small enough to process in memory."""
        return [
            slice(start, min(start + self.step, size))
            for start in range(0, size, self.step)
        ]


class SpillBuffer:
    """An append-only buffer that is read back as one array, memory-mapped if it has spilled to disk."""

    def __init__(self, scratch: ScratchSpace, dtype: DTypeLike) -> None:
        self.size = 0
        self._scratch = scratch
        self._dtype = np.dtype(dtype)
        self._held = bytearray()
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        self.size += len(values)
        self._held += values.astype(self._dtype, copy=False).tobytes()
        if self._file or len(self._held) > self._scratch.memory_bytes:
            self._file = self._file or self._scratch.file()
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file:
            self._file.flush()
            return np.asarray(np.memmap(self._file, self._dtype, "r+", shape=self.size))


class SpillQueue:
    """A monotone priority queue of integer tuples: lowest key first, FIFO for equal keys.

    Tuples are stored as the columns of an array whose first row holds the keys. ``key_bounds``
    range-partitions the keys into buckets, each a list of runs in memory or on disk. A bucket that
    spans several keys is loaded in full, so the caller must assign a dedicated bucket to any key
    whose tuples do not fit in memory.
    """

    def __init__(
        self, scratch: ScratchSpace, key_bounds: np.ndarray, dtype: DTypeLike
    ) -> None:
        self._scratch = scratch
        self._edges = key_bounds
        self._dtype = np.dtype(dtype)
        self._lanes: list[deque] = [deque() for _ in key_bounds[1:]]
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def push(self, keys: np.ndarray, *fields: np.ndarray) -> None:
        """Enqueue tuples already sorted by key. Keys must be at least the bound of the last dequeued batch."""
        offsets = np.searchsorted(keys, self._edges)
        for bucket in np.flatnonzero(np.diff(offsets)):
            run = np.array(
                [row[offsets[bucket] : offsets[bucket + 1]] for row in (keys, *fields)],
                self._dtype,
            )
            self._lanes[bucket].append(run)
            self._held_bytes += run.nbytes
        if self._held_bytes > self._scratch.memory_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield batches until the queue is empty, each with a lower bound on the keys still queued.

        Each batch contains the lowest remaining keys, in insertion order.
        """
        for runs, low, high in zip(self._lanes, self._edges, self._edges[1:]):
            is_multi_key = high - low > 1
            while runs:
                loaded_runs, count = [], 0
                while runs and (is_multi_key or count < self._scratch.step):
                    loaded_runs.append(self._load(runs.popleft()))
                    count += loaded_runs[-1].shape[1]
                batch = np.concatenate(loaded_runs, axis=1, dtype=np.int64)
                if is_multi_key:
                    yield batch, high
                else:
                    yield from (
                        (batch[:, chunk], low) for chunk in self._scratch.steps(count)
                    )
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        """Spill buckets to disk, starting with those needed last, until half the memory budget is free."""
        self._file = self._file or self._scratch.file()
        for runs in reversed(self._lanes):
            spilled_runs = deque()
            while runs and isinstance(runs[-1], np.ndarray):
                run = runs.pop()
                spilled_runs.appendleft((self._file.seek(0, os.SEEK_END), run.shape))
                self._held_bytes -= self._file.write(run)
            runs.extend(spilled_runs)
            if 2 * self._held_bytes <= self._scratch.memory_bytes:
                return

    def _load(self, run: np.ndarray | tuple[int, tuple[int, int]]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._held_bytes -= run.nbytes
            return run
        file_offset, shape = run
        tuples = np.empty(shape, self._dtype)
        self._file.seek(file_offset)
        self._file.readinto(tuples)
        return tuples
