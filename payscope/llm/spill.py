"""Arrays and a priority queue that spill from task memory to the executor's local disks.

Data spills to anonymous temporary files in Spark's local directories. The files do not outlive
the task, and anything lost with an executor is recomputed when the task is retried.
"""

import os
import random
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLES = 256
_RUNS_PER_MERGE = 32


@dataclass(frozen=True)
class Workspace:
    """Memory limits: arrays spill above `memory_bytes` and are processed `block` items at a time."""

    memory_bytes: int = 2**24
    block: int = 2**18

    def zeros(self, n: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds `memory_bytes`."""
        if n * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(n, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=n))

    def blocks(self, n: int) -> list[slice]:
        """Return slices that split an array of length `n` into blocks."""
        return [
            slice(start, min(start + self.block, n))
            for start in range(0, n, self.block)
        ]


class AppendOnlyArray:
    """A growable, append-only array that spills to disk when it exceeds the memory limit."""

    def __init__(self, space: Workspace, dtype):
        self._limit = space.memory_bytes // np.dtype(dtype).itemsize
        self._dtype = dtype
        self._parts = [np.zeros(0, dtype)]
        self._file = None
        self.length = 0

    def write(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._parts.append(values.astype(self._dtype))
        self.length += len(values)
        if self.length > self._limit:
            self._file = self._file or _create_spill_file()
            self._file.writelines(self._parts)
            self._parts.clear()

    def finish(self) -> np.ndarray:
        """Return all written values as one array, memory-mapped if they were spilled."""
        if not self._file:
            chunks, self._parts = self._parts, []
            return np.concatenate(chunks)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


@dataclass
class _SortedRun:
    keys: np.ndarray
    values: np.ndarray
    n_merges: int = 0


class ExternalPriorityQueue:
    """A priority queue of 64-bit keys and values, pushed and popped in batches.

    Items are buffered and then flushed to sorted runs, which are merged into longer runs on disk
    as they accumulate.
    """

    def __init__(self, space: Workspace):
        self._space = space
        self._buffer: list[_SortedRun] = []
        self._runs: list[_SortedRun] = []

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of items, which must already be sorted by key."""
        self._buffer.append(_SortedRun(keys, values))
        if sum(len(run.keys) for run in self._buffer) >= self._space.block:
            self._flush()

    def drain(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop all items, smallest first, about `batch_size` at a time. Pushes may be interleaved."""
        self._flush()
        while batch := next(_merge_runs(self._runs, batch_size), None):
            yield batch.keys, batch.values
            self._flush()

    def _flush(self) -> None:
        runs = self._runs = [
            run for run in (*self._runs, _sort_runs(self._buffer)) if len(run.keys)
        ]
        self._buffer = []
        while (
            len(runs) >= _RUNS_PER_MERGE
            and runs[-_RUNS_PER_MERGE].n_merges == runs[-1].n_merges
        ):
            keys = AppendOnlyArray(self._space, np.int64)
            values = AppendOnlyArray(self._space, np.int64)
            for batch in _merge_runs(runs[-_RUNS_PER_MERGE:], self._space.block):
                keys.write(batch.keys)
                values.write(batch.values)
            runs[-_RUNS_PER_MERGE:] = [
                _SortedRun(keys.finish(), values.finish(), runs[-1].n_merges + 1)
            ]


def _sort_runs(runs: list[_SortedRun]) -> _SortedRun:
    runs, empty = [run for run in runs if len(run.keys)], np.zeros(0, np.int64)
    if len(runs) <= 1:
        return runs[0] if runs else _SortedRun(empty, empty)
    keys = np.concatenate([run.keys for run in runs])
    order = keys.argsort(kind="stable")
    return _SortedRun(
        keys.take(order), np.concatenate([run.values for run in runs]).take(order)
    )


def _merge_runs(runs: list[_SortedRun], batch_size: int) -> Iterator[_SortedRun]:
    """Merge the runs into sorted batches of about `batch_size` items, consuming them in place."""
    step = max(batch_size // _SAMPLES, 1)
    while runs := [run for run in runs if len(run.keys)]:
        heads = [run.keys[:batch_size] for run in runs]
        max_key = np.sort(np.concatenate([head[::-step] for head in heads]))[
            : batch_size // step
        ][-1]
        popped = []
        for run, head in zip(runs, heads):
            n = head.searchsorted(max_key, "right")
            popped.append(_SortedRun(run.keys[:n], run.values[:n]))
            run.keys, run.values = run.keys[n:], run.values[n:]
        yield _sort_runs(popped)


def _create_spill_file() -> BinaryIO:
    spill_dir = random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(","))
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)
