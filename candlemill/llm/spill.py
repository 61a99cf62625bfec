"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, the files live in the executor's local directory and belong to a single task attempt.
They are anonymous, so they are cleaned up with the task, and a retry on another executor does not depend on them.
"""

from __future__ import annotations

import heapq
import os
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

MAX_RUNS_IN_MEMORY = 256


@dataclass(frozen=True)
class Workspace:
    """Array allocator. Arrays of up to ``rows`` items stay in memory; larger ones are memory-mapped from a file."""

    rows: int

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array."""
        return (
            np.zeros(size, dtype)
            if size <= self.rows
            else _create_temp_memmap((size,), dtype)
        )

    def joined(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate the chunks, consuming them one at a time to limit memory use."""
        itemsize = np.dtype(dtype).itemsize
        with tempfile.SpooledTemporaryFile(
            self.rows * itemsize, dir=_get_spill_dir()
        ) as file:
            size = (
                sum(
                    file.write(chunk.astype(dtype, copy=False).tobytes())
                    for chunk in chunks
                )
                // itemsize
            )
            file.seek(0)
            return (
                np.frombuffer(file.read(), dtype)
                if size <= self.rows
                else _memmap_file(file, (size,), dtype)
            )

    def stretches(self, size: int) -> list[slice]:
        """Split ``range(size)`` into slices that fit in memory."""
        return [
            slice(start, min(start + self.rows, size))
            for start in range(0, size, self.rows)
        ]


class SpillingQueue:
    """A priority queue of integer tuples that are pushed and popped in sorted runs.

    A run is an array with one row per field; the first field is the priority, which must be unique. When in-memory
    runs exceed the workspace capacity, they are merged into one run on disk, which is then read sequentially.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.capacity = workspace.rows
        self.heap: list[tuple[int, bool, np.ndarray]] = []
        self.held = self.runs_held = 0

    def __bool__(self) -> bool:
        return bool(self.heap)

    def least(self) -> int:
        """Return the smallest priority in the queue."""
        return self.heap[0][0]

    def push(self, run: np.ndarray) -> None:
        """Add a run of tuples already sorted by priority."""
        self._add(run, on_disk=False)
        if self.held > self.capacity or self.runs_held > MAX_RUNS_IN_MEMORY:
            self._merge_held()

    def pop_below(self, limit: int) -> np.ndarray:
        """Pop tuples with priority below ``limit`` in ascending order, up to as many as fit in memory."""
        popped_runs = []
        remaining_capacity = self.capacity
        while self.heap and self.least() < limit and remaining_capacity > 0:
            _, on_disk, run = heapq.heappop(self.heap)
            self._account(run, on_disk, -1)
            if run.shape[1] > remaining_capacity:
                limit = min(limit, run[0, remaining_capacity])
            remaining_capacity -= run[0].searchsorted(limit)
            popped_runs.append((on_disk, run))
        limit = min(limit, self.least()) if self.heap else limit
        output_runs = []
        for on_disk, run in popped_runs:
            split_index = run[0].searchsorted(limit)
            output_runs.append(run[:, :split_index])
            self._add(run[:, split_index:], on_disk)
        return _merge_runs(output_runs)

    def _add(self, run: np.ndarray, on_disk: bool) -> None:
        if run.shape[1]:
            heapq.heappush(self.heap, (int(run[0, 0]), on_disk, run))
            self._account(run, on_disk, 1)

    def _account(self, run: np.ndarray, on_disk: bool, sign: int) -> None:
        if not on_disk:
            self.held += sign * run.shape[1]
            self.runs_held += sign

    def _merge_held(self) -> None:
        run = _merge_runs([run for _, on_disk, run in self.heap if not on_disk])
        self.heap = sorted(entry for entry in self.heap if entry[1])
        self.held = self.runs_held = 0
        if run.shape[1] > self.capacity // 2:
            spilled = _create_temp_memmap(run.shape, run.dtype)
            spilled[:] = run
            self._add(spilled, on_disk=True)
        else:
            self._add(run, on_disk=False)


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    tuples = np.concatenate(runs, axis=1)
    is_sorted = (tuples[0, 1:] > tuples[0, :-1]).all()
    return (
        tuples
        if is_sorted
        else tuples.take(np.argsort(tuples[0], kind="stable"), axis=1)
    )


def _get_spill_dir() -> str | None:
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


def _memmap_file(file: BinaryIO, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    return np.asarray(np.memmap(file, dtype, "r+", shape=shape))


def _create_temp_memmap(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
        return _memmap_file(file, shape, dtype)
