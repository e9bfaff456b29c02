"""Record queues that use bounded memory and spill the rest to disk."""

from __future__ import annotations

import functools
import uuid
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from haunts.llm import arrays

# Maximum number of sorted runs a queue reads at once. Above this, the shortest runs are merged.
MAX_RUNS = 24


class Disk:
    """Spill files in ``folder`` for one task's queues, each of which may buffer ``memory_bytes``.

    Every file is written once, read once and then deleted, so any file system that PyArrow supports
    will work. The folder is not accessed unless a queue spills.
    """

    def __init__(self, folder: str, memory_bytes: int):
        self.folder = folder
        self.memory_bytes = memory_bytes
        self.pages_written = 0

    @functools.cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        filesystem, path = self._resolve()
        filesystem.create_dir(path)
        return filesystem, path

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))

    def is_reachable(self) -> bool:
        """Return whether PyArrow can resolve a file system for the folder."""
        try:
            self._resolve()
        except (pa.ArrowException, OSError):
            return False
        return True

    def write(self, records: pa.RecordBatch) -> str:
        filesystem, folder = self._location
        path = f"{folder}/{uuid.uuid4().hex}.arrows"
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with (
            filesystem.open_output_stream(path) as file,
            pa.ipc.new_stream(file, records.schema, options=options) as writer,
        ):
            writer.write_batch(records)
        self.pages_written += 1
        return path

    def take(self, path: str) -> pa.RecordBatch:
        filesystem, _ = self._location
        with filesystem.open_input_stream(path) as file:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            records = pa.ipc.open_stream(file, options=options).read_next_batch()
        filesystem.delete_file(path)
        return records


class Spool:
    """A spillable buffer of record batches that is read once, in FIFO or LIFO order."""

    def __init__(self, store: Disk):
        self._disk = store
        self._pages: deque[pa.RecordBatch | str] = deque()
        self._bytes = 0

    def append(self, records: pa.RecordBatch) -> None:
        if len(records):
            self._bytes += records.nbytes
            fits_in_memory = self._bytes <= self._disk.memory_bytes
            self._pages.append(records if fits_in_memory else self._disk.write(records))

    def drain(self, last_first: bool = False) -> Iterator[pa.RecordBatch]:
        while self._pages:
            page = self._pages.pop() if last_first else self._pages.popleft()
            yield self._disk.take(page) if isinstance(page, str) else page


def _sort_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    records = batches[0] if len(batches) == 1 else pa.concat_batches(batches)
    keys = _to_integer_keys(records["key"])
    if (keys[:-1] <= keys[1:]).all():
        return records
    return pc.take(records, arrays.stable_argsort(keys), boundscheck=False)


def _to_integer_keys(keys: pa.Array) -> np.ndarray:
    """Map keys to order-preserving integers. Binary keys are deduplicated before ranking."""
    if pa.types.is_integer(keys.type):
        return keys.to_numpy()
    encoded = keys.dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .view(np.int64)
        .take(encoded.indices.to_numpy())
    )


class _SortedRun:
    """A sorted run spilled to disk, with the next one or two pages buffered in ``head``."""

    def __init__(self, store: Disk, batches: Iterable[pa.RecordBatch]):
        self.disk = store
        self.page_bytes = store.memory_bytes // MAX_RUNS
        self.paths: deque[str] = deque()
        for records in batches:
            page_rows = max(1, len(records) * self.page_bytes // records.nbytes)
            self.paths.extend(
                store.write(records[start : start + page_rows])
                for start in range(0, len(records), page_rows)
            )
        self.head = store.take(self.paths.popleft())

    def top_up(self) -> None:
        if self.paths and (not len(self.head) or self.head.nbytes < self.page_bytes):
            self.head = pa.concat_batches(
                [self.head, self.disk.take(self.paths.popleft())]
            )


class DiskQueue:
    """An external-memory priority queue, pushed and popped in batches.

    Records are ordered by their integer or binary ``key`` column.
    """

    def __init__(self, store: Disk, runs: Iterable[_SortedRun] = ()):
        self._disk = store
        self._runs = list(runs)
        self._fresh: list[pa.RecordBatch] = []

    def __bool__(self) -> bool:
        return bool(self._fresh or self._runs)

    def push(self, records: pa.RecordBatch) -> None:
        if len(records):
            self._fresh.append(records)
        if (
            sum(batch.get_total_buffer_size() for batch in self._fresh)
            > self._disk.memory_bytes
        ):
            self._runs.append(_SortedRun(self._disk, [_sort_batches(self._fresh)]))
            self._fresh = []
        if len(self._runs) > MAX_RUNS:
            runs = sorted(self._runs, key=lambda run: len(run.paths))
            merged = DiskQueue(self._disk, runs[: MAX_RUNS // 2]).drain()
            self._runs = [*runs[MAX_RUNS // 2 :], _SortedRun(self._disk, merged)]

    def pop(self) -> pa.RecordBatch:
        """Remove and return, in key order, the records that no record still on disk can precede."""
        for run in self._runs:
            run.top_up()
        key_limits = [run.head["key"][-1].as_py() for run in self._runs if run.paths]
        popped = []

        def split_off_ready(records: pa.RecordBatch) -> pa.RecordBatch:
            if not key_limits:
                popped.append(records)
                return records[:0]
            is_ready = pc.less_equal(records["key"], min(key_limits))
            popped.append(records.filter(is_ready))
            return records.filter(pc.invert(is_ready))

        for run in self._runs:
            run.head = split_off_ready(run.head)
        self._runs = [run for run in self._runs if run.paths or len(run.head)]
        self._fresh = [
            remaining
            for remaining in map(split_off_ready, self._fresh)
            if len(remaining)
        ]
        return _sort_batches(popped)

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Pop batches until the queue is empty. Records may be pushed during iteration."""
        while self:
            yield self.pop()
