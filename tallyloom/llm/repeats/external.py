"""Record buffers and priority queues that spill to disk when they exceed a memory budget.

Records are stored in NumPy arrays and processed one page at a time. Spill files are written once
and read once, so the shared directory can be on any file system.
"""

import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.common.files import resolve_filesystem

_FANOUT_BITS = 6
_PAGES_IN_BUDGET = 32

# Keep the queue's sorted head small, because a push may have to copy it.
_HEAD_RECORDS = 1 << 14


def concat_records(pages: list[np.ndarray]) -> np.ndarray:
    """Concatenate records as raw bytes, which is much faster in NumPy than copying each field."""
    if len(pages) == 1:
        return pages[0]
    return np.concatenate([page.view(np.uint8) for page in pages]).view(pages[0].dtype)


def reverse_records(page: np.ndarray) -> np.ndarray:
    """Return a copy of the records in reverse order."""
    return page.take(np.arange(len(page) - 1, -1, -1))


class _SpilledRecords(NamedTuple):
    path: str
    nbytes: int
    dtype: np.dtype


class Spool:
    """Manages one task's memory budget and spill files, deleting the files on context exit."""

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.page_bytes = memory_bytes // _PAGES_IN_BUDGET
        self.spilled_bytes = 0
        self._free = memory_bytes
        self._held: dict[Tape, int] = {}
        self._system, self._folder = resolve_filesystem(spill_dir)
        self._files: set[str] = set()

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *_) -> None:
        while self._files:
            self._system.delete_file(self._files.pop())

    def charge(self, tape: "Tape", delta_bytes: int) -> None:
        """Record a change in a tape's memory usage, spilling the largest tapes if over budget."""
        self._free -= delta_bytes
        if used_bytes := self._held.pop(tape, 0) + delta_bytes:
            self._held[tape] = used_bytes
        while delta_bytes > 0 > self._free:
            max(self._held, key=self._held.get).spill()

    def write(self, page: np.ndarray) -> _SpilledRecords:
        """Write a page to a new compressed spill file."""
        if not self.spilled_bytes:
            self._system.create_dir(self._folder)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._system.open_output_stream(path) as stream:
            self._files.add(path)
            stream.write(pa.compress(page.view(np.uint8), "lz4_raw"))
        self.spilled_bytes += page.nbytes
        return _SpilledRecords(path, page.nbytes, page.dtype)

    def read(self, page: _SpilledRecords) -> np.ndarray:
        """Read a spilled page and delete its file."""
        with self._system.open_input_stream(page.path) as stream:
            content = pa.decompress(stream.read(), page.nbytes, "lz4_raw")
        self._system.delete_file(page.path)
        self._files.remove(page.path)
        return np.frombuffer(content, page.dtype)


class Tape:
    """A spillable buffer of records in insertion order. Reading consumes the records."""

    def __init__(self, spool: Spool, pages: Iterable[np.ndarray] = ()):
        self.spool = spool
        self.size = self.nbytes = 0
        self._pages: deque[np.ndarray | _SpilledRecords] = deque()
        for page in pages:
            self.append(page)

    def append(self, records: np.ndarray) -> None:
        """Append a copy of the records."""
        records_per_page = max(self.spool.page_bytes // records.itemsize, 1)
        for start in range(0, len(records), records_per_page):
            page = np.ascontiguousarray(records[start : start + records_per_page])
            self._pages.append(page.view(np.uint8).copy().view(page.dtype))
            self.size, self.nbytes = self.size + len(page), self.nbytes + page.nbytes
            self.spool.charge(self, page.nbytes)

    def spill(self) -> None:
        """Spill the in-memory pages, which are always at the end of the tape, to disk."""
        tail = deque()
        while self._pages and isinstance(self._pages[-1], np.ndarray):
            tail.appendleft(self._pages.pop())
        while tail:
            self._pages.append(self.spool.write(self._next_page(tail, 0)))

    def drain(self, reverse: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield the records page by page, in insertion or reverse order."""
        while self._pages:
            page = self._next_page(self._pages, -1 if reverse else 0)
            self.size, self.nbytes = self.size - len(page), self.nbytes - page.nbytes
            yield reverse_records(page) if reverse else page

    def _next_page(self, pages: deque, end_idx: int) -> np.ndarray:
        """Pop a page from either end, coalescing small adjacent in-memory pages."""
        pop_page = pages.pop if end_idx else pages.popleft
        if isinstance(pages[end_idx], _SpilledRecords):
            return self.spool.read(pop_page())
        parts, nbytes = [], 0
        while (
            pages
            and isinstance(pages[end_idx], np.ndarray)
            and 2 * nbytes < self.spool.page_bytes
        ):
            parts.append(pop_page())
            nbytes += parts[-1].nbytes
        self.spool.charge(self, -nbytes)
        return concat_records(parts[::-1] if end_idx else parts)


class _KeyRange(NamedTuple):
    """A key range starting at ``lowest``, with one tape per bucket of ``2 ** shift`` keys."""

    lowest: int
    shift: int
    tapes: list[Tape]


class PriorityQueue:
    """A min-priority queue on the integer field ``key``, with ties broken by insertion order.

    The queue is monotone: a pushed key must not be less than any key already popped. This allows a
    radix heap. Records are bucketed by key range on unsorted tapes, and the first bucket is split
    until it fits in a page or covers a single key. Only that page, the head, is kept sorted.
    """

    def __init__(
        self,
        spool: Spool,
        min_key: int,
        max_key: int,
        head_records: int = _HEAD_RECORDS,
    ):
        self._spool = spool
        self._head_records = head_records
        self._ranges: list[_KeyRange] = []
        self._divide(min_key, (max_key - min_key).bit_length(), _FANOUT_BITS)
        self._arrived, self._arrived_bytes = [], 0
        self._head = np.empty(0)

    def push(self, records: np.ndarray) -> None:
        """Add records to the queue."""
        if len(self._head):
            belongs_in_head = records["key"] < self._head["key"][-1]
            if belongs_in_head.any():
                self._head = _stable_sort(
                    concat_records([self._head, records.compress(belongs_in_head)])
                )
                records = records.compress(~belongs_in_head)
        self._arrived.append(records)
        self._arrived_bytes += records.nbytes
        if self._arrived_bytes > self._spool.page_bytes:
            self._file_arrivals()

    def peek(self) -> np.ndarray:
        """Return the next sorted batch without removing it. It is empty only if the queue is."""
        if not len(self._head):
            self._file_arrivals()
            self._refill()
        return self._head

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the first ``count`` records of the batch from :meth:`peek`."""
        popped, self._head = self._head[:count], self._head[count:]
        return popped

    def _file_arrivals(self) -> None:
        if self._arrived_bytes:
            self._file(concat_records(self._arrived), self._ranges)
        self._arrived, self._arrived_bytes = [], 0

    def _file(self, records: np.ndarray, ranges: list[_KeyRange]) -> None:
        """Append each record to its bucket's tape in the narrowest range containing its key."""
        keys = records["key"].astype(np.int64)
        tapes = []
        buckets = None
        for min_key, shift, range_tapes in ranges:
            local_idx = keys - min_key >> shift
            buckets = (
                local_idx
                if buckets is None
                else np.where(
                    local_idx < len(range_tapes), local_idx + len(tapes), buckets
                )
            )
            tapes += range_tapes
        buckets = buckets.astype(np.min_scalar_type(len(tapes)))
        records = records.take(np.argsort(buckets, kind="stable"))
        counts = np.bincount(buckets)
        nonempty_buckets = np.flatnonzero(counts)
        ends = np.cumsum(counts[nonempty_buckets]).tolist()
        for bucket, start, end in zip(nonempty_buckets.tolist(), [0, *ends], ends):
            tapes[bucket].append(records[start:end])

    def _divide(self, min_key: int, width_bits: int, fanout_bits: int) -> None:
        shift = max(width_bits - fanout_bits, 0)
        tapes = [Tape(self._spool) for _ in range(1 << width_bits - shift)]
        self._ranges.append(_KeyRange(min_key, shift, tapes))

    def _refill(self) -> None:
        while not len(self._head):
            min_key, shift, tapes = self._ranges[-1]
            bucket = next((i for i, tape in enumerate(tapes) if tape.size), None)
            if bucket is None:
                if len(self._ranges) == 1:
                    return
                self._ranges.pop()
                continue
            tape = tapes[bucket]
            fill_ratio = max(
                2 * tape.nbytes / self._spool.page_bytes, tape.size / self._head_records
            )
            if not shift:
                self._head = next(tape.drain())
            elif fill_ratio <= 1:
                self._head = _stable_sort(concat_records(list(tape.drain())))
            else:
                fanout_bits = min(int(fill_ratio).bit_length() + 1, _FANOUT_BITS)
                self._divide(min_key + (bucket << shift), shift, fanout_bits)
                for page in tape.drain():
                    self._file(page, self._ranges[-1:])


def _stable_sort(records: np.ndarray) -> np.ndarray:
    """Stable-sort by key, packing the row index into each key for a faster sort when it fits."""
    keys = records["key"].astype(np.int64)
    index_bits = len(records).bit_length()
    keys -= keys.min()
    if keys.max() >> 63 - index_bits:
        return records.take(np.argsort(keys, kind="stable"))
    return records.take(
        np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1
    )


def sort_by_key(
    spool: Spool, pages: Iterable[np.ndarray], max_key: int
) -> Iterator[np.ndarray]:
    """Stable-sort records by ``key``, which must be between 0 and ``max_key``."""
    queue = PriorityQueue(spool, 0, max_key, head_records=spool.page_bytes)
    for page in pages:
        queue.push(page)
    while count := len(queue.peek()):
        yield queue.pop(count)
