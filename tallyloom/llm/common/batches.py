"""Moving between Arrow batches and NumPy inside a task, with a bounded amount of text at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.common.arrays import lengths_to_offsets, find_runs

# What a row costs besides its text, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64


class WordSpans(NamedTuple):
    """The byte spans of the words of some texts, and which words belong to which text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """Texts as one array of UTF-8 bytes. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """View a string or binary column. Null counts as empty."""
        column = as_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Give the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        large = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return large.cast(pa.binary())

    def lower_ascii(self) -> "Texts":
        """Turn A to Z into lower case."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self._replace(data=self.data + is_upper * np.uint8(32))

    def words(self) -> WordSpans:
        """Find the runs of bytes other than space and the controls from tab to carriage return."""
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        is_joined = np.zeros(len(self.data) + 1, dtype=bool)
        is_joined[1:-1] = in_word[1:] & in_word[:-1]
        is_joined[self.bounds] = False
        starts = np.flatnonzero(in_word > is_joined[:-1])
        ends = np.flatnonzero(in_word > is_joined[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Give a column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Make a column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the lists of a column."""
    return as_contiguous_array(pc.list_flatten(column)).to_numpy(zero_copy_only=False)


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds under ``max_bytes`` of text besides its last row."""
    for batch in batches:
        for start, length in zip(
            *find_runs(lengths_to_offsets(_row_sizes(batch))[:-1] // max_bytes)
        ):
            yield batch.slice(start, length)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by ``key`` into tables of whole groups.

    A table ends at the first change of key after ``max_bytes``. Handling many small groups at once
    spares a call for each; the caller must see to it that no single group is too large.
    """
    held, size, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        before = lengths_to_offsets(_row_sizes(batch))
        cuts, start = find_runs(keys)[0], 0
        if len(keys) and keys[0] == last_key:
            cuts = cuts[1:]
        while (
            due := np.searchsorted(before[cuts], before[start] + max_bytes - size)
        ) < len(cuts):
            yield pa.Table.from_batches([*held, batch[start : cuts[due]]])
            held, size, start = [], 0, cuts[due]
        if start < len(batch):
            held.append(batch[start:])
            size = size + before[-1] - before[start]
            last_key = keys[-1]
    if held:
        yield pa.Table.from_batches(held)
