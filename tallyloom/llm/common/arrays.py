"""NumPy building blocks for work on a batch of texts inside a task."""

from collections.abc import Callable

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Elementwise passes over this many values stay in the processor's cache.
CHUNK_SIZE = 1 << 15

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Hash the rows of some integer columns."""
    hashes = mix(first)
    for column in others:
        hashes = mix(
            hashes * GOLDEN_RATIO_64 + column.astype(np.uint64) + GOLDEN_RATIO_64
        )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Give the edges of consecutive stretches of these lengths, from 0 to their total."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the spans that overlap or touch, and give them in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), dtype=bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark which of ``size`` places lie in some ordered spans that don't overlap."""
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine each ``width`` consecutive values, by doubling the stretch that a value covers."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:], reach)
        reach += step
    return values


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Give the least of each ``width`` consecutive values."""
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width`` consecutive integers."""

    def join(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
        joined = left * np.uint64(pow(int(GOLDEN_RATIO_64), reach, 1 << 64))
        joined += right
        return joined

    return apply_sliding_in_chunks(
        values,
        width,
        lambda part: mix(_sliding_reduce(part.astype(np.uint64), width, join)),
    )


def apply_sliding_in_chunks(
    values: np.ndarray, width: int, compute: Callable
) -> np.ndarray:
    """Apply a function that gives a result per ``width`` consecutive values, chunk by chunk."""
    starts = range(0, max(len(values) - width + 1, 1), CHUNK_SIZE)
    return np.concatenate(
        [compute(values[start : start + CHUNK_SIZE + width - 1]) for start in starts]
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of an array of bytes, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=1)

    def limbs(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = eights[places] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix(content + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = limbs(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    owners = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    rest = limbs(starts[owners] + skipped, lengths[owners] - skipped)
    hashes[long] += np.add.reduceat(rest, lengths_to_offsets(further)[:-1])
    return hashes
