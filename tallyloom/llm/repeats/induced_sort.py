"""External-memory induced suffix sorting, based on eSAIS (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is greater than the next one and *S-type* otherwise. The text is split
wherever an S-type suffix follows an L-type one (an *LMS* position), and long substrings are split
further. Ranking the substrings gives a reduced text about a third as long, whose suffixes are sorted
recursively to order the LMS suffixes. An ascending pass over a priority queue then induces the
L-type suffixes from them, and a descending pass induces the S-type suffixes.

No random access is needed: each queued tuple carries the symbols preceding its suffix and its
longest common prefix (LCP) length with its neighbour, so texts of any size can stream from tapes.

A *code* combines a symbol and its suffix type: odd for L-type, even for S-type, 0 outside the text.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.common.arrays import run_start_mask
from tallyloom.llm.repeats.external import (
    PriorityQueue,
    Spool,
    Tape,
    concat_records,
    sort_by_key,
)

# Maximum substring length in symbols, so seven 9-bit codes identify a substring of bytes.
_SPAN = 6
_BYTE_CODES = 512
_MIN_TUPLES = 256
_KEY_VALUE_DTYPE = np.dtype([("key", np.int64), ("value", np.int64)])


def suffix_array(text: Tape, max_lcp: int) -> Iterator[np.ndarray]:
    """Return the suffixes of a tape of bytes in descending order, as an iterator of pages.

    Each record has a ``position`` and, in ``common``, its LCP with the previous one up to ``max_lcp``.
    """
    return _RecursionLevel(text, 256, max_lcp).sort() if text.size else iter(())


class _RecordReader:
    """Reads batches of any size from an iterator of record pages."""

    def __init__(self, pages: Iterator[np.ndarray]):
        self._pages, self._rest = pages, []

    def take(self, count: int) -> np.ndarray:
        while sum(map(len, self._rest)) < count:
            self._rest.append(next(self._pages))
        records = concat_records(self._rest)
        self._rest = [records[count:]]
        return records[:count]


class _RecursionLevel:
    """One recursion level of the suffix sort. LCPs are tracked only if ``max_lcp`` is nonzero."""

    def __init__(self, text: Tape, alphabet_size: int, max_lcp: int = 0):
        self._text = text
        self._spool = text.spool
        self._size = text.size
        self._depth = max_lcp
        self._top_code = 2 * alphabet_size - 1
        self._code = np.min_scalar_type(-self._top_code - 2)
        position_dtype = np.min_scalar_type(-text.size - 1)
        # `used` counts codes consumed from `before`, which is refilled at a split point (`reach`).
        fields = [
            ("position", position_dtype),
            ("key", self._code),
            ("before", self._code, _SPAN + 1),
        ]
        fields += [("used", np.int8), ("reach", np.int8)]
        if max_lcp:
            # `run` is the length of the suffix's leading run of equal symbols.
            fields += [
                (name, np.min_scalar_type(max_lcp + 1)) for name in ("common", "run")
            ]
        self._tuple = np.dtype(fields, align=True)

    def sort(self) -> Iterator[np.ndarray]:
        """Return pages of tuples for all suffixes, in descending order."""
        spool = self._spool
        ascending_queue = PriorityQueue(spool, 0, self._top_code)
        l_splits, s_splits = Tape(spool), Tape(spool)
        for boundaries, is_lms in self._sorted_cuts():
            is_l_type = boundaries["key"] & 1 == 1
            ascending_queue.push(boundaries.compress(is_lms))
            l_splits.append(boundaries.compress(is_l_type))
            s_splits.append(boundaries.compress(~is_l_type & ~is_lms))

        ascending_pages = self._sweep(
            ascending_queue, _RecordReader(l_splits.drain()), sign=1
        )
        l_suffixes = Tape(
            spool, (page.compress(page["key"] & 1) for page in ascending_pages)
        )
        descending_queue = PriorityQueue(spool, -self._top_code, 0)
        carry_lcp = 0
        for page in l_suffixes.drain(reverse=True):
            page["key"] *= -1
            if self._depth:
                # Reversing the order shifts each LCP to the other suffix of its pair.
                page["common"], carry_lcp = (
                    np.append(carry_lcp, page["common"][:-1]),
                    page["common"][-1],
                )
            descending_queue.push(page)
        return self._sweep(
            descending_queue, _RecordReader(s_splits.drain(reverse=True)), sign=-1
        )

    def _sorted_cuts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix tuples at substring boundaries in ascending order, with an LMS mask."""
        boundaries, substrings = self._cut()
        count = boundaries.size
        ranks = _RecordReader(_rank_suffixes(substrings, self._top_code).drain())
        ranked = (_with_key(page, ranks.take(len(page))) for page in boundaries.drain())
        prev_lms = None
        for page in sort_by_key(self._spool, ranked, count):
            tuples = page["tuple"].copy().view(self._tuple)
            is_lms = (tuples["key"] & 1 == 0) & (tuples["before"][:, 0] & 1 == 1)
            if self._depth and is_lms.any():
                lms_records = page.compress(is_lms)
                paired = concat_records(
                    [lms_records[:1] if prev_lms is None else prev_lms, lms_records]
                )
                prefixes = paired["start"]
                prev_lms = lms_records[-1:]
                suffix_lengths = (
                    self._size - paired["tuple"].view(self._tuple)["position"]
                )
                lcp = np.minimum(
                    _common_prefix_lengths(prefixes[1:], prefixes[:-1]),
                    suffix_lengths[:-1],
                )
                run_lengths = _common_prefix_lengths(prefixes[1:], prefixes[1:, :1])
                tuples["common"][is_lms], tuples["run"][is_lms] = lcp, run_lengths
            yield tuples, is_lms

    def _codes_backwards(self) -> Iterator[np.ndarray]:
        """Yield codes in reverse text order. A symbol equal to its successor inherits its type."""
        last_symbol, last_is_s_type = -1, True
        for page in self._text.drain(reverse=True):
            for symbols in _iter_chunks(page, self._spool.page_bytes // 8):
                deltas = np.diff(
                    symbols.astype(self._code), prepend=self._code.type(last_symbol)
                )
                differs = deltas != 0
                is_s_type = np.append(
                    last_is_s_type, deltas.compress(differs) < 0
                ).take(np.cumsum(differs))
                last_symbol = symbols[-1]
                last_is_s_type = is_s_type[-1]
                yield 2 * symbols.astype(self._code) + 1 + is_s_type

    def _cut(self) -> tuple[Tape, Tape]:
        """Split the text and return the boundary tuples and substring codes, both in text order."""
        lookbehind = _SPAN + 1
        lookahead = max(_SPAN, self._depth)
        raw_dtype = f"V{self._tuple.itemsize}"
        prefix_dtype = (np.uint8, (self._depth,))
        boundary_dtype = np.dtype(
            [("key", np.int64), ("tuple", raw_dtype), ("start", prefix_dtype)],
            align=True,
        )
        substring_dtype = np.dtype(
            _KEY_VALUE_DTYPE.descr + [("codes", self._code, _SPAN + 1)], align=True
        )
        boundaries = Tape(self._spool)
        substrings = Tape(self._spool)

        pages = Tape(self._spool, self._codes_backwards()).drain(reverse=True)
        chunk_size = self._spool.page_bytes // 16
        chunks = (chunk for page in pages for chunk in _iter_chunks(page, chunk_size))
        codes = np.zeros(lookbehind, self._code)
        offset = 0
        last_lms = 0
        last_boundary = (0, True)
        for chunk in chain(chunks, [np.zeros(lookahead + 1, self._code)]):
            codes = np.concatenate((codes, chunk))
            count = len(codes) - lookbehind - lookahead
            if count <= 0:
                continue
            positions = np.arange(offset, offset + count)
            is_l_type = codes & 1 == 1
            is_lms = (
                is_l_type[lookbehind - 1 :][:count] > is_l_type[lookbehind:][:count]
            )
            lms_positions = np.maximum.accumulate(
                np.maximum(positions * is_lms, last_lms)
            )
            boundary_idx = np.flatnonzero(
                (positions - lms_positions) // _SPAN * _SPAN
                == positions - lms_positions
            )
            if len(boundary_idx):
                tuples = np.zeros(len(boundary_idx), self._tuple)
                tuples["position"], tuples["key"] = (
                    positions[boundary_idx],
                    codes[lookbehind + boundary_idx],
                )
                windows = sliding_window_view(codes, _SPAN + 1)
                tuples["before"] = windows[boundary_idx, ::-1]
                follows_lms = np.append(last_boundary[1], is_lms[boundary_idx[:-1]])
                distance = np.diff(positions[boundary_idx], prepend=last_boundary[0])
                tuples["reach"] = np.where(follows_lms, -1, distance)
                last_boundary = positions[boundary_idx[-1]], is_lms[boundary_idx[-1]]

                boundary_page = np.zeros(len(boundary_idx), boundary_dtype)
                substring_page = np.zeros(len(boundary_idx), substring_dtype)
                boundary_page["tuple"] = tuples.view(raw_dtype)
                symbols = ((codes - 1) >> 1).astype(np.uint8)
                boundary_page["start"] = sliding_window_view(symbols, self._depth)[
                    lookbehind + boundary_idx
                ]
                substring_page["value"] = boundaries.size + np.arange(len(boundary_idx))
                substring_page["codes"] = windows[lookbehind + boundary_idx]
                boundaries.append(boundary_page)
                substrings.append(substring_page)
            codes = codes[count:]
            offset = offset + count
            last_lms = lms_positions[-1]
        return boundaries, substrings

    def _sweep(
        self, queue: PriorityQueue, splits: _RecordReader, sign: int
    ) -> Iterator[np.ndarray]:
        """Drain the queue in order, inducing L-type predecessors if ``sign`` is 1, else S-type."""
        lcp_tracker = _LcpTracker(self._depth) if self._depth else None
        batch_size = _MIN_TUPLES
        while len(head := queue.peek()[:batch_size]):
            page, num_consumed, key_bound = self._next_in_order(head, sign)
            queue.pop(num_consumed)
            batch_size = max(4 * num_consumed, batch_size // 2, _MIN_TUPLES)

            refill_idx = np.flatnonzero(page["used"] == page["reach"])
            if len(refill_idx):
                # Split points are stored and reached in sorted order, so a sequential read suffices.
                split_tuples = splits.take(len(refill_idx))
                for name in ("before", "used", "reach"):
                    page[name][refill_idx] = split_tuples[name]
            keys = self._induced_keys(page, sign)
            sources = np.flatnonzero((keys >= key_bound) & (keys <= self._top_code))
            if lcp_tracker:
                sources = sources[np.argsort(keys[sources], kind="stable")]
            induced = _induce_predecessors(page, sources, keys)
            if lcp_tracker:
                lcp_tracker.induce(page, sources, induced)
            queue.push(induced)
            yield page

    def _induced_keys(self, tuples: np.ndarray, sign: int) -> np.ndarray:
        """Return each predecessor's key, or a sentinel above all keys if this pass skips its type."""
        codes = tuples["before"][np.arange(len(tuples)), tuples["used"]]
        is_induced = codes & 1 == 1 if sign > 0 else (codes & 1 == 0) & (codes > 0)
        return np.where(is_induced, sign * codes, self._top_code + 1)

    def _next_in_order(
        self, head: np.ndarray, sign: int
    ) -> tuple[np.ndarray, int, int]:
        """Return the next sorted batch, the number of tuples consumed from ``head``, and a key bound.

        Predecessors with keys below the bound sort before part of ``head``, so they are induced
        here and merged in. If that is not yet possible, because it depends on a pending split
        point or an LCP value, the bound is lowered instead.
        """
        key_bound = head["key"][-1]
        generations = [head]
        sources = []
        num_processed = 0
        while len(frontier := generations[-1]):
            keys = self._induced_keys(frontier, sign)
            is_blocked = bool(self._depth) | (frontier["used"] == frontier["reach"])
            key_bound = keys.compress(is_blocked).min(initial=key_bound)
            merge_idx = np.flatnonzero(keys < key_bound)
            generations.append(_induce_predecessors(frontier, merge_idx, keys))
            sources.append(num_processed + merge_idx)
            num_processed += len(frontier)
        num_consumed = np.count_nonzero(head["key"] <= key_bound)
        if num_processed == len(head):
            return head[:num_consumed], num_consumed, key_bound

        # Break key ties by source order. Each iteration finalises the ranks of one more generation.
        candidates = concat_records(generations)
        source_idx = np.concatenate(sources)
        keys = candidates["key"][len(head) :]
        base_ranks = np.searchsorted(head["key"], keys, "right") * len(candidates)
        ranks = np.append((np.arange(len(head)) + 1) * len(candidates) - 1, base_ranks)
        for _ in sources[1:]:
            order = np.lexsort((ranks[source_idx], keys))
            ranks[len(head) + order] = base_ranks[order] + np.arange(len(order))
        count = num_consumed + np.count_nonzero(keys < key_bound)
        return (
            candidates.take(np.argsort(ranks, kind="stable")[:count]),
            num_consumed,
            key_bound,
        )


def _induce_predecessors(
    tuples: np.ndarray, sources: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    induced = tuples.take(sources)
    induced["key"] = keys.take(sources)
    induced["position"] -= 1
    induced["used"] += 1
    return induced


class _LcpTracker:
    """Maintains LCP values during an induction pass (Fischer, 2011)."""

    def __init__(self, max_lcp: int):
        self._depth, self._code, self._run = max_lcp, 0, 0
        self._least_since = np.zeros(_BYTE_CODES, dtype=np.min_scalar_type(max_lcp + 1))

    def induce(
        self, page: np.ndarray, sources: np.ndarray, induced: np.ndarray
    ) -> None:
        """Finalise a page's LCP values and compute those of its induced tuples.

        The LCP of two adjacent suffixes with the same code is one more than the minimum LCP
        between their sources. ``induced`` must be sorted by code.
        """
        codes = np.append(self._code, np.abs(page["key"]))
        run_lengths = np.append(self._run, page["run"])
        self._code, self._run = codes[-1], run_lengths[-1]
        code_starts = np.flatnonzero(codes[1:] != codes[:-1])
        same_symbol = (codes[code_starts] + 1) >> 1 == (codes[code_starts + 1] + 1) >> 1
        page["common"][code_starts] = (
            np.minimum(run_lengths[code_starts], run_lengths[code_starts + 1])
            * same_symbol
        )

        lcp = np.append(page["common"], self._least_since.dtype.type(self._depth))
        prev_min_lcp, self._least_since = self._least_since, np.minimum(
            self._least_since, lcp.min()
        )
        if not len(sources):
            return
        is_first = run_start_mask(induced["key"])
        first_sources = sources[is_first]
        last_sources = sources[np.append(is_first[1:], True)]
        target_codes = np.abs(induced["key"][is_first])
        min_lcp = np.roll(np.minimum.reduceat(lcp, sources + 1), 1)
        min_lcp[is_first] = np.minimum(
            prev_min_lcp[target_codes], np.minimum.accumulate(lcp)[first_sources]
        )
        self._least_since[target_codes] = np.minimum.accumulate(lcp[::-1])[::-1][
            last_sources + 1
        ]
        induced["common"] = np.minimum(min_lcp + 1, self._depth)
        extends_run = induced["key"] == page["key"][sources]
        induced["run"] = np.minimum(induced["run"] * extends_run + 1, self._depth)


def _rank_suffixes(substrings: Tape, max_code: int) -> Tape:
    """Return the boundary suffixes' ranks in text order, recursing if any substrings are equal.

    Substrings are ranked by sorting on their current rank plus as many more codes as fit in a key.
    """
    spool = substrings.spool
    count = substrings.size
    code_bits = max_code.bit_length()
    num_ranks, next_column = 1, 0
    while next_column <= _SPAN and num_ranks < count:
        columns = range(
            next_column,
            min(
                _SPAN + 1,
                next_column + (63 - (num_ranks - 1).bit_length()) // code_bits,
            ),
        )
        keyed_pages = (
            _with_key(page, _extend_sort_keys(page, columns, code_bits))
            for page in substrings.drain()
        )
        sorted_pages = sort_by_key(
            spool, keyed_pages, (num_ranks << code_bits * len(columns)) - 1
        )
        substrings, num_ranks, last_key, next_column = (
            Tape(spool),
            0,
            -1,
            columns[-1] + 1,
        )
        for page in sorted_pages:
            dense_ranks = num_ranks + np.cumsum(
                np.diff(page["key"], prepend=last_key) != 0
            )
            num_ranks = int(dense_ranks[-1])
            last_key = page["key"][-1]
            substrings.append(_with_key(page, dense_ranks - 1))

    reduced_text = _permute_values(
        spool, ((page["value"], page["key"]) for page in substrings.drain()), count
    )
    if num_ranks == count:
        return reduced_text
    return _permute_values(
        spool,
        _iter_descending_ranks(_RecursionLevel(reduced_text, num_ranks).sort(), count),
        count,
    )


def _extend_sort_keys(
    substrings: np.ndarray, columns: range, code_bits: int
) -> np.ndarray:
    keys = substrings["key"]
    for column in columns:
        keys = keys << code_bits | substrings["codes"][:, column]
    return keys


def _iter_descending_ranks(pages: Iterable[np.ndarray], count: int) -> Iterator[tuple]:
    for page in pages:
        yield page["position"], count - 1 - np.arange(len(page))
        count -= len(page)


def _permute_values(spool: Spool, pairs: Iterable[tuple], count: int) -> Tape:
    """Sort values by index, given pages of ``(indices, values)``. Both must be below ``count``."""
    int_dtype = np.min_scalar_type(-count)

    def make_records(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        page = np.empty(len(indices), [("key", int_dtype), ("value", int_dtype)])
        page["key"], page["value"] = indices, values
        return page

    sorted_pages = sort_by_key(spool, (make_records(*pair) for pair in pairs), count)
    return Tape(spool, (page["value"] for page in sorted_pages))


def _with_key(page: np.ndarray, keys: np.ndarray) -> np.ndarray:
    page["key"] = keys
    return page


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix lengths of two matrices."""
    differs = left != right
    first_mismatch = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        differs.shape[1],
    )
