"""Cross-document substring deduplication at the byte level, using sharded suffix arrays.

Anchors filter out text that cannot be duplicated and partition the rest into fragments, so that
all occurrences of a substring land in the same shard. Each shard sorts its suffixes in external
memory. Suffixes with a long enough common prefix are adjacent, and all except those from the
earliest document are marked as duplicates. The ``age`` column holds the document ID, so the
smallest value identifies the earliest document.

A substring that is too frequent for one shard is salted across several shards, called lanes. Each
lane marks its local duplicates and reports its earliest occurrences, and a final aggregation
resolves those across lanes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import Texts, rebatch_by_group, as_contiguous_array
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.llm.repeats.blocks import (
    DEFAULT_BLOCK_BYTES,
    AnchorScheme,
    merge_spans_by_text,
    store_blocks,
)
from tallyloom.llm.repeats.external import Spool, Tape, sort_by_key
from tallyloom.llm.repeats.induced_sort import suffix_array
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.filesystem import qualify_path
from tallyloom.sources.scratch import new_scratch_path, scratch_table

_FRAGMENTS = "shard bigint, in_lane boolean, block bigint, start bigint, age bigint, content binary"
_MARKS = "block bigint, start bigint, end bigint, age bigint, undecided binary"
_RESULT = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept binary"
)

_FRAGMENT_WINDOWS = 2048

# Separates fragments to keep runs of the same byte short, as induced sorting handles them serially.
_SEPARATOR = 0xFF


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    *,
    shard_bytes: int = 3 << 20,
    memory_bytes: int = 56 << 20,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed``
    spans and the ``kept`` bytes, which may be cut mid-character. Text is UTF-8 encoded, matches
    never cross document boundaries, and duplicates are detected in the original input only.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, so
    duplicate rows get the same result. Null IDs sort last. Each sort buffers about ``memory_bytes``
    of tuples and spills the rest to the shared folder. Size parameters do not affect the result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    spark = docs.sparkSession
    blocks = store_blocks(docs, block_bytes)
    anchors = AnchorScheme(
        tuple, length, length // 2 + 1, 2 * shard_bytes, within_texts=False
    )
    spill_dir = qualify_path(spark, new_scratch_path(spark, "queues"))

    def mark_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in rebatch_by_group(batches, "shard", shard_bytes):
            with Spool(spill_dir, memory_bytes) as spool:
                yield from _find_duplicate_spans(fragments, length, spool)

    marked_spans = scratch_table(
        blocks.visit(
            anchors.shared(blocks), partial(_extract_fragments, anchors), _FRAGMENTS
        )
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(mark_duplicates, _MARKS)
    )
    unresolved = marked_spans.filter(F.col("undecided").isNotNull())
    resolved = with_group_aggregates(
        unresolved, ["undecided"], [F.min("age").alias("oldest")], salt="block"
    )
    removed = marked_spans.filter(F.col("undecided").isNull()).unionByName(
        resolved.filter(F.col("age") > F.col("oldest")).drop("oldest")
    )
    return blocks.visit(removed.select("block", "start", "end"), _remove_spans, _RESULT)


def _extract_fragments(
    anchors: AnchorScheme, block: int, docs: pa.RecordBatch, replies: pa.Table
) -> pa.Table:
    """Extract a block's fragments: runs of consecutive windows that share a routing key."""
    texts = Texts.of(docs["text"])
    shared = anchors.shared_runs(*texts, replies)
    skipped_bytes = shared.starts - arrays.lengths_to_offsets(shared.lengths)[:-1]
    doc_idx = np.searchsorted(texts.bounds, shared.starts, "right") - 1
    # An anchor run longer than a window implies periodic text, which induced sorting handles one
    # period at a time. Short fragments of it sort quickly, and most of them are identical.
    max_windows = np.where(
        shared.lengths > anchors.window, anchors.window, _FRAGMENT_WINDOWS
    )
    run_starts, _ = arrays.find_runs(
        skipped_bytes, doc_idx, shared.routes, shared.lanes, max_windows
    )
    n_windows = np.add.reduceat(shared.lengths, run_starts)

    n_fragments = -(-n_windows // max_windows[run_starts])
    run_idx = np.repeat(run_starts, n_fragments)
    offsets = arrays.concat_ranges(0, n_fragments) * max_windows[run_idx]
    starts = shared.starts[run_idx] + offsets
    n_lanes = shared.lanes[run_idx].astype(np.uint64)
    sizes = (
        np.minimum(np.repeat(n_windows, n_fragments) - offsets, max_windows[run_idx])
        + anchors.window
        - 1
    )
    salt = arrays.hash_rows(np.full(len(run_idx), block), starts) % n_lanes
    data = texts.data.tobytes()
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.table(
        {
            "shard": arrays.hash_rows(shared.routes[run_idx], n_lanes, salt).view(
                np.int64
            ),
            "in_lane": n_lanes > 1,
            "block": np.full(len(run_idx), block),
            "start": starts,
            "age": docs["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .take(doc_idx[run_idx]),
            "content": pa.array([data[start:end] for start, end in spans], pa.binary()),
        }
    )


def _find_duplicate_spans(
    fragments: pa.Table, length: int, spool: Spool
) -> Iterator[pa.RecordBatch]:
    """Yield spans found in an earlier document of this shard, and windows to resolve across lanes.

    Identical fragments are deduplicated before suffix sorting. Each occurrence's document is then
    compared with the earliest document that contains the same window.
    """
    encoded = as_contiguous_array(fragments["content"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = Texts.of(encoded.dictionary)
    doc_ids, doc_ranks = np.unique(fragments["age"].to_numpy(), return_inverse=True)
    order = np.lexsort((doc_ranks, codes))
    group_bounds = arrays.lengths_to_offsets(np.bincount(codes))
    bounds = distinct.bounds + np.arange(len(distinct.bounds))
    text = np.insert(distinct.data, distinct.bounds[1:], _SEPARATOR)
    is_salted, block, start = (
        fragments[name].to_numpy() for name in ("in_lane", "block", "start")
    )

    def build_span_batch(
        row_idx: np.ndarray,
        positions: np.ndarray,
        n_windows: np.ndarray | int,
        content: pa.Array,
    ):
        span_start = start[row_idx] + positions - bounds[codes[row_idx]]
        columns = (
            block[row_idx],
            span_start,
            span_start + n_windows + length - 1,
            doc_ids[doc_ranks[row_idx]],
            content,
        )
        return pa.record_batch(
            list(columns), ["block", "start", "end", "age", "undecided"]
        )

    for page in _find_oldest_occurrences(
        Tape(spool, [text]), bounds, doc_ranks[order[group_bounds[:-1]]], length
    ):
        run_starts, n_windows = arrays.find_runs(
            page["key"] - np.arange(len(page)), page["age"]
        )
        run_codes = np.searchsorted(bounds, page["key"][run_starts], "right") - 1
        counts = group_bounds[run_codes + 1] - group_bounds[run_codes]
        row_idx = order[arrays.concat_ranges(group_bounds[run_codes], counts)]
        run_starts, n_windows = np.repeat(run_starts, counts), np.repeat(
            n_windows, counts
        )
        positions, is_duplicate = (
            page["key"][run_starts],
            page["age"][run_starts] < doc_ranks[row_idx],
        )
        null_content = pa.nulls(is_duplicate.sum(), pa.binary())
        yield build_span_batch(
            row_idx[is_duplicate],
            positions[is_duplicate],
            n_windows[is_duplicate],
            null_content,
        )

        if (is_pending := is_salted[row_idx] & ~is_duplicate).any():
            positions, row_idx = arrays.concat_ranges(
                positions[is_pending], n_windows[is_pending]
            ), row_idx.repeat(n_windows * is_pending)
            window_bytes = np.lib.stride_tricks.sliding_window_view(text, length)[
                positions
            ].ravel()
            yield build_span_batch(
                row_idx,
                positions,
                1,
                Texts(window_bytes, np.arange(len(positions) + 1) * length).to_arrow(),
            )


def _find_oldest_occurrences(
    text: Tape, bounds: np.ndarray, doc_ranks: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield sorted window positions (``key``) with each window's minimum document rank (``age``).

    Identical windows are adjacent in the suffix array. For groups that cross page boundaries, the
    minimum is propagated in a forward pass followed by a backward pass.
    """
    spool, size = text.spool, text.size
    index_dtype = np.promote_types(np.min_scalar_type(-size), np.int32)
    record_dtype = np.dtype(
        [("key", index_dtype), ("age", index_dtype), ("is_first", bool)], align=True
    )
    fragment_by_position = np.repeat(
        np.arange(len(doc_ranks), dtype=np.int32), np.diff(bounds)
    )
    sentinel = np.iinfo(index_dtype).max

    def scan_forward() -> Iterator[np.ndarray]:
        min_rank = sentinel
        for suffixes in suffix_array(text, length):
            positions = suffixes["position"].astype(np.int64)
            page = np.empty(len(suffixes), record_dtype)
            fragment_idx = fragment_by_position.take(positions)
            is_full_window = positions + length < bounds[1:].take(fragment_idx)
            page["key"] = np.where(is_full_window, positions, -1)
            page["is_first"] = suffixes["common"] < length
            window_ranks = np.where(
                is_full_window, doc_ranks.take(fragment_idx), sentinel
            )
            page["age"] = _min_per_run(window_ranks, page["is_first"], min_rank)
            min_rank = page["age"][-1]
            yield page

    def scan_backward() -> Iterator[np.ndarray]:
        min_rank = sentinel
        for page in Tape(spool, scan_forward()).drain(reverse=True):
            is_last = np.append(False, page["is_first"][:-1])
            page["age"] = _min_per_run(page["age"], is_last, min_rank)
            min_rank = sentinel if page["is_first"][-1] else page["age"][-1]
            yield page.compress(page["key"] >= 0)

    return sort_by_key(spool, scan_backward(), size)


def _min_per_run(
    values: np.ndarray, is_run_start: np.ndarray, carry: int
) -> np.ndarray:
    """Replace each value with its run's minimum. ``carry`` seeds the run already in progress."""
    starts = np.flatnonzero(np.append(True, is_run_start))
    run_minimums = np.minimum.reduceat(np.append(carry, values), starts)
    return run_minimums.take(np.cumsum(is_run_start))


def _remove_spans(_: int, docs: pa.RecordBatch, removed: pa.Table) -> pa.Table:
    texts = Texts.of(docs["text"])
    starts = removed["start"].to_numpy()
    ends = removed["end"].to_numpy()
    is_removed, n_removed, spans = merge_spans_by_text(texts.bounds, starts, ends)
    retained_texts = Texts(
        texts.data[~is_removed], texts.bounds - arrays.lengths_to_offsets(n_removed)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "n_removed": n_removed,
            "removed": spans,
            "kept": retained_texts.to_arrow(),
        }
    )
