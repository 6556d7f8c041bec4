"""Exact substring deduplication at the word level, using de Bruijn graph compaction.

The graph is built from hashes, so each run of words along a repeated path is verified by comparing
its SHA-256 digest with that of the corresponding source span. A mismatch indicates a hash
collision, in which case the windows on that path fall back to exact comparison.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import Texts, WordSpans
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.llm.repeats.blocks import (
    DEFAULT_BLOCK_BYTES,
    merge_spans_by_text,
    store_blocks,
)
from tallyloom.llm.repeats.de_bruijn import ROUTE_EDGES, hash_edges, find_repeated_paths
from tallyloom.sources.scratch import scratch_table

_PATH_KEYS = ["source_block", "path"]
_RUNS_SCHEMA = (
    "block bigint, start bigint, n_words bigint, source_block bigint, path int, offset bigint, "
    "digest binary, spelling binary"
)
_WINDOWS_SCHEMA = "block bigint, start bigint, n_words bigint, words binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_words(
    docs: DataFrame,
    length: int = 35,
    *,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    route_edges: int = ROUTE_EDGES,
    node_bits: int = 32,
) -> DataFrame:
    """Remove every sequence of ``length`` consecutive words that occurs more than once.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed``
    spans as word offsets, and the ``kept`` words joined by single spaces. Words are split on ASCII
    whitespace and compared without normalisation. All occurrences are removed, including those
    within a single document. Duplicates are detected in the original input only.

    Null or empty text has no words. IDs are not used for matching and may be null, so duplicate
    rows match each other. The size parameters and the graph's hash width do not affect the result.
    """
    if length < 3:
        raise ValueError("length must be at least 3")
    blocks = store_blocks(docs, block_bytes)
    paths = find_repeated_paths(blocks, length, node_bits, route_edges)
    runs = scratch_table(
        blocks.visit(paths, partial(_runs, length, node_bits), _RUNS_SCHEMA), "zstd"
    )
    mismatched_paths = scratch_table(_find_mismatched_paths(runs))

    repeated = runs.select("block", "start", "n_words")
    if not mismatched_paths.isEmpty():
        unverified_runs = runs.join(mismatched_paths, _PATH_KEYS, "left_semi").select(
            repeated.columns
        )
        windows = scratch_table(
            blocks.visit(
                unverified_runs, partial(_extract_windows, length), _WINDOWS_SCHEMA
            )
        )
        copy_count = F.count("*").alias("copies")
        is_duplicate = F.col("copies") > 1
        duplicates = with_group_aggregates(
            windows, ["words"], [copy_count], salt="block", having=is_duplicate
        )
        verified_runs = runs.join(mismatched_paths, _PATH_KEYS, "left_anti")
        repeated = verified_runs.select(repeated.columns).unionByName(
            duplicates.select(repeated.columns)
        )
    result = blocks.visit(repeated, _remove_spans, _RESULT_SCHEMA)
    return result.withColumn("kept", F.col("kept").cast("string"))


def _find_mismatched_paths(runs: DataFrame) -> DataFrame:
    """Find paths where a run's digest differs from the source. Identical runs are checked once."""
    is_source = F.col("spelling").isNotNull()
    sources = runs.filter(is_source).select(
        *_PATH_KEYS, F.col("spelling").cast("string")
    )
    distinct_runs = runs.select(*_PATH_KEYS, "offset", "n_words", "digest").distinct()
    space = F.lit(" ")
    n_words = F.col("n_words").cast("int")
    offset = F.col("offset").cast("int")
    source_prefix = F.call_function(
        "substring_index", "spelling", space, offset + n_words
    )
    source_span = F.call_function("substring_index", source_prefix, space, -n_words)
    is_verified = F.unhex(F.sha2(source_span, 256)).eqNullSafe(F.col("digest"))
    return (
        distinct_runs.join(sources, _PATH_KEYS, "left")
        .filter(~is_verified)
        .select(*_PATH_KEYS)
        .distinct()
    )


def _space_terminated_words(texts: Texts, words: WordSpans) -> Texts:
    """Return a ``Texts`` with one entry per word, each with a single trailing space."""
    data = np.append(texts.data, np.uint8(32))
    bounds = arrays.lengths_to_offsets(words.ends - words.starts + 1)
    run_starts, run_lengths = arrays.find_runs(words.starts - bounds[:-1])
    spans = zip(
        words.starts[run_starts].tolist(),
        words.ends[run_starts + run_lengths - 1].tolist(),
    )
    word_bytes = np.concatenate(
        [data[:0], *(data[start : end + 1] for start, end in spans)]
    )
    word_bytes[bounds[1:] - 1] = 32
    return Texts(word_bytes, bounds)


def _extract_span_bytes(
    texts: Texts, words: WordSpans, starts: np.ndarray, counts: np.ndarray
) -> list[bytes]:
    data, bounds = _space_terminated_words(texts, words)
    content = data.tobytes()
    spans = zip(bounds[starts].tolist(), bounds[starts + counts].tolist())
    return [content[start : end - 1] for start, end in spans]


def _runs(
    k: int, node_bits: int, block: int, docs: pa.RecordBatch, visits: pa.Table
) -> pa.Table:
    """Return a block's maximal word runs along repeated paths, with their SHA-256 digests."""
    texts = Texts.of(docs["text"])
    words = texts.words()
    word_hashes = arrays.hash_slices(
        texts.data, words.starts, words.ends - words.starts
    )
    edge_hashes = hash_edges(arrays.sliding_hashes(word_hashes, k - 1), node_bits)
    columns = ("position", "length", "source_block", "source", "path")
    position, length, source_block, source, path = (
        visits[name].to_numpy() for name in columns
    )

    # The graph stores only the first occurrence of an edge per block, so match the rest by hash.
    edge_positions = arrays.concat_ranges(position, length)
    visit_idx = np.repeat(np.arange(len(visits)), length)
    window_starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - k + 1, 0)
    )
    window_idx, match_idx = _find_all_matches(
        edge_hashes[window_starts], edge_hashes[edge_positions]
    )
    starts = window_starts[window_idx]
    visit_idx = visit_idx[match_idx]
    shift = edge_positions[match_idx] - position[visit_idx] + source[visit_idx] - starts

    order = np.lexsort((shift, path[visit_idx], source_block[visit_idx]))
    order = order[
        arrays.run_start_mask(
            starts[order], shift[order], source_block[visit_idx[order]]
        )
    ]
    starts = starts[order]
    shift = shift[order]
    visit_idx = visit_idx[order]
    first_idx, counts = arrays.find_runs(
        starts - np.arange(len(starts)), shift, path[visit_idx], source_block[visit_idx]
    )
    starts = starts[first_idx]
    shift = shift[first_idx]
    visit_idx = visit_idx[first_idx]
    n_words = counts + k - 1
    run_texts = _extract_span_bytes(texts, words, starts, n_words)
    is_source = (
        (source_block[visit_idx] == block) & (shift == 0) & (starts == path[visit_idx])
    )
    return pa.table(
        {
            "block": np.full(len(starts), block),
            "start": starts,
            "n_words": n_words,
            "source_block": source_block[visit_idx],
            "path": path[visit_idx],
            "offset": starts + shift - path[visit_idx],
            "digest": pa.array(
                [hashlib.sha256(text).digest() for text in run_texts], pa.binary()
            ),
            "spelling": pa.array(run_texts, pa.binary(), mask=~is_source),
        }
    )


def _find_all_matches(
    queries: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all matching (query, value) pairs, ordered by query index."""
    encoded = pa.array(values).dictionary_encode()
    value_codes = encoded.indices.to_numpy()
    query_codes = pc.index_in(queries, encoded.dictionary).fill_null(-1).to_numpy()
    query_idx = np.flatnonzero(query_codes >= 0)
    bounds = arrays.lengths_to_offsets(np.bincount(value_codes))
    counts = np.diff(bounds)[query_codes[query_idx]]
    value_idx = np.argsort(value_codes, kind="stable")[
        arrays.concat_ranges(bounds[query_codes[query_idx]], counts)
    ]
    return np.repeat(query_idx, counts), value_idx


def _extract_windows(
    k: int, block: int, docs: pa.RecordBatch, runs: pa.Table
) -> pa.Table:
    """Extract the text of every ``k``-word window in the given runs."""
    texts = Texts.of(docs["text"])
    starts = np.unique(
        arrays.concat_ranges(
            runs["start"].to_numpy(), runs["n_words"].to_numpy() - k + 1
        )
    )
    counts = np.full(len(starts), k)
    words = pa.array(
        _extract_span_bytes(texts, texts.words(), starts, counts), pa.binary()
    )
    return pa.table(
        {
            "block": np.full(len(starts), block),
            "start": starts,
            "n_words": counts,
            "words": words,
        }
    )


def _remove_spans(_: int, docs: pa.RecordBatch, repeated: pa.Table) -> pa.Table:
    texts = Texts.of(docs["text"])
    words = texts.words()
    starts = repeated["start"].to_numpy()
    ends = starts + repeated["n_words"].to_numpy()
    is_removed, n_removed, spans = merge_spans_by_text(words.bounds, starts, ends)
    retained_bounds = words.bounds - arrays.lengths_to_offsets(n_removed)
    retained_words = WordSpans(
        words.starts[~is_removed], words.ends[~is_removed], retained_bounds
    )
    data, bounds = _space_terminated_words(texts, retained_words)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "removed": spans,
            "kept": pc.binary_slice(
                Texts(data, bounds[retained_bounds]).to_arrow(), 0, -1
            ),
        }
    )
