"""The compacted de Bruijn graph of repeated word windows.

A window of ``k`` words is an edge from its ``k - 1`` word prefix node to its suffix node. Edges are
bucketed by their prefix node's anchor and counted there. If the suffix node belongs to another
bucket, the edge is replicated to it as a *guest* (ghost) edge, so that every node's degrees can be
computed locally (Chikhi, Limasset and Medvedev, 2016).

A *path* is a non-branching chain of repeated edges whose first occurrences are consecutive. It thus
appears verbatim at a *source* position in the corpus, which identifies it, and is never a cycle.
Each bucket compacts its local path segments (the ``piece`` column), which are then linked by joins.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import Texts, flatten_lists
from tallyloom.llm.repeats.blocks import (
    AnchorScheme,
    BlockStore,
    bundle_by_key,
    get_source_blocks,
)
from tallyloom.sources.scratch import scratch_table

# Skew threshold: if an anchor has more edges than this, its nodes are salted by their own hashes.
ROUTE_EDGES = 1 << 16

_EDGES_SCHEMA = "bucket bigint, block bigint, edge array<bigint>, position array<int>, role array<tinyint>"
_VISITS_SCHEMA = (
    "block bigint, position int, length int, source_block bigint, source int, "
    "piece int, continues boolean"
)
_GUEST, _REPEATED = 1, 2

# Longer chains are split into several paths to bound each path's text size and number of joins.
_PATH_EDGES = 1024
_JUMPS_PER_STEP = 3


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the word offsets of each text."""
    words = texts.words()
    return (
        arrays.hash_slices(texts.data, words.starts, words.ends - words.starts),
        words.bounds,
    )


def hash_edges(node_hashes: np.ndarray, node_bits: int) -> np.ndarray:
    """Pack each window's prefix and suffix node hashes into a 64-bit edge ID."""
    nodes = node_hashes >> (64 - node_bits)
    return (nodes[:-1] << 32 | nodes[1:]).view(np.int64)


def find_repeated_paths(
    blocks: BlockStore, k: int, node_bits: int = 32, route_edges: int = ROUTE_EDGES
) -> DataFrame:
    """Find the first occurrence in each block of each section of a repeated path.

    The ``length`` edges at ``position`` in ``block`` have the same hashes as those at ``source`` in
    ``source_block``, on the path that starts at ``path`` in that block. Positions are word offsets.
    """
    anchors = AnchorScheme(word_hashes, k - 1, max(1, k // 3), route_edges)
    emit_edges = partial(_emit_candidate_edges, anchors, blocks.buckets, node_bits)
    edges_df = blocks.visit(anchors.shared(blocks), emit_edges, _EDGES_SCHEMA)
    occurrences_df = scratch_table(
        edges_df.groupBy("bucket").applyInArrow(_compact_bucket, _VISITS_SCHEMA)
    )
    is_source = (F.col("block") == F.col("source_block")) & (
        F.col("position") == F.col("piece")
    )
    segments_df = occurrences_df.filter(is_source).select(
        "source_block", "piece", "length", "continues"
    )
    # Edges are deduplicated within each block, which reduces join skew on hot segments.
    return occurrences_df.join(
        _resolve_path_starts(segments_df), ["source_block", "piece"], "left"
    ).select(
        "block",
        "position",
        "length",
        "source_block",
        "source",
        F.coalesce("path", "piece").alias("path"),
    )


def _resolve_path_starts(segments_df: DataFrame) -> DataFrame:
    """Resolve the ``path`` start of each continuation segment by pointer jumping."""
    ends_df = segments_df.select(
        "source_block",
        (F.col("piece") + F.col("length")).alias("piece"),
        F.col("piece").alias("path"),
        F.col("continues").alias("is_open"),
    )
    continuations_df = segments_df.filter("continues").select("source_block", "piece")
    links_df = scratch_table(continuations_df.join(ends_df, ["source_block", "piece"]))
    while not links_df.filter("is_open").isEmpty():
        ancestors_df = links_df.toDF("source_block", "path", "further", "still_open")
        for _ in range(_JUMPS_PER_STEP):
            links_df = links_df.join(
                ancestors_df, ["source_block", "path"], "left"
            ).select(
                "source_block",
                "piece",
                F.coalesce("further", "path").alias("path"),
                F.coalesce("still_open", F.lit(False)).alias("is_open"),
            )
        links_df = scratch_table(links_df)
    return links_df.drop("is_open")


def _emit_candidate_edges(
    anchors: AnchorScheme,
    buckets: int,
    node_bits: int,
    block: int,
    docs: pa.RecordBatch,
    replies: pa.Table,
) -> pa.Table:
    """Emit each distinct edge of a block to its nodes' buckets if both nodes might repeat."""
    words, text_offsets = word_hashes(Texts.of(docs["text"]))
    candidates = anchors.shared_runs(words, text_offsets, replies)
    node_buckets = np.full(len(words) + 1, -1)
    nodes = arrays.concat_ranges(candidates.starts, candidates.lengths)
    node_hashes = arrays.sliding_hashes(words, anchors.window)
    salt = node_hashes[nodes].view(np.int64) % np.repeat(
        candidates.lanes, candidates.lengths
    )
    node_buckets[nodes] = (
        np.repeat(candidates.routes % buckets, candidates.lengths) + salt
    ) % buckets
    primary_positions = nodes[node_buckets[nodes + 1] >= 0]
    guest_positions = primary_positions[
        node_buckets[primary_positions] != node_buckets[primary_positions + 1]
    ]

    position = np.concatenate((primary_positions, guest_positions))
    is_guest = np.arange(len(position)) >= len(primary_positions)
    edge = hash_edges(node_hashes, node_bits)[position]
    bucket = node_buckets[position + is_guest]
    order = np.argsort(edge + is_guest)
    starts, counts = arrays.find_runs(edge[order], bucket[order], is_guest[order])
    edge_counts = np.zeros(len(position), dtype=np.int64)
    edge_counts[np.minimum.reduceat(order, starts)] = counts
    unique_idx = np.flatnonzero(edge_counts)
    return bundle_by_key(
        "bucket",
        bucket[unique_idx],
        {"block": block},
        edge=edge[unique_idx],
        position=position[unique_idx].astype(np.int32),
        role=(
            _GUEST * is_guest[unique_idx] + _REPEATED * (edge_counts[unique_idx] > 1)
        ).astype(np.int8),
    )


def _compact_bucket(bundles: pa.Table) -> pa.Table:
    """Compact a bucket's repeated edges into segments and return their occurrences per block."""
    bundles = bundles.sort_by("block")
    columns = [
        get_source_blocks(bundles),
        *(flatten_lists(bundles[name]) for name in ("position", "edge", "role")),
    ]
    is_guest = columns[-1] & _GUEST > 0
    block, position, edge, role = (column[~is_guest] for column in columns)
    guest_block, guest_position, guest_edge, guest_role = (
        column[is_guest] for column in columns
    )
    first_idx = _first_occurrences(edge, role)
    guest_first_idx = _first_occurrences(guest_edge, guest_role)
    is_source = first_idx == np.arange(len(first_idx))
    sources = np.flatnonzero(is_source)
    guest_sources = np.flatnonzero(guest_first_idx == np.arange(len(guest_first_idx)))

    # An edge can extend its predecessor only if its prefix node has in-degree and out-degree 1.
    prefix_nodes = (edge[sources] >> 32).astype(np.int32)
    predecessor = _find_unique_matches(
        prefix_nodes,
        np.append(edge[sources], guest_edge[guest_sources]).astype(np.int32),
    )
    is_continuation = (predecessor >= 0) & (
        _find_unique_matches(prefix_nodes, prefix_nodes) >= 0
    )
    is_continuation &= (
        np.append(block[sources], guest_block[guest_sources])[predecessor]
        == block[sources]
    )
    next_position = (
        np.append(position[sources], guest_position[guest_sources])[predecessor] + 1
    )
    is_continuation &= (next_position == position[sources]) & (
        next_position % _PATH_EDGES > 0
    )
    is_segment_start = ~is_continuation | (predecessor >= len(sources))
    segment_start = np.maximum.accumulate(np.arange(len(sources)) * is_segment_start)

    occurrences = np.flatnonzero(first_idx >= 0)
    source_idx = (np.cumsum(is_source) - 1)[first_idx[occurrences]]
    row_idx = np.arange(len(occurrences))
    run_keys = (
        block[occurrences],
        position[occurrences] - row_idx,
        source_idx - row_idx,
        segment_start[source_idx],
    )
    starts, lengths = arrays.find_runs(*run_keys)
    occurrences = occurrences[starts]
    source_idx = source_idx[starts]
    return pa.table(
        {
            "block": block[occurrences],
            "position": position[occurrences],
            "length": lengths.astype(np.int32),
            "source_block": block[sources[source_idx]],
            "source": position[sources[source_idx]],
            "piece": position[sources[segment_start[source_idx]]],
            "continues": is_continuation[segment_start[source_idx]],
        }
    )


def _first_occurrences(edge: np.ndarray, role: np.ndarray) -> np.ndarray:
    """Map each record to the index of its edge's first record, or -1 if the edge is not repeated."""
    order = np.argsort(edge)
    starts, counts = arrays.find_runs(edge[order])
    group_first_idx = np.minimum.reduceat(order, starts)
    is_repeated = (counts > 1) | (role[group_first_idx] & _REPEATED > 0)
    first_idx = np.empty(len(edge), dtype=np.int64)
    first_idx[order] = np.repeat(np.where(is_repeated, group_first_idx, -1), counts)
    return first_idx


def _find_unique_matches(queries: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each query's index in ``values`` if it occurs exactly once, otherwise -1."""
    codes = (
        pa.array(np.concatenate((values, queries)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    value_codes = codes[: len(values)]
    query_codes = codes[len(values) :]
    idx_by_code = np.full(len(codes), -1)
    idx_by_code[value_codes] = np.arange(len(values))
    return np.where(
        np.bincount(value_codes, minlength=len(codes))[query_codes] == 1,
        idx_by_code[query_codes],
        -1,
    )
