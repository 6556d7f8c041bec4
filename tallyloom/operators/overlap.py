"""Exact pairwise intersection sizes for many sets.

Self-joining a membership table produces n^2 rows for an item that belongs to n sets. Instead, each
item becomes one row of a binary incidence matrix, and tasks multiply chunks of that matrix by their
transpose. One product counts thousands of items at once, at a cost independent of item frequency.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A matrix chunk with these dimensions takes 32 MB, and its counts are exact in float32.
SETS_PER_BLOCK = 1024
_ITEMS_PER_SLAB = 8192


def count_shared_items(
    memberships: DataFrame, set_count: int, *, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return the ``shared`` item count for each pair of overlapping sets, with ``set_a < set_b``.

    ``memberships`` has distinct rows of an integer ``set_id`` and an ``item``, without nulls.
    ``set_count`` is the approximate number of sets. Sets are hashed into fixed-size blocks, which
    bounds the size of every array and matrix.
    """
    num_blocks = max(1, math.ceil(set_count / sets_per_block))
    block = F.pmod(F.xxhash64("set_id"), F.lit(num_blocks)).alias("block")
    inverted_index = memberships.groupBy("item", block).agg(
        F.collect_list(F.col("set_id").cast("bigint")).alias("sets")
    )

    within_blocks = inverted_index.filter(F.size("sets") > 1).select(
        (F.col("block") * (num_blocks + 1)).alias("tile"),
        F.col("sets").alias("left"),
        F.lit(None).cast("array<bigint>").alias("right"),
    )
    if num_blocks == 1:
        return _count_cooccurrences(within_blocks)
    across_blocks = (
        inverted_index.toDF("item", "left_block", "left")
        .join(inverted_index.toDF("item", "right_block", "right"), "item")
        .filter(F.col("left_block") < F.col("right_block"))
        .withColumn("tile", F.col("left_block") * num_blocks + F.col("right_block"))
        .select(*within_blocks.columns)
    )
    return _count_cooccurrences(
        within_blocks.unionByName(across_blocks).sortWithinPartitions("tile")
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count co-occurrences per tile. A null ``right`` pairs the ``left`` sets with each other."""

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def build_incidence_matrix(
        set_lists: pa.ListArray,
    ) -> tuple[np.ndarray, np.ndarray]:
        set_ids, columns = np.unique(
            set_lists.flatten().to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(set_lists), len(set_ids)), dtype=np.float32)
        matrix[
            np.repeat(np.arange(len(set_lists)), set_lists.value_lengths().to_numpy()),
            columns,
        ] = 1
        return set_ids, matrix

    def count_chunk_pairs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        is_symmetric = chunk["right"].null_count > 0
        left_sets, left = build_incidence_matrix(chunk["left"])
        right_sets, right = (
            (left_sets, left)
            if is_symmetric
            else build_incidence_matrix(chunk["right"])
        )
        counts = left.T @ right
        rows, columns = np.nonzero(np.triu(counts, 1) if is_symmetric else counts)
        a, b = left_sets[rows], right_sets[columns]
        shared_counts = counts[rows, columns].astype(np.int64)
        return pa.record_batch(
            {
                "set_a": np.minimum(a, b),
                "set_b": np.maximum(a, b),
                "shared": shared_counts,
            }
        )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            boundaries = [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)]
            for tile_start, tile_end in zip(boundaries, boundaries[1:]):
                for start in range(tile_start, tile_end, _ITEMS_PER_SLAB):
                    yield count_chunk_pairs(
                        batch.slice(start, min(_ITEMS_PER_SLAB, tile_end - start))
                    )

    return (
        items.mapInArrow(
            count_partition_pairs, "set_a bigint, set_b bigint, shared bigint"
        )
        .groupBy("set_a", "set_b")
        .agg(F.sum("shared").alias("shared"))
    )
