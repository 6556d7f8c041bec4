"""Link matching members within groups, without a row per pair or a task per group.

A task compares the members of a *tile* and emits only a spanning forest of their matches, skipping
pairs that are already connected. A small group is a single tile. A large group is split into blocks
with a few pivots replicated to each, so a component of near-duplicates is connected in linear time.
Members outside the largest component are then compared with all others, block by block, so no match
is missed. If those members span many blocks (``in_crowd``), they are compared this way only with
the largest component, and are split into subgroups for comparison with each other.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import rebatch_by_group
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import scratch_table

# Takes a table of members and returns a vectorized match predicate over pairs of row indices.
MatcherFactory = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Takes ids and returns (`group`, `id`) rows such that every matching pair shares a group.
GroupSplitter = Callable[[DataFrame], DataFrame]

_PIVOTS = 4
_LARGE_GROUP_BLOCKS = 3
_BATCH_BYTES = 1 << 20


def link_groups(
    members: DataFrame,
    features: DataFrame,
    make_matcher: MatcherFactory,
    splitter: GroupSplitter | None = None,
) -> DataFrame:
    """Return (``id``, ``root``) edges with the same connectivity as the within-group matches.

    ``members`` has ``group``, ``id`` and ``load``, the fraction of a block the member occupies.
    ``features`` has ``id`` and any columns ``make_matcher`` needs. Without ``splitter``, members
    outside the largest component are always compared block by block, however many there are.
    """
    size_aggs = [
        F.count("*").alias("size"),
        F.ceil(F.sum("load")).cast("bigint").alias("blocks"),
    ]
    with_sizes = with_group_aggregates(
        members, ["group"], size_aggs, salt="id", having=F.col("size") > 1
    )
    candidates = scratch_table(with_sizes.drop("size").join(features, "id"))
    large_groups = candidates.filter(F.col("blocks") > 1)
    with_blocks = candidates.withColumn("block", _assign_block(F.col("blocks")))

    def build_forests(
        tiled: DataFrame, tile_keys: list[Column | str], side: Column, label_col: str
    ) -> DataFrame:
        tile_cols = [
            F.xxhash64("group", *tile_keys).alias("tile"),
            "group",
            side.alias("side"),
        ]
        tile_rows = tiled.select(
            *tile_cols, F.col(label_col).alias("label"), *features.columns
        )
        return _build_spanning_forests(tile_rows, make_matcher)

    if large_groups.isEmpty():
        return build_forests(with_blocks, [], F.col("id"), "id").drop("group")

    pivots = top_k_per_group(large_groups, ["group"], [F.xxhash64("id")], _PIVOTS).drop(
        "position"
    )
    replicated_pivots = pivots.withColumn("block", _explode_range(F.col("blocks")))
    initial_edges = scratch_table(
        build_forests(
            with_blocks.unionByName(replicated_pivots), ["block"], F.col("id"), "id"
        )
    )

    regrouped = scratch_table(
        _regroup(large_groups, initial_edges, splitter is not None)
    )
    reassigned = large_groups.drop("blocks", "load").join(regrouped, ["group", "id"])
    tiled = reassigned.withColumn(
        "other", F.explode(F.sequence("first_partner", "last_partner"))
    )
    side = F.when(F.col("block") == F.col("other"), F.col("id")).otherwise(
        F.col("block")
    )
    remaining_edges = build_forests(
        tiled, [F.least("block", "other"), F.greatest("block", "other")], side, "family"
    )
    edges = initial_edges.unionByName(remaining_edges).drop("group")

    members_to_split = regrouped.filter("in_crowd")
    if members_to_split.isEmpty():
        return edges
    loads = scratch_table(
        members_to_split.groupBy("id").agg(F.max("load").alias("load"))
    )
    subgroups = scratch_table(splitter(loads.select("id")).join(loads, "id"))
    return edges.unionByName(link_groups(subgroups, features, make_matcher))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _regroup(
    large_groups: DataFrame, edges: DataFrame, has_splitter: bool
) -> DataFrame:
    """Assign a component (``family``), new ``block`` and partner blocks in disconnected groups.

    Members outside the largest component fill the first blocks, and the largest component is
    compared only with those. The outside members are compared with all blocks or, if flagged
    ``in_crowd``, only with the largest component's.
    """
    roots = edges.groupBy("group", "id").agg(
        F.min_by("root", F.xxhash64("root")).alias("root")
    )
    members = scratch_table(
        large_groups.select("group", "id", "load", "blocks")
        .join(roots, ["group", "id"], "left")
        .withColumn("family", F.coalesce("root", "id"))
    )
    components = members.groupBy("group", "family").agg(F.sum("load").alias("load"))
    group_stats = components.groupBy("group").agg(
        F.max(F.struct("load", "family"))["family"].alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).cast("bigint").alias("outer"),
        F.ceil(F.max("load")).cast("bigint").alias("inner"),
    )
    in_largest = F.col("family") == F.col("largest")
    outer = F.col("outer")
    inner = F.col("inner")
    block = F.when(in_largest, outer + _assign_block(inner)).otherwise(
        _assign_block(outer)
    )
    needs_split = ~in_largest & (outer > _LARGE_GROUP_BLOCKS) & F.lit(has_splitter)
    return join_group_summary(members, group_stats.filter(outer > 0), ["group"]).select(
        "group",
        "id",
        "load",
        "family",
        block.alias("block"),
        needs_split.alias("in_crowd"),
        F.when(needs_split, outer).otherwise(0).alias("first_partner"),
        (F.when(in_largest, outer).otherwise(outer + inner) - 1).alias("last_partner"),
    )


def _build_spanning_forests(
    tiled: DataFrame, make_matcher: MatcherFactory
) -> DataFrame:
    """Link each ``id`` to its tree's ``root`` in each tile: the member with the smallest hash."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "tile", _BATCH_BYTES):
            columns = (
                table[name].to_numpy()
                for name in ("tile", "side", "label", "group", "id")
            )
            tiles, sides, labels, groups, ids = columns
            roots = ids[_find_roots(tiles, sides, labels, make_matcher(table))]
            is_child = roots != ids
            yield pa.record_batch(
                {
                    "group": groups[is_child],
                    "id": ids[is_child],
                    "root": roots[is_child],
                }
            )

    return (
        tiled.repartition(get_shuffle_partitions(tiled.sparkSession), "tile")
        .sortWithinPartitions("tile", F.xxhash64("label"), F.xxhash64("id"))
        .mapInArrow(emit_edges, "group bigint, id bigint, root bigint")
    )


def _find_roots(
    tiles: np.ndarray, sides: np.ndarray, labels: np.ndarray, is_match: Callable
) -> np.ndarray:
    """Return the lowest row index in each row's component, using vectorized union-find.

    Rows with the same label start connected. All tiles are processed together: step ``n`` compares
    each row with the row ``n`` positions after it.
    """
    roots = np.repeat(*arrays.find_runs(tiles, labels))
    starts, sizes = arrays.find_runs(tiles)
    ends = np.repeat(starts + sizes, sizes)
    left = np.arange(len(tiles))
    for distance in range(1, sizes.max()):
        left = left[left + distance < ends[left]]
        right = left + distance
        pending = left[(roots[left] != roots[right]) & (sides[left] != sides[right])]
        pending = (
            pending[is_match(pending, pending + distance)] if len(pending) else pending
        )
        while len(pending):
            root_pairs = roots[pending], roots[pending + distance]
            np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            pending = pending[roots[pending] != roots[pending + distance]]
    return roots
