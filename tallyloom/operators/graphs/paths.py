"""Single-source shortest paths.

Breadth-first search takes one Spark job per level. That suits most of a web site, but not a chain
of thousands of "next page" links. If the search has not finished after several levels, low-degree
nodes are contracted into shortcut edges, which shortens every chain by a constant factor per round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graphs.layout import (
    SALT_BUCKET_SIZE,
    partition_edges,
    follow,
    index_graph,
)
from tallyloom.sources.scratch import cached, materialize, scratch_table

_LEVELS_PER_SWEEP = 16

# A node is contracted only if that adds at most this many shortcut edges.
_MAX_SHORTCUTS = 16

# Contract again after a single level if a round leaves at most this fraction of the edges.
_WORTHWHILE_SHRINKAGE = 0.9

_LINK = ("src", "lane", "dst", "dst_lanes")


def shortest_hops(
    edges: DataFrame, origin: object, *, lane_size: int = SALT_BUCKET_SIZE
) -> DataFrame:
    """Return each ``node`` with its ``depth`` (minimum hop count from ``origin``) and ``parent``.

    The parent is the smallest predecessor on a shortest path. Both are null for unreachable nodes.
    The search runs until the frontier is empty, with no depth limit.
    """
    nodes, indexed_edges = index_graph(edges, lane_size)
    hops = indexed_edges.filter(F.col("src") != F.col("dst")).select(
        *_LINK, F.lit(1).alias("length")
    )
    indexed_edges = scratch_table(hops)
    start = nodes.filter(F.col("node") == origin).select(
        "id", "lanes", F.lit(0).alias("depth")
    )
    depths = _compute_depths(materialize(start), indexed_edges, lane_size)

    parents = (
        _expand_frontier(depths, indexed_edges)
        .groupBy("id", "depth")
        .agg(F.min("src").alias("src"))
        .join(
            nodes.select(F.col("id").alias("src"), F.col("node").alias("parent")), "src"
        )
    )
    reachable = depths.join(parents, ["id", "depth"], "left")
    return nodes.join(reachable, "id", "left").select("node", "depth", "parent")


def _compute_depths(start: DataFrame, edges: DataFrame, lane_size: int) -> DataFrame:
    edge_count = edges.count()
    known, frontier = _sweep(
        start, start, partition_edges(edges, edge_count, lane_size), _LEVELS_PER_SWEEP
    )
    # All edges so far have unit length, so these depths are final. Drop edges into these nodes.
    edges = edges.join(known, F.col("dst") == F.col("id"), "left_anti")

    in_edges_by_round = []
    while frontier is not None:
        edges, in_edges = _contract_nodes(
            edges, _choose_low_degree_nodes(edges, frontier, len(in_edges_by_round))
        )
        in_edges_by_round.append(in_edges)
        edge_count, prev_edge_count = edges.count(), edge_count
        levels = (
            1
            if edge_count <= _WORTHWHILE_SHRINKAGE * prev_edge_count
            else _LEVELS_PER_SWEEP
        )
        known, frontier = _sweep(
            known, frontier, partition_edges(edges, edge_count, lane_size), levels
        )

    for in_edges in reversed(in_edges_by_round):
        candidates = _expand_frontier(known, in_edges).drop("src")
        known = scratch_table(_nearest(known.unionByName(candidates)))
    return known


def _sweep(
    known: DataFrame, frontier: DataFrame, edges: DataFrame, max_levels: int
) -> tuple[DataFrame, DataFrame | None]:
    """Expand the frontier by up to ``max_levels`` levels.

    Return the minimum depths so far and the remaining frontier, or None if it is empty.
    """
    not_improved = [
        F.col("id") == F.col("known_id"),
        F.col("depth") >= F.col("known_depth"),
    ]
    with cached(edges):
        for _ in range(max_levels):
            known_depths = known.select("id", "depth").toDF("known_id", "known_depth")
            candidates = _nearest(_expand_frontier(frontier, edges))
            frontier = materialize(
                candidates.join(known_depths, not_improved, "left_anti")
            )
            if frontier.isEmpty():
                return scratch_table(_nearest(known)), None
            known = known.unionByName(frontier)
    return scratch_table(_nearest(known)), frontier


def _expand_frontier(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    depth = F.col("depth") + F.col("length")
    candidates = follow(nodes, edges).select("src", "dst", "dst_lanes", depth)
    return candidates.toDF("src", "id", "lanes", "depth")


def _nearest(depths: DataFrame) -> DataFrame:
    return depths.groupBy("id").agg(
        F.max("lanes").alias("lanes"), F.min("depth").alias("depth")
    )


def _choose_low_degree_nodes(
    edges: DataFrame, frontier: DataFrame, salt: int
) -> DataFrame:
    """Select an independent set of low-degree nodes, excluding the frontier."""
    out_degree, in_degree = (
        F.count_if(F.col("end") == endpoint) for endpoint in (0, 1)
    )
    candidates = scratch_table(
        edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
        .groupBy("id")
        .agg(F.try_multiply(in_degree, out_degree).alias("shortcuts"))
        .filter(F.col("shortcuts") <= _MAX_SHORTCUTS)
        .join(frontier, "id", "left_anti")
        .select("id")
    )
    src_hash, dst_hash = (
        F.xxhash64(F.lit(str(salt)), endpoint) for endpoint in ("src", "dst")
    )
    deferred_nodes = (
        edges.join(candidates.toDF("src"), "src", "left_semi")
        .join(candidates.toDF("dst"), "dst", "left_semi")
        .select(
            F.when(src_hash > dst_hash, F.col("src"))
            .otherwise(F.col("dst"))
            .alias("id")
        )
    )
    return materialize(candidates.join(deferred_nodes.distinct(), "id", "left_anti"))


def _contract_nodes(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace nodes with shortcuts. Return the updated edges and the removed nodes' in-edges."""
    in_edges = edges.join(nodes.toDF("dst"), "dst", "left_semi")
    next_edges = edges.drop("lane").withColumnsRenamed({"src": "via", "length": "rest"})
    shortcuts = (
        in_edges.select("src", "lane", F.col("dst").alias("via"), "length")
        .join(next_edges, "via")
        .filter(F.col("src") != F.col("dst"))
        .select(*_LINK, (F.col("length") + F.col("rest")).alias("length"))
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(nodes.toDF(endpoint), endpoint, "left_anti")
    shortest = (
        edges.unionByName(shortcuts)
        .groupBy(*_LINK)
        .agg(F.min("length").alias("length"))
    )
    return scratch_table(shortest), in_edges
