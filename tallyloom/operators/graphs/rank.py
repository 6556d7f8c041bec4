"""PageRank."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.graphs.layout import (
    SALT_BUCKET_SIZE,
    partition_edges,
    follow,
    index_graph,
    assign_salt_bucket,
)
from tallyloom.sources.scratch import cached, materialize

_ITERATIONS_PER_CHECKPOINT = 4
_DANGLING_NODES_ID = -1


def page_rank(
    edges: DataFrame,
    *,
    iterations: int = 20,
    damping: float = 0.85,
    lane_size: int = SALT_BUCKET_SIZE
) -> DataFrame:
    """Return each ``node`` with its in-degree (``edges_in``) and PageRank ``score``.

    Duplicate edges and self-loops all count. Dangling nodes (those without outgoing edges)
    distribute their score across all nodes, so the scores sum to 1. Since they behave identically,
    they are lumped into one node that links to every node (Ipsen and Selee, 2007). Each iteration
    is then one join and one sum, with no global aggregate to wait for.
    """
    nodes, indexed_edges = index_graph(edges, lane_size)
    node_count, edge_count = nodes.agg(F.count("*"), sum_or_zero("targets")).first()
    num_dangling_buckets = F.lit(math.ceil((node_count + 1) / lane_size))
    dangling_edges = _build_dangling_edges(nodes, node_count, num_dangling_buckets)

    is_dangling = F.col("dst_lanes") == 0
    dst_keys = (
        F.when(is_dangling, _DANGLING_NODES_ID).otherwise(F.col("dst")).alias("id"),
        F.when(is_dangling, num_dangling_buckets)
        .otherwise(F.col("dst_lanes"))
        .alias("lanes"),
    )
    # The lumped dangling node links to every node, so its edges also carry the teleport term.
    teleport = F.when(F.col("src") == _DANGLING_NODES_ID, 1 - damping).otherwise(0.0)
    contribution = F.col("share") * (damping * F.col("score") + teleport)
    score = F.sum("amount").alias("score")

    contributions = dangling_edges.withColumn("amount", F.col("share"))
    with cached(
        partition_edges(
            indexed_edges.unionByName(dangling_edges),
            edge_count + node_count,
            lane_size,
        )
    ) as cached_edges:
        for iteration in range(iterations):
            scores = contributions.groupBy(*dst_keys).agg(score)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 1:
                scores = materialize(scores)
            contributions = follow(scores, cached_edges).withColumn(
                "amount", contribution
            )
        scores = materialize(contributions.groupBy(F.col("dst").alias("id")).agg(score))
    return nodes.join(scores, "id").select("node", "edges_in", "score")


def _build_dangling_edges(
    nodes: DataFrame, node_count: int, num_buckets: Column
) -> DataFrame:
    """Build edges from the lumped dangling node to every node.

    A zero-weight self-loop keeps it in the scores even if the graph has no dangling nodes.
    """
    targets = nodes.select("id", "lanes", F.lit(1 / max(node_count, 1)))
    self_loop = nodes.sparkSession.range(1).select(
        F.lit(_DANGLING_NODES_ID), F.lit(0), F.lit(0.0)
    )
    return (
        targets.union(self_loop)
        .toDF("dst", "dst_lanes", "share")
        .withColumns(
            {"src": F.lit(_DANGLING_NODES_ID), "lane": assign_salt_bucket(num_buckets)}
        )
    )
