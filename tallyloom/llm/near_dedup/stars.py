"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.sources.scratch import scratch_table


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two node columns and is undirected. Edges are rewired until each component
    is a star. Every step is materialized, and high-degree nodes are salted across tasks to avoid skew.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = scratch_table(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch_table(_small_star(scratch_table(_large_star(edges))))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.least("node", F.min("other")).alias("least")
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], [min_node], salt="other"
    )
    return (
        with_min.filter(F.col("other") > F.col("node"))
        .select("other", "least")
        .toDF("high", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregates(
        edges, ["high"], [F.min("low").alias("least")], salt="low"
    )
    child = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(child, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    violates_star = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violates_star.alias("is_misplaced"))
    )
    return nodes.filter("is_misplaced").isEmpty()
