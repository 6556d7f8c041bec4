"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_group_summary
from tallyloom.sources.scratch import materialize, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each ``node`` its ``component``, named by its smallest node, and that one's ``size``.

    Edges count in both directions; a loop just declares its node. The method is randomised
    contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash. The graph shrinks by a constant factor each time, even if it is one long chain.
    """
    merges = []
    edges = materialize(edges.select("src", "dst").distinct())
    while not merges or not edges.isEmpty():
        # A checkpoint would inherit a size estimate, which the two joins cube at every step until
        # merely computing it stalls the planner.
        merges.append(scratch_table(_choose_leaders(edges, salt=len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1]))

    leaders = merges.pop()
    for earlier in reversed(merges):
        leaders = earlier.join(
            leaders.toDF("leader", "final"), "leader", "left"
        ).select("node", F.coalesce("final", "leader").alias("leader"))
    leaders = materialize(leaders)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_group_summary(leaders, components, ["leader"]).drop("leader")


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    src_hash, dst_hash = (F.xxhash64(F.lit(str(salt)), end) for end in ("src", "dst"))
    offers = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.when(src_hash <= dst_hash, F.col("src"))
        .otherwise(F.col("dst"))
        .alias("leader"),
        F.least(src_hash, dst_hash).alias("hash"),
    )
    return offers.groupBy("node").agg(F.min_by("leader", "hash").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for end in ("src", "dst"):
        edges = edges.join(leaders.toDF(end, f"{end}_leader"), end)
    ends = F.col("src_leader"), F.col("dst_leader")
    return (
        edges.filter(ends[0] != ends[1])
        .select(F.least(*ends).alias("src"), F.greatest(*ends).alias("dst"))
        .distinct()
    )
