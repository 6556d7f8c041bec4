"""Graph indexing and salted partitioning for iterative algorithms on skewed graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.sources.scratch import materialize, scratch_table

# Nodes with more distinct targets than this have their edges salted to spread them across tasks.
SALT_BUCKET_SIZE = 100_000

_SALT_BUCKETS_PER_PARTITION = 20
_MIN_EDGES_PER_TASK = 20_000


def index_graph(edges: DataFrame, lane_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their degrees, and the deduplicated edges.

    Each edge has a salt bucket (``lane``) and a normalized weight (``share``). Edges reference
    their endpoints by an ``id`` that preserves the node sort order but is much cheaper to shuffle.
    """
    edge_counts = materialize(edges.groupBy("src", "dst").count())
    is_source = F.col("end") == 0
    nodes = scratch_table(
        edge_counts.select(
            F.posexplode(F.array("src", "dst")).alias("end", "node"), "count"
        )
        .groupBy("node")
        .agg(
            sum_or_zero("count", where=is_source).alias("edges_out"),
            sum_or_zero("count", where=~is_source).alias("edges_in"),
            F.count_if(is_source).alias("targets"),
        )
        .withColumn("lanes", F.ceil(F.col("targets") / lane_size))
        .orderBy("node")
        .withColumn("id", F.monotonically_increasing_id())
    )
    indexed_edges = (
        edge_counts.join(nodes.alias("source"), F.col("src") == F.col("source.node"))
        .join(nodes.alias("target"), F.col("dst") == F.col("target.node"))
        .select(
            F.col("source.id").alias("src"),
            assign_salt_bucket(F.col("source.lanes")).alias("lane"),
            F.col("target.id").alias("dst"),
            F.col("target.lanes").alias("dst_lanes"),
            (F.col("count") / F.col("source.edges_out")).alias("share"),
        )
    )
    return nodes, indexed_edges


def assign_salt_bucket(num_buckets: Column) -> Column:
    """Assign an edge to one of its source's salt buckets by hashing its destination."""
    return F.pmod(F.xxhash64("dst"), num_buckets)


def partition_edges(edges: DataFrame, edge_count: int, lane_size: int) -> DataFrame:
    """Partition and sort edges by source and salt. Once cached, iterations shuffle only nodes."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    min_partitions = edge_count // (lane_size * _SALT_BUCKETS_PER_PARTITION) + 1
    num_partitions = max(min_partitions, min(cores, edge_count // _MIN_EDGES_PER_TASK))
    return edges.repartition(num_partitions, "src", "lane").sortWithinPartitions(
        "src", "lane"
    )


def follow(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join nodes to their outgoing edges, replicating each node across its salt buckets."""
    salt_bucket = F.expr("explode(if(lanes > 0, sequence(0, lanes - 1), NULL))")
    salted_nodes = nodes.select(
        "*", F.col("id").alias("src"), salt_bucket.alias("lane")
    )
    return salted_nodes.join(edges, ["src", "lane"])
