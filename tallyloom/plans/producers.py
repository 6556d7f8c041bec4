"""Producer airtime and collaboration analyses based on broadcast credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.graphs import connected_components
from tallyloom.operators.joins import join_group_summary
from tallyloom.plans.broadcast import with_duration_seconds


def _distinct_credits(credits: DataFrame) -> DataFrame:
    return credits.select("BroadcastLogID", "ProducerNO").dropna().distinct()


def credited_airtime(logs: DataFrame, credits: DataFrame) -> DataFrame:
    """Sum each producer's airtime, both in full and split equally among an entry's producers.

    Duplicate entries are aggregated before the join to credits, which avoids a many-to-many
    fan-out for entries with many duplicates and many credits.
    """
    credits = _distinct_credits(credits)
    team_sizes = credits.groupBy("BroadcastLogID").agg(F.count("*").alias("team_size"))
    entry_totals = (
        with_duration_seconds(logs)
        .groupBy("BroadcastLogID", "LogServiceID")
        .agg(
            F.count("*").alias("rows"), sum_or_zero("duration_seconds").alias("seconds")
        )
    )
    return (
        join_group_summary(credits, team_sizes, ["BroadcastLogID"])
        .join(entry_totals, "BroadcastLogID")
        .groupBy("ProducerNO")
        .agg(
            F.sum("rows").alias("entries"),
            F.count_distinct("LogServiceID").alias("services"),
            F.sum("seconds").alias("duration_total"),
            F.sum(F.col("seconds") / F.col("team_size")).alias("duration_shared"),
        )
    )


def collaboration_groups(credits: DataFrame) -> DataFrame:
    """Find the connected components of producers linked by credits on the same entry.

    Each producer is linked to the lowest ``ProducerNO`` on each of its entries. This yields the
    same components as linking all pairs, with only one edge per credit.
    """
    unique_credits = _distinct_credits(credits)
    anchors = unique_credits.groupBy("BroadcastLogID").agg(
        F.min("ProducerNO").alias("anchor")
    )
    edges = join_group_summary(unique_credits, anchors, ["BroadcastLogID"]).select(
        "ProducerNO", "anchor"
    )
    is_orphan = F.col("BroadcastLogID").isNull() & F.col("ProducerNO").isNotNull()
    self_loops = credits.filter(is_orphan).select(
        "ProducerNO", F.col("ProducerNO").alias("anchor")
    )
    components = connected_components(edges.unionByName(self_loops).toDF("src", "dst"))
    return components.withColumnsRenamed(
        {"node": "ProducerNO", "component": "group_id", "size": "group_size"}
    )
