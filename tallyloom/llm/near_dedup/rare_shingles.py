"""Prefix filtering to split large groups of similar sets that are mostly below the threshold.

Pages generated from one template share bands and have similar signatures, so MinHash can't narrow
down the candidates. Filtering on rare shingles can, with no false negatives (Xiao, Wang, Lin and
Yu, 2008).

Rank each set's shingles by descending document frequency. If two sets share ``n`` shingles, the
rarest of those has rank at least ``n`` in both. Similar sets therefore share a shingle near the end
of both rankings, whereas template shingles come near the start.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.sources.scratch import scratch_table


def candidate_groups(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (``group``, ``id``) rows such that every pair meeting the threshold shares a group.

    ``shingle_sets`` has an ``id`` and its distinct ``shingles``, and is scanned twice. Each group is
    keyed by the id of its smallest set. Sets that can't reach the Jaccard ``threshold`` may be omitted.
    """
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    size, rank = F.col("size"), F.col("place")

    def meets_overlap_bound(other_size: Column) -> Column:
        return rank * (numerator + denominator) >= (size + other_size) * numerator

    postings = shingle_sets.withColumn("set", F.xxhash64("id", "shingles")).withColumn(
        "size", F.size("shingles").cast("bigint")
    )
    postings = postings.select(
        "id", "set", size, F.explode("shingles").alias("shingle")
    )
    doc_frequency = F.count("*").alias("holders")
    shared = with_group_aggregates(
        postings, ["shingle"], [doc_frequency], salt="id", having=F.col("holders") > 1
    )
    frequency_window = Window.partitionBy("set").orderBy(F.desc("holders"), "shingle")
    rare_shingles = scratch_table(
        shared.withColumn("place", F.dense_rank().over(frequency_window).cast("bigint"))
        .filter(rank * denominator >= size * numerator)
        .select("shingle", "id", size, rank)
    )
    # In the smaller set of a similar pair, the rarest shared shingle also meets the bound for its own size.
    smallest = F.min(F.when(meets_overlap_bound(size), F.struct(size, "id"))).alias(
        "smallest"
    )
    return (
        with_group_aggregates(
            rare_shingles,
            ["shingle"],
            [smallest],
            salt="id",
            having=F.isnotnull("smallest"),
        )
        .filter(
            (size >= F.col("smallest.size"))
            & meets_overlap_bound(F.col("smallest.size"))
        )
        .select(F.col("smallest.id").alias("group"), "id")
        .distinct()
    )
