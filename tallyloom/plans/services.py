"""Similarity and clustering of TV services by programme title and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.clustering import k_means
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.overlap import count_shared_items
from tallyloom.operators.ranking import (
    descending_order,
    add_global_row_number,
    top_k_per_group,
)
from tallyloom.sources.scratch import materialize, scratch_table


def similar_by_titles(logs: DataFrame, k: int = 3) -> DataFrame:
    """Return each service's ``k`` most similar services, by Jaccard index of their title sets.

    The result is exact and includes every title, regardless of how many services air it.
    """
    titles = scratch_table(
        logs.select(
            F.col("LogServiceID").alias("set_id"), F.col("ProgramTitle").alias("item")
        )
        .dropna()
        .distinct()
    )
    set_sizes = materialize(titles.groupBy("set_id").count())
    symmetric_pairs = F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a")
    union_size = F.col("own_titles") + F.col("other_titles") - F.col("shared")
    similarities = (
        count_shared_items(titles, set_sizes.count())
        .select(symmetric_pairs.alias("LogServiceID", "other_service_id"), "shared")
        .join(set_sizes.toDF("LogServiceID", "own_titles"), "LogServiceID")
        .join(set_sizes.toDF("other_service_id", "other_titles"), "other_service_id")
        .select(
            "LogServiceID",
            "other_service_id",
            F.col("shared").alias("common_titles"),
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
    order = descending_order("similarity", "other_service_id")
    return top_k_per_group(similarities, ["LogServiceID"], order, k)


def category_profiles(logs: DataFrame, categories: DataFrame) -> DataFrame:
    """Count each service's ``entries`` with a known category, and their ``shares`` by category.

    Profiles are sparse vectors: ``slots`` holds the zero-based indices of the categories aired.
    """
    counts = materialize(
        logs.filter(F.col("LogServiceID").isNotNull())
        .groupBy("LogServiceID", "CategoryID")
        .count()
        .join(categories, "CategoryID", "left_semi")
    )
    indices = add_global_row_number(
        counts.select("CategoryID").distinct(), [F.asc("CategoryID")]
    )
    sparse_entry = F.struct((F.col("position") - 1).cast("int").alias("slot"), "count")
    shares = F.transform("cells.count", lambda count: count / F.col("entries")).alias(
        "shares"
    )
    return (
        join_group_summary(counts, indices, ["CategoryID"])
        .groupBy("LogServiceID")
        .agg(
            F.sum("count").alias("entries"),
            F.sort_array(F.collect_list(sparse_entry)).alias("cells"),
        )
        .select("LogServiceID", "entries", F.col("cells.slot").alias("slots"), shares)
    )


def cluster_by_category_mix(
    logs: DataFrame, categories: DataFrame, k: int = 6, seed: int = 42
) -> DataFrame:
    """Group services into ``k`` clusters by running k-means on their category distributions."""
    profiles = category_profiles(logs, categories).sortWithinPartitions("LogServiceID")
    return k_means(materialize(profiles), "slots", "shares", k, seed=seed).drop(
        "slots", "shares"
    )
