"""Test the physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graphs import layout
from tallyloom.operators.joins import broadcast_if_small, join_group_summary
from tallyloom.queries.catalog import all_queries
from tallyloom.sources.scratch import cached
from tallyloom.sources.sinks import cap_partitions
from tallyloom.sources.tables import create_empty_table


@pytest.fixture
def final_plan(capsys):
    """Execute a DataFrame and return its final AQE plan, optionally with the initial plan."""

    def explain(df: DataFrame, include_initial: bool = False) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        output = capsys.readouterr().out
        return output if include_initial else output.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def plan_of(spark, awkward_dir, final_plan, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return lambda name: final_plan(all_queries()[name](spark, awkward_dir))


def test_log_is_pruned_and_aggregated_before_lookup_joins(plan_of):
    plan_lines = plan_of("commercial_ratio").splitlines()
    (scan_index,) = (i for i, line in enumerate(plan_lines) if "broadcast_logs" in line)
    assert plan_lines[scan_index].endswith(
        "struct<LogServiceID:bigint,CategoryID:bigint,ProgramClassID:bigint,Duration:string>"
    )
    first_wide_op = next(
        line for line in plan_lines[scan_index::-1] if re.search("Join|Aggregate", line)
    )
    assert "partial_sum" in first_wide_op
    assert any("EqualTo(PrimaryFG,1)" in line for line in plan_lines)


@pytest.mark.parametrize(
    "name",
    [
        "top_words_per_book",
        "top_urls_per_day",
        "top_titles_per_channel",
        "column_top_values",
    ],
)
def test_top_k_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_global_top_k_avoids_shuffle(plan_of):
    plan = plan_of("longest_entries")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["log_profile", "column_top_values", "schedule_gaps", "airtime_rollup"]
)
def test_broadcast_log_is_scanned_once(plan_of, name):
    assert plan_of(name).count("broadcast_logs.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["word_count", "book_vocabulary", "word_rule_differences", "word_pair_counts"],
)
def test_text_is_tokenised_once_and_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


@pytest.mark.parametrize("name", ["host_sessions", "landing_pages"])
def test_sessions_scan_each_web_log_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("weblog_july.parquet") == plan.count("weblog_august.parquet") == 1


def test_common_hosts_uses_one_shuffle_and_no_join(plan_of):
    plan = plan_of("common_hosts")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_cap_partitions_shuffles_only_below_default_parallelism(spark, final_plan):
    cores = spark.sparkContext.defaultParallelism
    for max_partitions, expect_shuffle in ((cores, False), (cores - 1, True)):
        capped = cap_partitions(
            spark.range(0, 100, numPartitions=3 * cores), max_partitions
        )
        assert ("Exchange" in final_plan(capped)) == expect_shuffle
        assert capped.rdd.getNumPartitions() == max_partitions


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, and lower skew thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(0, 15_000, numPartitions=4).select(
        key, F.xxhash64("id").alias("payload")
    )


def test_join_group_summary_splits_skewed_partitions(skewed, final_plan):
    assert "skew=true" in final_plan(
        join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_lookup_is_broadcast_only_within_size_limit(skewed, final_plan):
    lookup = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in final_plan(
        skewed.join(broadcast_if_small(lookup), "key", "left")
    )
    plan = final_plan(
        skewed.join(broadcast_if_small(lookup, max_bytes=100_000), "key", "left")
    )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_initial_load_skips_join_with_empty_table(spark, skewed, final_plan):
    target = create_empty_table(spark, {"key": "bigint"})
    join_condition = target["key"].eqNullSafe(skewed["key"])
    assert "Join" not in final_plan(
        skewed.join(target, join_condition, "left_anti"), include_initial=True
    )
    assert "Join" not in final_plan(
        target.join(skewed, join_condition, "left_anti"), include_initial=True
    )


def test_high_degree_node_edges_are_balanced_and_not_reshuffled(skewed, final_plan):
    nodes, edges = layout.index_graph(skewed.toDF("src", "dst"), lane_size=50)
    with cached(
        layout.partition_edges(edges, 15_000, lane_size=50)
    ) as partitioned_edges:
        partition_sizes = partitioned_edges.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 15_000 / 8
        plan = final_plan(layout.follow(nodes, partitioned_edges))
    plan_above_cache = plan.partition("InMemoryRelation")[0]
    assert plan_above_cache.count("Exchange") == 1
