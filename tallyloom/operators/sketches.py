"""Approximate aggregations using fixed-size sketches."""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.sources.scratch import materialize

# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4% in at most 64 KB.
_REGISTER_BITS = 16

# This KLL sketch size keeps the rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

_MERGE_BUCKETS = 256


class MergeableAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges its results."""

    build: Column
    merge: Callable[[Column], Column]


def exact_count(column: ColumnOrName) -> MergeableAggregate:
    """Count the non-null values exactly."""
    return MergeableAggregate(F.count(as_column(column)), sum_or_zero)


def distinct_sketch(column: ColumnOrName) -> MergeableAggregate:
    """Build a HyperLogLog sketch of non-null values of any type, for ``hll_sketch_estimate``."""
    column = as_column(column)
    # The sketch supports few types and ignores empty strings. Hashing first avoids both limits.
    hashed = F.when(column.isNotNull(), F.xxhash64(column))
    return MergeableAggregate(F.hll_sketch_agg(hashed, _REGISTER_BITS), F.hll_union_agg)


def quantile_sketch(column: ColumnOrName, dtype: str = "bigint") -> MergeableAggregate:
    """Build a KLL sketch of bigint or double values, for ``kll_sketch_get_quantile_<dtype>``."""
    size = F.lit(_QUANTILE_SKETCH_SIZE)
    return MergeableAggregate(
        F.call_function(f"kll_sketch_agg_{dtype}", as_column(column).cast(dtype), size),
        lambda sketch: F.call_function(f"kll_merge_agg_{dtype}", sketch, size),
    )


def tree_aggregate(
    df: DataFrame,
    measures: Mapping[str, MergeableAggregate],
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Aggregate by very low-cardinality keys using an intermediate merge stage.

    A plain aggregation sends the sketches of every input split to one task, which on a large table
    is many gigabytes. Here that task merges only one sketch per bucket of partitions (``_lane``).
    """
    return (
        df.select("*", _lane())
        .groupBy(*keys, "_lane")
        .agg(*(measure.build.alias(name) for name, measure in measures.items()))
        .groupBy(*keys)
        .agg(
            *(
                measure.merge(as_column(name)).alias(name)
                for name, measure in measures.items()
            )
        )
    )


def frequent_items(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Find heavy hitters: values that make up at least ``share`` of a column with no nulls.

    Returns the value, an ``estimate`` of its count and the exact ``total`` row count. The estimate
    is guaranteed to be within ``error * total``. No value at or above ``share`` is missed, and none
    below ``share - 2 * error`` is reported.
    """
    # A sketch that tracks m items overcounts by at most 2.625/m of its rows, and may omit an item
    # with up to twice that count.
    max_items = F.lit(math.ceil(2 * 2.625 / error))
    bucket_counts = materialize(
        df.select(column, _lane())
        .groupBy("_lane")
        .agg(
            F.call_function("approx_top_k", F.col(column), max_items, max_items).alias(
                "items"
            ),
            F.count("*").alias("rows"),
        )
    )
    return (
        bucket_counts.select(F.inline("items"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .withColumn("total", bucket_counts.agg(F.sum("rows")).scalar())
        .filter(F.col("estimate") >= (share - error) * F.col("total"))
    )


def _lane() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
