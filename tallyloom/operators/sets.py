"""Union and intersection operators for DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending each row's source name as ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames, using null-safe equality.

    ``DataFrame.intersect`` joins before deduplicating, so every duplicate of a hot row is shuffled
    to one task. A single aggregation deduplicates map-side before its only shuffle. It also works
    on streaming DataFrames in update mode.
    """
    tagged = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(2))
    )
    return (
        tagged.groupBy(*left.columns)
        .agg(F.bit_or("_side").alias("_sides"))
        .filter(F.col("_sides") == 3)
        .drop("_sides")
    )
