"""Frequent itemset mining for market basket analysis."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import scratch_table
from tallyloom.sources.tables import create_empty_table

_RESULT_COLUMN_TYPES = {
    "items": "array<string>",
    "baskets": "bigint",
    "support": "double",
    "lift": "double",
}


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: float,
    min_baskets: int,
) -> DataFrame:
    """Find all sets of two or more string items that meet ``min_support`` and ``min_baskets``.

    Returns the sorted ``items``, the exact number of ``baskets`` containing them, ``support`` (the
    fraction of all baskets) and ``lift`` (support divided by the product of the items' supports).
    An infrequent item cannot be in a frequent itemset, so such items are dropped before baskets are
    aggregated, which keeps the item array small even for a very large basket.
    """
    basket_items = scratch_table(
        df.select(*basket_cols, F.col(item_col).alias("item")).distinct()
    )
    n_baskets = basket_items.select(*basket_cols).distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    frequent_items = scratch_table(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    if frequent_items.isEmpty():
        return create_empty_table(df.sparkSession, _RESULT_COLUMN_TYPES)

    frequent_items = broadcast_if_small(frequent_items)
    items_agg = F.collect_list(F.when(F.col("count").isNotNull(), F.col("item"))).alias(
        "items"
    )
    baskets = (
        basket_items.join(frequent_items, "item", "left")
        .groupBy(*basket_cols)
        .agg(items_agg)
    )
    # MLlib rounds minSupport * n_baskets up, so subtract 0.5 to get exactly min_count.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions
    )
    support = F.col("baskets") / n_baskets
    return (
        fp_growth.fit(scratch_table(baskets.select("items")))
        .freqItemsets.filter(F.size("items") > 1)
        .select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets"))
        .withColumn("item", F.explode("items"))
        .join(frequent_items, "item")
        .groupBy("items", "baskets")
        .agg(
            support.alias("support"),
            (support / F.product(F.col("count") / n_baskets)).alias("lift"),
        )
    )
