"""Top-k selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.scratch import materialize


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Order by a measure descending, then by tie-breakers ascending, with nulls last throughout."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``position`` as the first column.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position`` after the keys.

    For ``k`` under ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark applies the
    limit before the shuffle too, so each task shuffles at most ``k`` rows of a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, position.alias("position"), *non_key_columns).filter(
        F.col("position") <= k
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_k_per_group(df, keys, order, 1).select(*df.columns)


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], weight: str | None = None
) -> DataFrame:
    """Add a global row number to a table of any size. ``order`` must have no ties.

    Adds a 1-based ``position`` and ``row_count``. Given a ``weight`` column, also adds
    ``running_weight`` (its inclusive cumulative sum) and ``total_weight``.

    Rows are range-partitioned into roughly equal partitions. Each partition numbers its own rows,
    offset by the totals of the preceding partitions. Partition boundaries are sampled, so the
    sorted data is materialized before being read twice.
    """
    row_weight = F.lit(0) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns))

    # One row per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    running_window = Window.orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sorted_df.groupBy("_slice")
        .agg(
            F.count("*").alias("rows"),
            F.max("_id").alias("last"),
            F.sum(row_weight).alias("weight"),
        )
        .select(
            "_slice",
            (F.sum("rows").over(running_window) - F.col("last")).alias(
                "_id_to_position"
            ),
            (F.sum("weight").over(running_window) - F.col("weight")).alias(
                "_weight_before"
            ),
            F.sum("rows").over(full_window).alias("row_count"),
            F.sum("weight").over(full_window).alias("total_weight"),
        )
    )

    new_columns = [
        (F.col("_id") + F.col("_id_to_position")).alias("position"),
        "row_count",
    ]
    if weight is not None:
        local_cumsum = F.sum(row_weight).over(
            Window.partitionBy("_slice").orderBy("_id")
        )
        new_columns += [
            (F.col("_weight_before") + local_cumsum).alias("running_weight"),
            "total_weight",
        ]
    return sorted_df.join(F.broadcast(offsets), "_slice").select(
        *df.columns, *new_columns
    )
