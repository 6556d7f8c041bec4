"""Join helpers that handle growing inputs and skewed keys.

A side is broadcast only after its size has been checked. Above the threshold both sides are
shuffled, and adaptive query execution (AQE) splits skewed partitions. AQE does so only when both
sides come directly from a shuffle, which is not the case for a side just grouped by the join key.
These helpers force that shuffle.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.sets import union_all

MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table fits in ``max_bytes``, or a rebalance hint otherwise.

    Use this when the other side of the join is expensive to shuffle. Rows are measured as JSON
    text because compression makes file sizes an underestimate.
    """
    return broadcast_small_tables([table], max_bytes)[0]


def broadcast_small_tables(
    tables: Sequence[DataFrame], max_bytes: int = MAX_BROADCAST_BYTES
) -> list[DataFrame]:
    """Add hints as :func:`broadcast_if_small` does, measuring all tables in one query."""
    row_size = F.octet_length(F.to_json(F.struct("*"))).alias("size")
    sizes = union_all(
        table.select(F.lit(i).alias("table"), row_size)
        for i, table in enumerate(tables)
    )
    totals = (
        sum_or_zero("size", where=F.col("table") == i) for i in range(len(tables))
    )
    return [
        F.broadcast(table) if total_bytes <= max_bytes else table.hint("rebalance")
        for table, total_bytes in zip(tables, sizes.agg(*totals).first())
    ]


class Dimension(NamedTuple):
    """A dimension table with its join key and join type."""

    table: DataFrame
    key: str
    how: str = "left"

    def measured(self) -> "Dimension":
        """Return a copy with :func:`broadcast_if_small` applied. Small fact tables can skip it."""
        return self._replace(table=broadcast_if_small(self.table))


def broadcast_small_dimensions(dimensions: Sequence[Dimension]) -> list[Dimension]:
    """Apply :func:`broadcast_small_tables` to the tables of several dimensions."""
    tables = broadcast_small_tables([dimension.table for dimension in dimensions])
    return [
        dimension._replace(table=table) for dimension, table in zip(dimensions, tables)
    ]


def join_star(facts: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Join each dimension to the fact table, appending its columns after the fact columns.

    Null keys never match, and duplicate keys in a dimension fan out the matching fact rows.
    """
    for table, key, how in dimensions:
        dimension_columns = [name for name in table.columns if name != key]
        facts = facts.join(table, key, how).select(*facts.columns, *dimension_columns)
    return facts


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's row in ``summary``. Null keys form a group.

    This replaces a window aggregate, which would put a whole group in one task. The null-safe
    comparison also makes Spark reshuffle the summary, so that a skewed group can be split.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )
