"""Candy counts by ``State`` and ``Color``. Strings match exactly and nulls form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import safe_ratio, sum_or_zero
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import descending_order, add_global_row_number, top_k

KEYS = ("State", "Color")


def color_totals(
    tallies: DataFrame, keys: Sequence[str] = KEYS, value: str = "Count"
) -> DataFrame:
    """Return the row count (``tallies``) and ``total`` by ``keys`` (default: state and colour)."""
    return tallies.groupBy(*keys).agg(
        F.count("*").alias("tallies"), F.sum(value).alias("total")
    )


def ranked_totals(
    tallies: DataFrame, keys: Sequence[str] = KEYS, value: str = "Count"
) -> DataFrame:
    """Rank all totals in descending order and add the group count to every row."""
    totals = color_totals(tallies, keys, value).drop("tallies")
    order = descending_order("total", *keys)
    if not set(keys) <= set(KEYS):
        return add_global_row_number(totals, order).withColumnRenamed(
            "row_count", "group_count"
        )
    # State and colour have bounded cardinality, so a single-partition window is safe.
    window = Window.orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window).cast("bigint")
    group_count = F.count("*").over(full_window)
    return totals.withColumns({"position": position, "group_count": group_count})


def top_colors(tallies: DataFrame, state: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` colours in one state by total count."""
    totals = color_totals(tallies.filter(F.col("State") == state)).drop("tallies")
    return top_k(totals, descending_order("total", "Color"), k)


def favourite_colors(tallies: DataFrame) -> DataFrame:
    """Return each state's top colour by total count and its ``margin`` over the runner-up.

    All tied colours are returned, with a margin of 0. Rows with a null field are excluded.
    """
    rank_window = Window.partitionBy("State").orderBy(F.desc("total"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        color_totals(tallies.dropna(subset=["State", "Color", "Count"]))
        .withColumn("rank", F.rank().over(rank_window))
        .filter(F.col("rank") <= 2)
        .withColumn(
            "margin", F.col("total") - F.nth_value("total", 2).over(full_window)
        )
        .filter(F.col("rank") == 1)
        .select("State", "Color", "total", "margin")
    )


def color_shares(tallies: DataFrame) -> DataFrame:
    """Compare each colour's share in a state with its share over all states.

    A ``lift`` above 1 means that the colour is over-represented in the state.
    """
    totals = tallies.groupBy("State", "Color").agg(sum_or_zero("Count").alias("total"))
    by_state = totals.groupBy("State").agg(F.sum("total").alias("in_state"))
    by_color = totals.groupBy("Color").agg(F.sum("total").alias("of_color"))
    grand_total = totals.agg(F.sum("total")).scalar()
    return (
        join_group_summary(
            join_group_summary(totals, by_state, ["State"]), by_color, ["Color"]
        )
        .select(
            *totals.columns,
            safe_ratio("total", "in_state").alias("state_share"),
            safe_ratio("of_color", grand_total).alias("overall_share"),
        )
        .withColumn("lift", safe_ratio("state_share", "overall_share"))
    )
