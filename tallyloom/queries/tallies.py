"""Queries on the candy counts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.ranking import descending_order
from tallyloom.plans import tallies
from tallyloom.sources.tables import load_table

HOME_STATE = "CA"


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the totals per state and color in descending order."""
    return tallies.ranked_totals(load_table(spark, data_dir, "candy_counts"))


CATEGORY_TOTALS_SQL = """
    SELECT State, Color, sum(Count)::BIGINT AS total,
        row_number() OVER (ORDER BY total DESC, State, Color) AS position,
        count(*) OVER () AS group_count
    FROM candy_counts GROUP BY State, Color
"""


def category_totals_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten colors by total count for ``HOME_STATE``."""
    return tallies.top_colors(load_table(spark, data_dir, "candy_counts"), HOME_STATE)


CATEGORY_TOTALS_FOR_SQL = """
    SELECT row_number() OVER (ORDER BY sum(Count) DESC, Color)::INT AS position,
        State, Color, sum(Count)::BIGINT AS total
    FROM candy_counts WHERE State = 'CA' GROUP BY State, Color QUALIFY position <= 10
"""


def favourite_color_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the color with the highest total count in each state."""
    return tallies.favourite_colors(load_table(spark, data_dir, "candy_counts"))


FAVOURITE_COLOR_BY_STATE_SQL = """
    WITH totals AS (
        SELECT State, Color, sum(Count)::BIGINT AS total FROM candy_counts
        WHERE State IS NOT NULL AND Color IS NOT NULL AND Count IS NOT NULL GROUP BY ALL
    ), ordered AS (SELECT State, list(total ORDER BY total DESC) AS best FROM totals GROUP BY State)
    SELECT State, Color, total, total - best[2] AS margin
    FROM totals JOIN ordered USING (State) WHERE total = best[1]
"""


def color_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's color distribution with the overall distribution."""
    return tallies.color_shares(load_table(spark, data_dir, "candy_counts"))


COLOR_SHARE_BY_STATE_SQL = """
    SELECT *, total / nullif(sum(total) OVER (PARTITION BY State), 0) AS state_share,
        sum(total) OVER (PARTITION BY Color) / nullif(sum(total) OVER (), 0) AS overall_share,
        state_share / nullif(overall_share, 0) AS lift
    FROM (
        SELECT State, Color, coalesce(sum(Count), 0)::BIGINT AS total FROM candy_counts GROUP BY ALL
    )
"""


def color_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and total candy count per state and color."""
    return tallies.color_totals(load_table(spark, data_dir, "candy_counts"))


COLOR_TOTALS_SQL = """
    SELECT State, Color, count(*) AS tallies, sum(Count)::BIGINT AS total
    FROM candy_counts GROUP BY ALL
"""


def sorted_color_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the totals per state and color in descending order, nulls last."""
    totals = color_totals(spark, data_dir).drop("tallies")
    return totals.orderBy(*descending_order("total", "State", "Color"))


SORTED_COLOR_TOTALS_SQL = f"""
    SELECT State, Color, total FROM ({COLOR_TOTALS_SQL}) ORDER BY total DESC, State, Color
"""


def color_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct combinations of state and color."""
    return color_totals(spark, data_dir).agg(F.count("*").alias("group_count"))


COLOR_GROUP_COUNT_SQL = f"SELECT count(*) AS group_count FROM ({COLOR_TOTALS_SQL})"


def home_state_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the candy counts to ``HOME_STATE``."""
    return load_table(spark, data_dir, "candy_counts").filter(
        F.col("State") == HOME_STATE
    )


HOME_STATE_TALLIES_SQL = "SELECT * FROM candy_counts WHERE State = 'CA'"


def complete_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null in any column."""
    return load_table(spark, data_dir, "candy_counts").dropna()


COMPLETE_TALLIES_SQL = """
    SELECT * FROM candy_counts WHERE State IS NOT NULL AND Color IS NOT NULL AND Count IS NOT NULL
"""


def tally_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows."""
    return load_table(spark, data_dir, "candy_counts").limit(5)
