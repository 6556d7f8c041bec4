"""Reports on CSV files of candy counts by state and colour."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import report
from tallyloom.plans import tallies
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.schemas import COLOR_COUNTS
from tallyloom.sources.scratch import materialize


def _read(spark: SparkSession, path: str, options: dict) -> DataFrame:
    if not path:
        raise ValueError("the path of the tally files is required")
    return read_delimited(
        spark, path, known={**COLOR_COUNTS, "Count": "bigint"}, **options
    )


def report_totals(spark: SparkSession, input_path: str, **csv_options) -> DataFrame:
    """Rank totals per state and colour. Print an input preview, the top 60 and the group count."""
    color_counts = _read(spark, input_path, csv_options)
    report.show("Some tallies", color_counts, 5)
    ranked_df = materialize(tallies.ranked_totals(color_counts))
    report.show("Largest totals", ranked_df.drop("group_count").orderBy("position"), 60)
    report.show_value("Groups", ranked_df.count())
    return ranked_df


def report_state(
    spark: SparkSession, input_path: str, state: str, **csv_options
) -> DataFrame:
    """Print and return the top ten colours by count for one state."""
    top_colors = materialize(
        tallies.top_colors(_read(spark, input_path, csv_options), state)
    )
    report.show(f"Most counted colours in {state}", top_colors)
    return top_colors
