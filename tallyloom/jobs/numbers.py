"""Job that sums the integers in tab-separated files."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import report
from tallyloom.plans.numbers import grand_total
from tallyloom.sources.scratch import materialize


def report_sum(
    spark: SparkSession, input_path: str, *, strict: bool = False
) -> DataFrame:
    """Print and return the exact sum. Invalid tokens are counted, or fail the job if ``strict``."""
    total = materialize(grand_total(spark.read.text(input_path), strict=strict))
    report.show("Sum of all numbers", total)
    return total
