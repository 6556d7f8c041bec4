"""Jobs for comparing, sampling and loading web access logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.sets import union_all
from tallyloom.plans import log_lines, requests
from tallyloom.sources.sinks import validate_no_path_overlap, write_table, write_text


def write_common_hosts(
    spark: SparkSession, first_path: str, second_path: str, output_path: str
) -> DataFrame:
    """Write the hosts that appear in both logs, one per line."""
    validate_no_path_overlap(spark, output_path, first_path, second_path)
    hosts = log_lines.common_hosts(
        spark.read.text(first_path), spark.read.text(second_path)
    )
    write_text(hosts, output_path, mode="overwrite")
    return spark.read.text(output_path).toDF("host")


def write_merged_sample(
    spark: SparkSession,
    log_paths: Sequence[str],
    output_path: str,
    *,
    fraction: float = 0.1,
    seed: int | None = None,
) -> DataFrame:
    """Union logs, drop their headers and write a sample drawn with replacement."""
    validate_no_path_overlap(spark, output_path, *log_paths)
    all_lines = union_all(spark.read.text(path) for path in log_paths)
    write_text(
        log_lines.sample_lines(all_lines, fraction, seed), output_path, mode="overwrite"
    )
    return spark.read.text(output_path)


def load_requests(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write requests to a table partitioned by UTC day, and quarantine malformed lines.

    Each log file covers about a day, so the rows are already clustered and need no shuffle.
    """
    validate_no_path_overlap(lines.sparkSession, table_path, quarantine_path)
    validate_no_path_overlap(lines.sparkSession, quarantine_path, table_path)
    write_table(requests.malformed_lines(lines), quarantine_path, mode="overwrite")
    requests_df = requests.typed_requests(lines)
    return write_table(
        requests_df, table_path, mode="overwrite", partition_by=["request_day"]
    )
