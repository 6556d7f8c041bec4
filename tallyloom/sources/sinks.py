"""Writers for CSV, JSON lines, plain text and Parquet.

Each takes Spark's save ``mode``, so by default an existing path is an error.
``max_files`` caps the number of files; ``None``, zero and negative values mean no cap.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyloom.sources import filesystem

# CSV options that preserve leading and trailing whitespace, which Spark trims by default.
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches every top-level entry that a completed or interrupted Spark write leaves behind.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    mode: str = "error",
    max_files: int | None = None,
    **options,
) -> None:
    """Write CSV files, without a header unless it is enabled in ``options``."""
    _build_writer(df, path, mode, max_files).options(**options).csv(path)


def write_json(
    df: DataFrame,
    path: str,
    *,
    mode: str = "error",
    max_files: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write one JSON object per line, omitting null fields."""
    _build_writer(df, path, mode, max_files).partitionBy(*partition_by).json(
        path, ignoreNullFields=True
    )


def write_text(
    df: DataFrame, path: str, *, mode: str = "error", max_files: int | None = None
) -> None:
    """Write a single string column as unquoted lines."""
    _build_writer(df, path, mode, max_files).text(path)


def write_table(
    df: DataFrame, path: str, *, mode: str = "error", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _build_writer(df, path, mode, None).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_no_path_overlap(
    spark: SparkSession, output_path: str, *other_paths: str
) -> None:
    """Raise if the output directory contains, or is inside, another path or glob of the same job.

    In the first case an overwrite would delete that path; in the second a rerun would read the
    output as input.
    """
    output_segments = filesystem.qualify_path(spark, output_path).rstrip("/").split("/")
    for other_path in other_paths:
        segment_pairs = zip(
            output_segments,
            filesystem.qualify_path(spark, other_path).rstrip("/").split("/"),
        )
        if all(
            name == pattern or fnmatchcase(name, pattern)
            for name, pattern in segment_pairs
        ):
            raise ValueError(f"the output {output_path} overlaps {other_path}")


def cap_partitions(df: DataFrame, max_partitions: int) -> DataFrame:
    """Limit the number of partitions, shuffling only if coalescing could leave cores idle.

    ``coalesce`` also reduces upstream parallelism to that many tasks. That is harmless if there is
    still one task per core, which can't be guaranteed under dynamic allocation.
    """
    sc = df.sparkSession.sparkContext
    dynamic_allocation = (
        sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if dynamic_allocation or max_partitions < sc.defaultParallelism:
        return df.repartition(max_partitions)
    return df.coalesce(max_partitions)


def _build_writer(
    df: DataFrame, path: str, mode: str, max_files: int | None
) -> DataFrameWriter:
    if mode == "overwrite":
        _validate_overwrite_target(df.sparkSession, path)
    options = {"partitionOverwriteMode": "static"}
    if max_files is not None and max_files > 0:
        df = cap_partitions(df, max_files)
        options["maxRecordsPerFile"] = "0"
    return df.write.mode(mode).options(**options)


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but Spark output, to guard against a mistyped path."""
    entry_count = filesystem.count_glob_matches(spark, path)
    non_spark_count = entry_count and entry_count - filesystem.count_glob_matches(
        spark, path, _SPARK_OUTPUT_GLOB
    )
    if non_spark_count or filesystem.is_file(spark, path):
        raise ValueError(
            f"{path} holds files that are not a job's output; refusing to replace it"
        )
