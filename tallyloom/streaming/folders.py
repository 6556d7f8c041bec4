"""Streaming file sources. A file must be complete when it appears in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyloom.sources.schemas import Schema, to_ddl

# Limits the micro-batch size, so a backlog is processed in steps that each survive a restart.
FILES_PER_BATCH = 1000

# By default Spark ignores files over a week older than the newest, such as moved or restored files.
_UNLIMITED_FILE_AGE = "365000d"


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of text files."""
    return _build_stream_reader(spark, files_per_batch).text(path)


def watch_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
    **csv_options,
) -> DataFrame:
    """Stream CSV files with headers. A header that doesn't match the schema fails the query."""
    reader = _build_stream_reader(spark, files_per_batch).schema(to_ddl(schema))
    return (
        reader.options(header=True, enforceSchema=False)
        .options(**csv_options)
        .csv(path)
    )


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(path)
    )
