"""Round-trip queries that write a table to a scratch directory and read it back."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.files import export_table
from tallyloom.sources.delimited import read_with_schema
from tallyloom.sources.schemas import BROADCAST_PRODUCERS, COLOR_COUNTS, to_ddl
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.sinks import write_csv, write_json, write_text
from tallyloom.sources.tables import load_table

EXPORTED_COLUMNS = (
    "BroadcastLogID",
    "LogServiceID",
    "LogDate",
    "ProgramTitle",
    "Duration",
)


def _trimmed_sql(name: str) -> str:
    return rf"nullif(regexp_replace({name}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS {name}"


def broadcast_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the broadcast log as CSV and JSON Lines, and read both back."""
    entries = load_table(spark, data_dir, "broadcast_logs").select(*EXPORTED_COLUMNS)
    # One file per core limits the file count while keeping the cluster fully utilised.
    max_files = spark.sparkContext.defaultParallelism
    return export_table(
        entries, new_scratch_path(spark, "broadcast-export"), max_files=max_files
    )


BROADCAST_EXPORT_ROUND_TRIP_SQL = f"""
    SELECT 'json' AS file_format, BroadcastLogID, LogServiceID, LogDate, ProgramTitle, Duration
    FROM broadcast_logs
    UNION ALL
    SELECT 'csv', BroadcastLogID, LogServiceID, LogDate,
        {_trimmed_sql("ProgramTitle")}, {_trimmed_sql("Duration")}
    FROM broadcast_logs
"""


def tallies_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the candy counts through headerless CSV, which trims string values."""
    path = new_scratch_path(spark, "tallies-csv")
    write_csv(load_table(spark, data_dir, "candy_counts"), path)
    return read_with_schema(spark, path, COLOR_COUNTS, multiLine=True, lineSep="\n")


TALLIES_THROUGH_CSV_SQL = f"""
    SELECT {_trimmed_sql("State")}, {_trimmed_sql("Color")}, Count FROM candy_counts
"""


def tallies_through_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the candy counts through JSON Lines, which preserves all values."""
    path = new_scratch_path(spark, "tallies-json")
    write_json(load_table(spark, data_dir, "candy_counts"), path)
    return spark.read.schema(to_ddl(COLOR_COUNTS)).json(path)


TALLIES_THROUGH_JSON_SQL = "SELECT * FROM candy_counts"


def airport_lines_through_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the airport lines through text files, which add no quoting."""
    path = new_scratch_path(spark, "airports-text")
    write_text(load_table(spark, data_dir, "airport_lines").select("value"), path)
    return spark.read.text(path)


AIRPORT_LINES_THROUGH_TEXT_SQL = "SELECT value FROM airport_lines"


def credits_through_capped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the producer credits through CSV, writing at most one file per core."""
    path = new_scratch_path(spark, "credits-csv")
    credits = load_table(spark, data_dir, "broadcast_producers")
    write_csv(credits, path, max_files=spark.sparkContext.defaultParallelism)
    return read_with_schema(spark, path, BROADCAST_PRODUCERS)


CREDITS_THROUGH_CAPPED_CSV_SQL = "SELECT * FROM broadcast_producers"
