"""Reports on a broadcast log and its lookup tables, stored as pipe-separated files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs import report
from tallyloom.operators.columns import drop_columns, lowercase_columns
from tallyloom.operators.profiling import describe_columns
from tallyloom.plans import airtime, broadcast, quality
from tallyloom.plans.broadcast import METADATA_COLUMNS, Lookups
from tallyloom.sources.delimited import read_table_set
from tallyloom.sources.schemas import TABLES
from tallyloom.sources.scratch import materialize, scratch_table
from tallyloom.sources.sinks import (
    PRESERVE_WHITESPACE_OPTIONS,
    validate_no_path_overlap,
    write_csv,
    write_table,
)

STAR_TABLES = ("broadcast_logs", *quality.LOOKUP_NAMES)

_REPORTED_COLUMNS = (
    "LogServiceID",
    "CategoryID",
    "ProgramClassID",
    "LogDate",
    "ProgramTitle",
    "Duration",
)


def read_tables(
    spark: SparkSession, paths: dict[str, str], **csv_options
) -> list[DataFrame]:
    """Read pipe-separated tables from a mapping of warehouse table name to path, in order."""
    return list(
        read_table_set(
            spark, paths, known=TABLES, **{"sep": "|", **csv_options}
        ).values()
    )


def write_commercial_ratios(
    spark: SparkSession,
    log_path: str,
    channels_path: str,
    categories_path: str,
    classes_path: str,
    output_path: str,
    *,
    max_files: int | None = None,
    **csv_options,
) -> DataFrame:
    """Write each channel's commercial ratio as headerless CSV, and print the top ten."""
    input_paths = (log_path, channels_path, categories_path, classes_path)
    validate_no_path_overlap(spark, output_path, *input_paths)
    logs, *lookup_tables = read_tables(
        spark, dict(zip(STAR_TABLES, input_paths)), **csv_options
    )
    ratios = airtime.commercial_ratio(logs, Lookups(*lookup_tables))
    # Preserve whitespace, because names that differ only in padding are different channels.
    write_csv(
        ratios,
        output_path,
        mode="overwrite",
        max_files=max_files,
        **PRESERVE_WHITESPACE_OPTIONS,
    )
    output_df = spark.read.schema(ratios.schema).csv(
        output_path, multiLine=True, lineSep="\n"
    )
    report.show("Highest commercial shares", airtime.top_channels_by_ratio(output_df))
    return output_df


def report_commercials(
    spark: SparkSession, input_folder: str, **csv_options
) -> DataFrame:
    """Print four top-ten reports and return the last: the top channels by commercial ratio.

    ``input_folder`` must contain ``<name>.csv`` for each name in ``STAR_TABLES``.
    """
    paths = {name: f"{input_folder}/{name}.csv" for name in STAR_TABLES}
    logs, *lookup_tables = read_tables(spark, paths, **csv_options)
    lookups = Lookups(*lookup_tables)
    # CSV parsing is the main cost, so parse once and run the reports on a columnar copy.
    logs = scratch_table(logs.select(*_REPORTED_COLUMNS))

    report.show("Longest entries", broadcast.longest_entries(logs))
    report.show(
        "Longest entries by channel", broadcast.longest_channel_entries(logs, lookups)
    )
    ranked_classes = airtime.rank_classes_by_airtime(logs, lookups).orderBy("position")
    report.show("Programme classes with most airtime", ranked_classes, 10)
    top_channels = materialize(
        airtime.top_channels_by_ratio(airtime.commercial_ratio(logs, lookups))
    )
    report.show("Highest commercial shares", top_channels)
    return top_channels


def report_profile(spark: SparkSession, log_path: str, **csv_options) -> DataFrame:
    """Print the log's schema, sample durations and column profile, and return the profile."""
    (logs,) = read_tables(spark, {"broadcast_logs": log_path}, **csv_options)
    report.show_schema("Schema as read", logs)
    pruned_df = drop_columns(logs, *METADATA_COLUMNS)
    report.show_schema("Schema when tidied", lowercase_columns(pruned_df))
    report.show("Some durations", pruned_df.select("Duration"), 5)
    profile = materialize(describe_columns(pruned_df))
    report.show("Profile", profile, len(pruned_df.columns))
    return profile


def read_with_channels(
    spark: SparkSession, log_path: str, channels_path: str, **csv_options
) -> DataFrame:
    """Read the log and the channel lookup, and join each entry to its primary channel name."""
    paths = {"broadcast_logs": log_path, "log_identifiers": channels_path}
    return broadcast.join_channels(*read_tables(spark, paths, **csv_options))


def validate_log(
    logs: DataFrame, lookups: Lookups, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write rows that pass all checks, and quarantine the rest intact with rejection reasons.

    Prints the row count per reason and returns the quarantined rows.
    """
    validate_no_path_overlap(logs.sparkSession, accepted_path, quarantine_path)
    validate_no_path_overlap(logs.sparkSession, quarantine_path, accepted_path)
    checked_df = quality.with_rejection_reasons(logs, lookups)
    is_valid = F.col("reasons") == ""
    write_table(
        checked_df.filter(is_valid).drop("reasons"), accepted_path, mode="overwrite"
    )
    rejected_df = write_table(
        checked_df.filter(~is_valid), quarantine_path, mode="overwrite"
    )
    report.show(
        "Rejected rows per reason",
        quality.count_by_rejection_reason(rejected_df).orderBy("reason"),
    )
    return rejected_df
