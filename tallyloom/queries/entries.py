"""Queries that select, transform and join broadcast log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import drop_columns, lowercase_columns, rename_columns
from tallyloom.plans import broadcast
from tallyloom.queries.inputs import (
    CHANNEL_ENTRIES,
    ENRICHED_ENTRIES,
    ENTRIES,
    HAS_COMMERCIAL_CODE,
    duration_part_sql,
    load_star_schema,
)
from tallyloom.sources.schemas import BROADCAST_LOG
from tallyloom.sources.tables import load_table, load_tables


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "broadcast_logs")


def broadcast_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich entries with channel name, category, programme class and duration in seconds."""
    return broadcast.enrich(*load_star_schema(spark, data_dir))


BROADCAST_ENRICHED_LOG_SQL = f"""
    SELECT * EXCLUDE (BroadcastLogID, SequenceNO) FROM {ENRICHED_ENTRIES}
"""


def longest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten longest entries."""
    return broadcast.longest_entries(_load_logs(spark, data_dir))


LONGEST_ENTRIES_SQL = f"""
    SELECT row_number() OVER longest::INT AS position,
        LogServiceID, LogDate, ProgramTitle, Duration, duration_seconds
    FROM {ENTRIES}
    WINDOW longest AS (
        ORDER BY duration_seconds DESC, LogServiceID, LogDate, ProgramTitle, Duration
    )
    QUALIFY position <= 10
"""


def longest_channel_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest entries with their primary channel names."""
    return broadcast.longest_channel_entries(*load_star_schema(spark, data_dir))


LONGEST_CHANNEL_ENTRIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY duration_seconds DESC, LogIdentifierID)::INT AS position,
        LogIdentifierID, duration_seconds
    FROM {ENRICHED_ENTRIES} QUALIFY position <= 10
"""


def duration_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct duration into hours, minutes, seconds and total seconds."""
    return broadcast.distinct_durations(_load_logs(spark, data_dir))


DURATION_BREAKDOWN_SQL = f"""
    SELECT DISTINCT Duration, {duration_part_sql(1)} AS hours, {duration_part_sql(4)} AS minutes,
        {duration_part_sql(7)} AS seconds, duration_seconds
    FROM {ENTRIES}
"""


def duration_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw hour, minute and second substrings from each distinct duration."""
    positions = {"hours": 1, "minutes": 4, "seconds": 7}
    substrings = {
        part: F.substring("Duration", start, 2) for part, start in positions.items()
    }
    return (
        _load_logs(spark, data_dir)
        .select("Duration")
        .distinct()
        .withColumns(substrings)
    )


DURATION_SLICES_SQL = """
    SELECT DISTINCT Duration, substr(Duration, 1, 2) AS hours, substr(Duration, 4, 2) AS minutes,
        substr(Duration, 7, 2) AS seconds
    FROM broadcast_logs
"""


def lowercase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with lowercase column names."""
    return lowercase_columns(_load_logs(spark, data_dir))


_LOWERCASE_COLUMNS = ", ".join(f"{name} AS {name.lower()}" for name in BROADCAST_LOG)
LOWERCASE_LOG_SQL = f"SELECT {_LOWERCASE_COLUMNS} FROM broadcast_logs"


def broadcast_tidy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the metadata columns, add ``duration_seconds`` and lowercase the column names."""
    return broadcast.clean_logs(_load_logs(spark, data_dir))


BROADCAST_TIDY_COLUMNS_SQL = f"""
    SELECT * EXCLUDE (broadcastlogid, sequenceno)
    FROM (SELECT {_LOWERCASE_COLUMNS}, duration_seconds FROM {ENTRIES})
"""


def log_without_bookkeeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without its two metadata columns."""
    return drop_columns(_load_logs(spark, data_dir), *broadcast.METADATA_COLUMNS)


LOG_WITHOUT_BOOKKEEPING_SQL = (
    "SELECT * EXCLUDE (BroadcastLogID, SequenceNO) FROM broadcast_logs"
)


def log_with_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with a ``duration_seconds`` column added."""
    return broadcast.with_duration_seconds(_load_logs(spark, data_dir))


LOG_WITH_SECONDS_SQL = f"SELECT * FROM {ENTRIES}"


def entry_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's ID, raw duration and duration in seconds."""
    entries = _load_logs(spark, data_dir).select("BroadcastLogID", "Duration")
    return broadcast.with_duration_seconds(entries)


ENTRY_SECONDS_SQL = f"SELECT BroadcastLogID, Duration, duration_seconds FROM {ENTRIES}"


def distinct_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log on all columns to remove redelivered rows."""
    return _load_logs(spark, data_dir).distinct()


DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT * FROM broadcast_logs"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's service, date, title and duration."""
    return _load_logs(spark, data_dir).select(
        "LogServiceID", "LogDate", "ProgramTitle", "Duration"
    )


LISTINGS_SQL = (
    "SELECT LogServiceID, LogDate, ProgramTitle, Duration FROM broadcast_logs"
)


def renamed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with shorter names for the date and title columns."""
    return rename_columns(
        listings(spark, data_dir), {"logdate": "Day", "programtitle": "Title"}
    )


RENAMED_LISTINGS_SQL = """
    SELECT LogServiceID, LogDate AS Day, ProgramTitle AS Title, Duration FROM broadcast_logs
"""


def zero_filled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``duration_seconds`` to the listings and fill nulls with 0 in numeric columns only."""
    return broadcast.with_duration_seconds(listings(spark, data_dir)).fillna(0)


ZERO_FILLED_LISTINGS_SQL = f"""
    SELECT coalesce(LogServiceID, 0) AS LogServiceID, LogDate, ProgramTitle, Duration,
        coalesce(duration_seconds, 0) AS duration_seconds
    FROM {ENTRIES}
"""


def entry_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join entries to their primary channel names, dropping unmatched entries."""
    logs, channels = load_tables(spark, data_dir, "broadcast_logs", "log_identifiers")
    return broadcast.join_channels(logs, channels)


ENTRY_CHANNELS_SQL = f"""
    SELECT LogServiceID, * EXCLUDE (LogServiceID, duration_seconds) FROM {CHANNEL_ENTRIES}
"""


def entry_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join entries to their programme class codes, keeping unmatched entries."""
    logs, classes = load_tables(spark, data_dir, "broadcast_logs", "cd_program_class")
    joined = broadcast.with_duration_seconds(logs).join(
        *broadcast.class_dimension(classes).measured()
    )
    return joined.select(
        "BroadcastLogID", "ProgramClassID", "ProgramClassCD", "duration_seconds"
    )


ENTRY_CLASSES_SQL = f"""
    SELECT BroadcastLogID, ProgramClassID, ProgramClassCD, duration_seconds
    FROM {ENTRIES} LEFT JOIN cd_program_class USING (ProgramClassID)
"""


def entry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's channel name, category code and class code."""
    joined = broadcast.join_lookups(*load_star_schema(spark, data_dir))
    return joined.select(
        "BroadcastLogID", "LogIdentifierID", "CategoryCD", "ProgramClassCD"
    )


ENTRY_CODES_SQL = f"""
    SELECT BroadcastLogID, LogIdentifierID, CategoryCD, ProgramClassCD FROM {ENRICHED_ENTRIES}
"""


def entry_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with category and class descriptions, aliased to avoid a name collision."""
    enriched = broadcast_enriched_log(spark, data_dir)
    return enriched.select(
        "ProgramTitle", "Category_Description", "ProgramClass_Description"
    )


ENTRY_DESCRIPTIONS_SQL = f"""
    SELECT ProgramTitle, Category_Description, ProgramClass_Description FROM {ENRICHED_ENTRIES}
"""


def trimmed_class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each entry's class code. Tabs are preserved."""
    code = F.trim("ProgramClassCD").alias("code")
    return entry_classes(spark, data_dir).select("BroadcastLogID", code)


TRIMMED_CLASS_CODES_SQL = f"""
    SELECT BroadcastLogID, trim(ProgramClassCD, ' ') AS code FROM ({ENTRY_CLASSES_SQL})
"""


def commercial_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to entries with a commercial class code."""
    return entry_classes(spark, data_dir).filter(broadcast.is_commercial_class())


COMMERCIAL_ENTRIES_SQL = (
    f"SELECT * FROM ({ENTRY_CLASSES_SQL}) WHERE {HAS_COMMERCIAL_CODE}"
)


def entry_commercial_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in seconds for commercial entries and 0 for all others."""
    seconds = F.when(
        broadcast.is_commercial_class(), F.col("duration_seconds")
    ).otherwise(0)
    return entry_classes(spark, data_dir).select(
        "BroadcastLogID", seconds.alias("seconds")
    )


ENTRY_COMMERCIAL_SECONDS_SQL = f"""
    SELECT BroadcastLogID, if({HAS_COMMERCIAL_CODE}, duration_seconds, 0) AS seconds
    FROM ({ENTRY_CLASSES_SQL})
"""
