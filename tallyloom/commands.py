"""CLI commands. Each takes a SparkSession followed by paths and simple options.

Jobs that already have this signature are registered directly. The functions here wrap the rest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import (
    airports,
    broadcast,
    deliveries,
    files,
    numbers,
    report,
    tallies,
    weblogs,
    words,
)
from tallyloom.plans.quality import LOOKUP_NAMES
from tallyloom.queries.catalog import all_queries
from tallyloom.queries.inputs import load_lookups
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.schemas import AIRPORTS, BROADCAST_LOG, TABLES, COLOR_COUNTS
from tallyloom.sources.sinks import validate_no_path_overlap, write_table
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import get_table_path
from tallyloom.streaming import distinct, sessions, totals
from tallyloom.streaming.folders import watch_csv, read_text_stream


def _read_log(spark: SparkSession, path: str, csv_options: dict) -> DataFrame:
    return broadcast.read_tables(spark, {"broadcast_logs": path}, **csv_options)[0]


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output_path: str | None = None,
    rows: int = 20,
) -> None:
    """Run a named query on a warehouse and print the result or write it to a new Parquet table."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    result = queries[name](spark, data_dir)
    if output_path is None:
        report.show(name, result, rows)
    else:
        write_table(result, output_path)


def import_table(
    spark: SparkSession,
    name: str,
    input_path: str,
    data_dir: str,
    *,
    sep: str = "|",
    **csv_options,
) -> None:
    """Import delimited files with headers into a warehouse table."""
    table_path = get_table_path(data_dir, name)
    validate_no_path_overlap(spark, table_path, input_path)
    df = read_delimited(
        spark, input_path, known=TABLES.get(name), sep=sep, **csv_options
    )
    write_table(df, table_path, mode="overwrite")


def describe_files(
    spark: SparkSession, paths: Sequence[str], *, sep: str = ",", **csv_options
) -> None:
    """Print the inferred column types of delimited files with headers."""
    tables, columns = files.describe_files(
        spark, dict(zip(paths, paths)), sep=sep, **csv_options
    )
    for path, df in tables.items():
        table_columns = columns.filter(columns["table_name"] == path).drop("table_name")
        report.show(path, table_columns, len(df.columns))


def export_table(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    *,
    replace: bool = False,
    max_files: int | None = None,
) -> None:
    """Export a Parquet table as CSV and as JSON lines."""
    validate_no_path_overlap(spark, output_path, table_path)
    df = spark.read.parquet(table_path)
    files.export_table(df, output_path, replace=replace, max_files=max_files)


def airports_profile(spark: SparkSession, input_path: str) -> None:
    """Print each airport column's type and count, plus range and top/bottom deciles if numeric."""
    report.show(input_path, airports.profile_files(spark, input_path), len(AIRPORTS))


def show_stored(spark: SparkSession, table_path: str, *, rows: int = 20) -> None:
    """Print the current rows of a table maintained by incremental batches or a stream."""
    report.show(table_path, StoredTable(spark, table_path).read(), rows)


def list_superseded(spark: SparkSession, table_path: str) -> None:
    """List a stored table's superseded paths, for a retention job to expire."""
    for path in StoredTable(spark, table_path).superseded_paths():
        print(path)


def split_airports(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write airports as JSON lines partitioned by country, and print a summary."""
    validate_no_path_overlap(spark, output_path, input_path)
    summary = airports.split_by_country(spark.read.text(input_path), output_path)
    report.show(
        "Countries with most airports", summary.orderBy("airports", ascending=False)
    )


def merge_airports(
    spark: SparkSession, lines_path: str, table_path: str, quarantine_path: str
) -> None:
    """Upsert airport lines from a Parquet table, keeping the latest record per airport."""
    deliveries.upsert_airport_batch(
        spark.read.parquet(lines_path), table_path, quarantine_path
    )


def index_words(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """Write an inverted word index for a Parquet table of book lines."""
    validate_no_path_overlap(spark, output_path, lines_path)
    words.write_word_index(spark.read.parquet(lines_path), output_path)


def load_requests(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> None:
    """Parse web logs into a requests table partitioned by day, quarantining malformed lines."""
    for output_path in (table_path, quarantine_path):
        validate_no_path_overlap(spark, output_path, input_path)
    lines = spark.read.text(input_path).select("_metadata.file_name", "value")
    weblogs.load_requests(lines, table_path, quarantine_path)


def join_channels(
    spark: SparkSession,
    log_path: str,
    channels_path: str,
    output_path: str,
    **csv_options,
) -> None:
    """Join each broadcast log entry to its primary channel name and write the result."""
    validate_no_path_overlap(spark, output_path, log_path, channels_path)
    entries = broadcast.read_with_channels(
        spark, log_path, channels_path, **csv_options
    )
    write_table(entries, output_path, mode="overwrite")


def validate_log(
    spark: SparkSession,
    log_path: str,
    lookups_dir: str,
    accepted_path: str,
    quarantine_path: str,
    **csv_options,
) -> None:
    """Split a pipe-separated broadcast log into accepted and quarantined rows."""
    lookup_paths = [get_table_path(lookups_dir, name) for name in LOOKUP_NAMES]
    for output_path in (accepted_path, quarantine_path):
        validate_no_path_overlap(spark, output_path, log_path, *lookup_paths)
    logs = _read_log(spark, log_path, csv_options)
    broadcast.validate_log(
        logs, load_lookups(spark, lookups_dir), accepted_path, quarantine_path
    )


def merge_log(
    spark: SparkSession, delivery_path: str, table_path: str, **csv_options
) -> None:
    """Upsert a pipe-separated broadcast log batch, keeping the current version of each entry."""
    deliveries.upsert_log_batch(
        _read_log(spark, delivery_path, csv_options), table_path
    )


def refresh_ratios(
    spark: SparkSession,
    delivery_path: str,
    name: str,
    lookups_dir: str,
    table_path: str,
    **csv_options,
) -> None:
    """Update the daily commercial ratios table from a named, pipe-separated batch."""
    batch_df = _read_log(spark, delivery_path, csv_options)
    deliveries.refresh_daily_ratios(
        batch_df, name, load_lookups(spark, lookups_dir), table_path
    )


def stream_words(
    spark: SparkSession, input_path: str, table_path: str, *, every: str | None = None
) -> None:
    """Update word counts from a stream of text files."""
    totals.maintain_word_counts(
        read_text_stream(spark, input_path), table_path, every
    ).awaitTermination()


def stream_tallies(
    spark: SparkSession, input_path: str, table_path: str, *, every: str | None = None
) -> None:
    """Update totals per state and colour from a stream of colour count CSV files."""
    color_counts = watch_csv(spark, input_path, COLOR_COUNTS)
    totals.maintain_color_totals(color_counts, table_path, every).awaitTermination()


def stream_ratios(
    spark: SparkSession,
    input_path: str,
    lookups_dir: str,
    table_path: str,
    *,
    every: str | None = None,
    partitions: int = totals.SMALL_STATE_PARTITIONS,
) -> None:
    """Update commercial ratios from a stream of pipe-separated broadcast logs."""
    logs = watch_csv(spark, input_path, BROADCAST_LOG, sep="|")
    lookups = load_lookups(spark, lookups_dir)
    totals.maintain_commercial_ratios(
        logs, lookups, table_path, every, partitions
    ).awaitTermination()


def stream_log(
    spark: SparkSession, input_path: str, table_path: str, *, every: str | None = None
) -> None:
    """Ingest a stream of pipe-separated broadcast logs, dropping duplicate rows."""
    logs = watch_csv(spark, input_path, BROADCAST_LOG, sep="|")
    distinct.ingest_deduplicated_logs(logs, table_path, every).awaitTermination()


def stream_traffic(
    spark: SparkSession, input_path: str, table_path: str, *, every: str | None = None
) -> None:
    """Update hourly traffic totals from a stream of web logs."""
    totals.maintain_hourly_traffic(
        read_text_stream(spark, input_path), table_path, every
    ).awaitTermination()


def stream_sessions(
    spark: SparkSession, input_path: str, table_path: str, *, every: str | None = None
) -> None:
    """Update visitor sessions from a stream of web logs."""
    sessions.maintain_sessions(
        read_text_stream(spark, input_path), table_path, every
    ).awaitTermination()


def stream_hosts(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    table_path: str,
    *,
    every: str | None = None,
) -> None:
    """Stream web logs from two directories and write each host once it has appeared in both."""
    first_logs = read_text_stream(spark, first_path)
    second_logs = read_text_stream(spark, second_path)
    distinct.report_common_hosts(
        first_logs, second_logs, table_path, every
    ).awaitTermination()


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "import-table": import_table,
    "import-lines": files.import_lines,
    "describe-files": describe_files,
    "export-table": export_table,
    "show-stored": show_stored,
    "list-superseded": list_superseded,
    "tally-totals": tallies.report_totals,
    "tally-state": tallies.report_state,
    "airports-json": airports.extract_to_json,
    "airports-text": airports.extract_to_text,
    "airports-load": airports.load_typed,
    "airports-profile": airports_profile,
    "airports-split": split_airports,
    "airports-merge": merge_airports,
    "word-count": words.write_word_counts,
    "word-index": index_words,
    "common-hosts": weblogs.write_common_hosts,
    "weblog-sample": weblogs.write_merged_sample,
    "weblog-load": load_requests,
    "sum-numbers": numbers.report_sum,
    "commercial-ratio": broadcast.write_commercial_ratios,
    "commercial-report": broadcast.report_commercials,
    "commercial-refresh": refresh_ratios,
    "broadcast-profile": broadcast.report_profile,
    "broadcast-channels": join_channels,
    "broadcast-validate": validate_log,
    "broadcast-merge": merge_log,
    "stream-words": stream_words,
    "stream-tallies": stream_tallies,
    "stream-ratios": stream_ratios,
    "stream-log": stream_log,
    "stream-traffic": stream_traffic,
    "stream-sessions": stream_sessions,
    "stream-hosts": stream_hosts,
}
