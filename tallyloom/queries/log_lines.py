"""Queries on the raw lines of the two web logs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.fields import first_field, starts_and_contains
from tallyloom.operators.sampling import deterministic_sample
from tallyloom.operators.sets import intersect_distinct
from tallyloom.plans import log_lines
from tallyloom.queries.inputs import LOG_LINES, load_log_lines, load_weblogs

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

IS_HEADER = "(starts_with(value, 'host') AND contains(value, 'bytes'))"
HOST = "split_part(value, chr(9), 1) AS host"


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_log_lines(spark, data_dir).drop("file_name")


def all_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs, keeping headers and duplicates."""
    return load_log_lines(spark, data_dir)


ALL_LOG_LINES_SQL = f"SELECT * FROM {LOG_LINES}"


def header_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line matches the header pattern."""
    is_header = starts_and_contains(
        "value", log_lines.HEADER_START, log_lines.HEADER_MARKER
    )
    return _load_lines(spark, data_dir).select(
        "log_name", "line_id", is_header.alias("is_header")
    )


HEADER_FLAGS_SQL = (
    f"SELECT log_name, line_id, {IS_HEADER} AS is_header FROM {LOG_LINES}"
)


def weblog_merged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs and drop the header lines."""
    return log_lines.drop_headers(_load_lines(spark, data_dir))


WEBLOG_MERGED_LINES_SQL = (
    f"SELECT log_name, line_id, value FROM {LOG_LINES} WHERE NOT {IS_HEADER}"
)


def merged_log_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a non-deterministic 10% sample of the merged logs, with replacement."""
    return log_lines.sample_lines(
        _load_lines(spark, data_dir).select("value"), SAMPLE_FRACTION
    )


def weblog_repeatable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample with replacement that is deterministic across runs and clusters."""
    merged = weblog_merged_lines(spark, data_dir)
    sample = deterministic_sample(
        merged, SAMPLE_FRACTION, ["log_name", "line_id"], SAMPLE_SEED
    )
    return sample.select("log_name", "line_id", "copy_no", "value")


# The thresholds are the Poisson(0.1) CDF values, scaled to 32 bits.
WEBLOG_REPEATABLE_SAMPLE_SQL = f"""
    SELECT log_name, line_id, copy_no, value
    FROM ({WEBLOG_MERGED_LINES_SQL})
    JOIN (
        VALUES (1, 3886247118), (2, 4274871830), (3, 4294303066), (4, 4294950773),
            (5, 4294966966), (6, 4294967290), (7, 4294967295)
    ) thresholds(copy_no, threshold)
        ON threshold <= ('0x' || md5('42:' || log_name || ':' || line_id)[:8])::BIGINT
"""


def line_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each line, excluding the header value ``host``."""
    return log_lines.extract_hosts(_load_lines(spark, data_dir))


LINE_HOSTS_SQL = f"SELECT {HOST} FROM {LOG_LINES} WHERE host <> 'host'"


def common_first_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct first-field values present in both logs, including the header value."""
    host = first_field("value").alias("host")
    return intersect_distinct(
        *(log.select(host) for log in load_weblogs(spark, data_dir).values())
    )


COMMON_FIRST_FIELDS_SQL = f"""
    SELECT {HOST} FROM weblog_july INTERSECT SELECT {HOST} FROM weblog_august
"""


def common_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hosts present in both logs."""
    return log_lines.common_hosts(*load_weblogs(spark, data_dir).values())


COMMON_HOSTS_SQL = f"SELECT host FROM ({COMMON_FIRST_FIELDS_SQL}) WHERE host <> 'host'"


def approx_common_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hosts common to both logs without materialising the intersection."""
    return log_lines.estimate_common_hosts(load_weblogs(spark, data_dir))
