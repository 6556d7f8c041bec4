"""Profiling and data quality queries on the broadcast log."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.broadcast import validate_log
from tallyloom.operators import profiling
from tallyloom.plans import quality
from tallyloom.plans.broadcast import METADATA_COLUMNS, with_duration_seconds
from tallyloom.queries.airtime import COMMERCIAL_RATIO_SQL
from tallyloom.queries.inputs import LATEST_VERSIONS, ENTRIES, load_star_schema
from tallyloom.sources.schemas import BROADCAST_LOG
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import load_table

PROFILED_COLUMNS = [name for name in BROADCAST_LOG if name not in METADATA_COLUMNS]
ID_COLUMNS = [name for name in PROFILED_COLUMNS if BROADCAST_LOG[name] == "bigint"]
NON_TIMESTAMP_COLUMNS = [
    name for name in PROFILED_COLUMNS if BROADCAST_LOG[name] != "timestamp_ntz"
]


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "broadcast_logs")


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and type of each profiled column."""
    logs = _load_logs(spark, data_dir).select(*PROFILED_COLUMNS)
    return profiling.add_data_types(profiling.describe_columns(logs), logs)


def _profile_sql(name: str) -> str:
    value_sql = (
        f"date_trunc('second', {name})"
        if BROADCAST_LOG[name] == "timestamp_ntz"
        else name
    )
    return rf"""
        SELECT '{name}' AS column_name, count(*) AS non_null, avg(number) AS mean,
            stddev_samp(number) AS stddev,
            min(value)::TEXT AS min_value, max(value)::TEXT AS max_value
        FROM (
            SELECT {value_sql} AS value, value::TEXT AS text,
                CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    THEN text::DOUBLE END AS number
            FROM broadcast_logs WHERE text <> ''
        )
    """


COLUMN_FIGURES_SQL = " UNION ALL ".join(map(_profile_sql, PROFILED_COLUMNS))

LOG_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT *, '{BROADCAST_LOG[name]}' AS data_type FROM ({_profile_sql(name)})"
    for name in PROFILED_COLUMNS
)


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's five most frequent values, distinct count and null count."""
    return profiling.top_values(_load_logs(spark, data_dir), NON_TIMESTAMP_COLUMNS)


COLUMN_TOP_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
        row_number() OVER (ORDER BY count(*) DESC, {name}::TEXT)::INT AS position,
        {name}::TEXT AS value, count(*) AS occurrences, count(*) OVER () AS distinct_values,
        (SELECT count(*) FROM broadcast_logs WHERE {name} IS NULL) AS null_rows
    FROM broadcast_logs WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY position <= 5
    """ for name in NON_TIMESTAMP_COLUMNS)


def duration_percentiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of entry duration for each programme class."""
    entries = with_duration_seconds(_load_logs(spark, data_dir))
    group_cols = ["ProgramClassID"]
    percentiles = (10, 50, 90)
    return profiling.exact_percentiles(
        entries, group_cols, "duration_seconds", percentiles
    ).toDF(
        "ProgramClassID", "entries", "min_seconds", "p10", "p50", "p90", "max_seconds"
    )


DURATION_PERCENTILES_BY_CLASS_SQL = f"""
    SELECT ProgramClassID, len(s) AS entries, s[1] AS min_seconds, s[(entries + 9) // 10] AS p10,
        s[(entries + 1) // 2] AS p50, s[(9 * entries + 9) // 10] AS p90, s[-1] AS max_seconds
    FROM (
        SELECT ProgramClassID, list(duration_seconds ORDER BY duration_seconds) AS s
        FROM {ENTRIES} WHERE duration_seconds IS NOT NULL GROUP BY ProgramClassID
    )
"""


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and exact 10th and 90th percentiles of all entry durations."""
    entries = with_duration_seconds(_load_logs(spark, data_dir))
    return profiling.exact_percentiles(entries, [], "duration_seconds", (10, 90)).drop(
        "rows"
    )


DURATION_SUMMARY_SQL = f"""
    SELECT s[1] AS min_value, s[(len(s) + 9) // 10] AS p10, s[(9 * len(s) + 9) // 10] AS p90,
        s[-1] AS max_value
    FROM (
        SELECT list(duration_seconds ORDER BY duration_seconds) AS s
        FROM {ENTRIES} WHERE duration_seconds IS NOT NULL
    )
"""


def broadcast_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and approximate 10th and 90th percentiles of the numeric columns."""
    entries = with_duration_seconds(_load_logs(spark, data_dir))
    return profiling.approximate_percentiles(entries, [*ID_COLUMNS, "duration_seconds"])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to help identify keys and categorical codes."""
    return profiling.approximate_cardinality(_load_logs(spark, data_dir))


def broadcast_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected log rows to a scratch directory and return the rejected rows."""
    output_dir = new_scratch_path(spark, "validated-log")
    logs, lookups = load_star_schema(spark, data_dir)
    rejected = validate_log(
        logs, lookups, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return rejected.select(
        "BroadcastLogID", "LogServiceID", "LogDate", "Duration", "reasons"
    )


BROADCAST_LOG_VALIDATION_SQL = r"""
    SELECT BroadcastLogID, LogServiceID, LogDate, Duration, concat_ws(',',
        if(LogDate IS NULL, 'no_date', NULL),
        if(regexp_matches(Duration, '^\d\d:[0-5]\d:[0-5]\d'), NULL, 'bad_duration'),
        if(LogServiceID IN (SELECT LogServiceID FROM log_identifiers WHERE PrimaryFG = 1),
            NULL, 'no_channel'),
        if(CategoryID IS NULL OR CategoryID IN (SELECT CategoryID FROM cd_category),
            NULL, 'unknown_category'),
        if(ProgramClassID IN (SELECT ProgramClassID FROM cd_program_class), NULL, 'no_class')
    ) AS reasons
    FROM broadcast_logs WHERE reasons <> ''
"""


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log join keys that are null, unmatched or duplicated in the lookup tables."""
    return quality.audit_keys(*load_star_schema(spark, data_dir))


LOOKUP_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{lookup}' AS lookup_name, key_value,
        CASE WHEN key_value IS NULL THEN 'null_key' WHEN lookup_rows = 0 THEN 'missing'
            ELSE 'repeated' END AS problem,
        log_rows, lookup_rows
    FROM (
        SELECT *, (SELECT count(*) FROM {lookup} WHERE {join_key} = key_value AND {predicate})
            AS lookup_rows
        FROM (SELECT {join_key} AS key_value, count(*) AS log_rows FROM broadcast_logs GROUP BY ALL)
    )
    WHERE lookup_rows <> 1
    """
    for lookup, join_key, predicate in [
        ("log_identifiers", "LogServiceID", "PrimaryFG = 1"),
        ("cd_category", "CategoryID", "true"),
        ("cd_program_class", "ProgramClassID", "true"),
    ]
)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's commercial ratio before and after deduplication and corrections."""
    return quality.correction_impact(*load_star_schema(spark, data_dir))


CORRECTION_IMPACT_SQL = f"""
    SELECT r.LogIdentifierID,
        r.duration_total AS duration_received, coalesce(c.duration_total, 0) AS duration_corrected,
        r.commercial_ratio AS ratio_received, coalesce(c.commercial_ratio, 0) AS ratio_corrected,
        ratio_corrected - ratio_received AS ratio_change
    FROM ({COMMERCIAL_RATIO_SQL}) r
    LEFT JOIN (WITH broadcast_logs AS {LATEST_VERSIONS} {COMMERCIAL_RATIO_SQL}) c
        ON c.LogIdentifierID IS NOT DISTINCT FROM r.LogIdentifierID
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's delivery lag percentiles, in days from broadcast to receipt."""
    return quality.delivery_lag_percentiles(_load_logs(spark, data_dir))


DELIVERY_LATENESS_SQL = """
    SELECT LogServiceID, len(d) AS entries, d[1] AS min_days, d[(entries + 1) // 2] AS p50_days,
        d[(99 * entries + 99) // 100] AS p99_days, d[-1] AS max_days
    FROM (
        SELECT LogServiceID, list_sort(list((ReceivedAt::DATE - LogDate)::INT)) AS d
        FROM broadcast_logs WHERE ReceivedAt IS NOT NULL AND LogDate IS NOT NULL GROUP BY ALL
    )
"""
