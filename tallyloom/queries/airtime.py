"""Aggregation queries on broadcast airtime."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import airtime
from tallyloom.plans.broadcast import with_duration_seconds
from tallyloom.queries.inputs import (
    CHANNEL_ENTRIES,
    ENRICHED_ENTRIES,
    FLAGGED_ENTRIES,
    HAS_COMMERCIAL_CODE,
    load_star_schema,
)
from tallyloom.sources.tables import load_tables

TOTAL = "coalesce(sum(duration_seconds), 0)::BIGINT AS duration_total"

COMMERCIAL_SHARE = f"""
    coalesce(sum(duration_seconds) FILTER ({HAS_COMMERCIAL_CODE}), 0)::BIGINT
        AS duration_commercial,
    {TOTAL},
    coalesce(duration_commercial / nullif(duration_total, 0), 0) AS commercial_ratio
"""


def commercial_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's ratio of commercial to total airtime, or 0 if it has no airtime."""
    return airtime.commercial_ratio(*load_star_schema(spark, data_dir))


COMMERCIAL_RATIO_SQL = f"""
    SELECT LogIdentifierID, {COMMERCIAL_SHARE} FROM {ENRICHED_ENTRIES} GROUP BY LogIdentifierID
"""


def commercial_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commercial and total seconds per service and broadcast day."""
    logs, classes = load_tables(spark, data_dir, "broadcast_logs", "cd_program_class")
    return airtime.daily_service_totals(with_duration_seconds(logs), classes)


COMMERCIAL_SECONDS_SQL = f"""
    SELECT LogServiceID, LogDate,
        coalesce(sum(duration_seconds) FILTER (is_commercial), 0)::BIGINT AS duration_commercial,
        {TOTAL}
    FROM {FLAGGED_ENTRIES} WHERE LogServiceID IS NOT NULL AND LogDate IS NOT NULL GROUP BY ALL
"""


def commercial_ratio_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's commercial ratio, or null if it has no airtime."""
    return airtime.commercial_ratio(*load_star_schema(spark, data_dir), undefined=None)


COMMERCIAL_RATIO_OR_NULL_SQL = f"""
    SELECT * REPLACE (if(duration_total = 0, NULL, commercial_ratio) AS commercial_ratio)
    FROM ({COMMERCIAL_RATIO_SQL})
"""


def commercial_ratio_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's commercial ratio, dropping rows with a null channel or ratio."""
    return airtime.non_null_commercial_ratio(*load_star_schema(spark, data_dir))


COMMERCIAL_RATIO_DROP_NULLS_SQL = f"""
    SELECT * FROM ({COMMERCIAL_RATIO_SQL}) WHERE LogIdentifierID IS NOT NULL AND duration_total <> 0
"""


def commercial_ratio_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's rolling 7-day commercial ratio and that of the previous 7 days."""
    logs, classes = load_tables(spark, data_dir, "broadcast_logs", "cd_program_class")
    return airtime.rolling_commercial_ratio(logs, classes)


COMMERCIAL_RATIO_ROLLING_WEEK_SQL = f"""
    WITH daily AS (
        SELECT LogServiceID, LogDate, coalesce(sum(duration_seconds), 0) AS total,
            coalesce(sum(duration_seconds) FILTER (is_commercial), 0) AS commercial
        FROM {FLAGGED_ENTRIES} GROUP BY ALL
    ), history AS (
        SELECT d.LogServiceID, d.LogDate, p.total, p.commercial, d.LogDate - p.LogDate < 7 AS recent
        FROM daily d JOIN daily p
            ON p.LogServiceID = d.LogServiceID AND d.LogDate - p.LogDate BETWEEN 0 AND 13
    )
    SELECT LogServiceID, LogDate, sum(commercial) FILTER (recent)::BIGINT AS duration_commercial,
        sum(total) FILTER (recent)::BIGINT AS duration_total,
        coalesce(duration_commercial / nullif(duration_total, 0), 0) AS commercial_ratio,
        sum(commercial) FILTER (NOT recent) / nullif(sum(total) FILTER (NOT recent), 0)
            AS previous_ratio
    FROM history GROUP BY LogServiceID, LogDate
"""


def airtime_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programme classes by total airtime on primary channels."""
    return airtime.rank_classes_by_airtime(*load_star_schema(spark, data_dir))


AIRTIME_BY_CLASS_SQL = f"""
    SELECT ProgramClassCD, ProgramClass_Description,
        sum(duration_seconds)::BIGINT AS duration_total,
        row_number() OVER (
            ORDER BY duration_total DESC, ProgramClassCD, ProgramClass_Description
        )::INT AS position
    FROM {ENRICHED_ENTRIES} GROUP BY ProgramClassCD, ProgramClass_Description
"""


def airtime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up airtime by channel, month and programme class, with subtotals."""
    return airtime.rollup(*load_star_schema(spark, data_dir))


AIRTIME_ROLLUP_SQL = f"""
    SELECT (3 - grouping(LogIdentifierID) - grouping(month_start) - grouping(ProgramClassCD))::INT
            AS depth,
        LogIdentifierID, month_start, ProgramClassCD, count(*) AS entries, {TOTAL}
    FROM (SELECT *, date_trunc('month', LogDate)::DATE AS month_start FROM {ENRICHED_ENTRIES})
    GROUP BY ROLLUP (LogIdentifierID, month_start, ProgramClassCD)
"""


def category_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of airtime per channel."""
    tables = load_tables(
        spark, data_dir, "broadcast_logs", "log_identifiers", "cd_category"
    )
    return airtime.category_mix(*tables)


CATEGORY_MIX_BY_CHANNEL_SQL = f"""
    SELECT *, duration_total / nullif(sum(duration_total) OVER channel, 0) AS share
    FROM (
        SELECT LogIdentifierID, CategoryCD, EnglishDescription AS Category_Description,
            count(*) AS entries, {TOTAL}
        FROM {CHANNEL_ENTRIES} LEFT JOIN cd_category USING (CategoryID) GROUP BY ALL
    )
    WINDOW channel AS (PARTITION BY LogIdentifierID)
"""


def top_titles_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles by airtime for each channel."""
    return airtime.top_titles(
        *load_tables(spark, data_dir, "broadcast_logs", "log_identifiers")
    )


TOP_TITLES_PER_CHANNEL_SQL = f"""
    SELECT LogIdentifierID, row_number() OVER longest::INT AS position, * EXCLUDE (LogIdentifierID)
    FROM (
        SELECT LogIdentifierID, ProgramTitle, count(*) AS entries, {TOTAL}
        FROM {CHANNEL_ENTRIES} WHERE ProgramTitle IS NOT NULL GROUP BY ALL
    )
    WINDOW longest AS (PARTITION BY LogIdentifierID ORDER BY duration_total DESC, ProgramTitle)
    QUALIFY position <= 5
"""


def caption_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's monthly share of airtime with an active closed-caption service."""
    tables = load_tables(
        spark, data_dir, "broadcast_logs", "log_identifiers", "cd_closed_caption"
    )
    return airtime.caption_share(*tables)


CAPTION_SHARE_BY_CHANNEL_SQL = f"""
    SELECT LogIdentifierID, date_trunc('month', LogDate)::DATE AS month_start,
        coalesce(sum(duration_seconds) FILTER (
            ClosedCaptionID IN (SELECT ClosedCaptionID FROM cd_closed_caption WHERE ActiveFG = 1)
        ), 0)::BIGINT AS duration_captioned,
        {TOTAL},
        coalesce(duration_captioned / nullif(duration_total, 0), 0) AS caption_ratio
    FROM {CHANNEL_ENTRIES} GROUP BY LogIdentifierID, month_start
"""
