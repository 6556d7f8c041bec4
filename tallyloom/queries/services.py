"""Queries that compare and model TV services and their producers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import commercial_models, producers, services
from tallyloom.queries.inputs import ENTRIES, FLAGGED_ENTRIES
from tallyloom.sources.tables import load_table, load_tables

TRAINING_CUTOFF_DATE = date(2023, 9, 1)


def _load_logs_and_classes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "broadcast_logs", "cd_program_class")


def service_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's three nearest neighbours by Jaccard similarity of aired titles."""
    return services.similar_by_titles(load_table(spark, data_dir, "broadcast_logs"))


SERVICE_TITLE_OVERLAP_SQL = """
    WITH titles AS (
        SELECT LogServiceID, ProgramTitle, count(*) OVER (PARTITION BY LogServiceID) AS size
        FROM broadcast_logs WHERE LogServiceID IS NOT NULL AND ProgramTitle IS NOT NULL
        GROUP BY LogServiceID, ProgramTitle
    ), pairs AS (
        SELECT a.LogServiceID, b.LogServiceID AS other_service_id, count(*) AS common_titles,
            common_titles / (a.size + b.size - common_titles) AS similarity
        FROM titles a JOIN titles b
            ON a.ProgramTitle = b.ProgramTitle AND a.LogServiceID <> b.LogServiceID
        GROUP BY a.LogServiceID, b.LogServiceID, a.size, b.size
    )
    SELECT LogServiceID, row_number() OVER closest::INT AS position, * EXCLUDE (LogServiceID)
    FROM pairs
    WINDOW closest AS (PARTITION BY LogServiceID ORDER BY similarity DESC, other_service_id)
    QUALIFY position <= 3
"""


def service_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services into six clusters by their category mix."""
    logs, categories = load_tables(spark, data_dir, "broadcast_logs", "cd_category")
    return services.cluster_by_category_mix(logs, categories)


def commercial_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each service's daily commercial ratio and forecast the next day."""
    return commercial_models.ratio_trend(*_load_logs_and_classes(spark, data_dir))


COMMERCIAL_RATIO_TREND_SQL = f"""
    WITH daily AS (
        SELECT LogServiceID, LogDate - max(LogDate) OVER (PARTITION BY LogServiceID) - 1 AS day,
            sum(if(is_commercial, duration_seconds, 0)) / sum(duration_seconds) AS ratio
        FROM {FLAGGED_ENTRIES}
        WHERE LogServiceID IS NOT NULL AND LogDate IS NOT NULL AND duration_seconds > 0
        GROUP BY LogServiceID, LogDate
    )
    SELECT LogServiceID, count(*) AS days, regr_slope(ratio, day) AS slope,
        regr_intercept(ratio, day) AS forecast
    FROM daily GROUP BY LogServiceID HAVING days >= 2
"""


def commercial_ratio_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bootstrap standard error of each service's commercial ratio."""
    return commercial_models.ratio_standard_error(
        *_load_logs_and_classes(spark, data_dir)
    )


def commercial_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a commercial classifier on entries before the cutoff date and classify the rest."""
    return commercial_models.classify_entries(
        *_load_logs_and_classes(spark, data_dir), TRAINING_CUTOFF_DATE
    )


def producer_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each producer's credited airtime, both in full and split evenly among co-producers."""
    logs, credits = load_tables(
        spark, data_dir, "broadcast_logs", "broadcast_producers"
    )
    return producers.credited_airtime(logs, credits)


PRODUCER_AIRTIME_SQL = f"""
    WITH credits AS (
        SELECT BroadcastLogID, ProducerNO, count(*) OVER (PARTITION BY BroadcastLogID) AS team_size
        FROM broadcast_producers WHERE ProducerNO IS NOT NULL GROUP BY BroadcastLogID, ProducerNO
    )
    SELECT ProducerNO, count(*) AS entries, count(DISTINCT LogServiceID) AS services,
        coalesce(sum(duration_seconds), 0)::BIGINT AS duration_total,
        coalesce(sum(duration_seconds / team_size), 0) AS duration_shared
    FROM credits JOIN {ENTRIES} USING (BroadcastLogID) GROUP BY ProducerNO
"""


def producer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of producers linked by credits on the same entries."""
    return producers.collaboration_groups(
        load_table(spark, data_dir, "broadcast_producers")
    )


PRODUCER_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.ProducerNO AS a, b.ProducerNO AS b
        FROM broadcast_producers a JOIN broadcast_producers b USING (BroadcastLogID)
        WHERE a.ProducerNO <> b.ProducerNO
    ), reach AS (
        SELECT ProducerNO, ProducerNO AS other FROM broadcast_producers WHERE ProducerNO IS NOT NULL
        UNION
        SELECT ProducerNO, b FROM reach JOIN links ON a = other
    )
    SELECT ProducerNO, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ProducerNO
"""
