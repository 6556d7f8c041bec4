"""Time interval and sequence queries on the broadcast log."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import schedule
from tallyloom.queries.inputs import LATEST_VERSIONS, FLAGGED_ENTRIES
from tallyloom.sources.tables import load_table, load_tables

SPANS = f"""(
    SELECT *, make_timestamp(floor(epoch(StartTime))::BIGINT * 1000000) AS began,
        began + to_seconds(duration_seconds) AS ended
    FROM {FLAGGED_ENTRIES} WHERE StartTime IS NOT NULL AND duration_seconds > 0
)"""


def _load_logs_and_classes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "broadcast_logs", "cd_program_class")


def commercial_seconds_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commercial and total seconds per service and clock hour."""
    return schedule.commercial_seconds_by_hour(*_load_logs_and_classes(spark, data_dir))


def _hours_sql(group_col: str) -> str:
    return f"""
        WITH hours AS (
            SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, began), ended, INTERVAL 1 HOUR))
                AS hour_start
            FROM {SPANS} WHERE {group_col} IS NOT NULL
        ), pieces AS (
            SELECT *, least(ended, hour_start + INTERVAL 1 HOUR) - greatest(began, hour_start)
                AS length
            FROM hours
        )
        SELECT {group_col}, hour_start,
            sum(if(is_commercial, epoch(length), 0))::BIGINT AS duration_commercial,
            sum(epoch(length))::BIGINT AS duration_total
        FROM pieces GROUP BY ALL
    """


COMMERCIAL_SECONDS_BY_HOUR_SQL = _hours_sql("LogServiceID")


def commercial_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a log file records more than twelve minutes of commercials."""
    return schedule.hours_over_limit(
        *_load_logs_and_classes(spark, data_dir), limit_seconds=720
    )


COMMERCIAL_LIMIT_BREACHES_SQL = f"""
    WITH broadcast_logs AS {LATEST_VERSIONS}
    SELECT *, duration_commercial - 720 AS excess_seconds
    FROM ({_hours_sql("LogFileID")}) WHERE excess_seconds > 0
"""


def feed_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a regional feed aired more than twelve minutes of commercials."""
    feeds = load_table(spark, data_dir, "log_feeds")
    return schedule.feed_hours_over_limit(
        *_load_logs_and_classes(spark, data_dir), feeds, 720
    )


FEED_LIMIT_BREACHES_SQL = f"""
    WITH broadcast_logs AS (FROM {LATEST_VERSIONS} JOIN log_feeds USING (LogFileID))
    SELECT *, duration_commercial - 720 AS excess_seconds
    FROM ({_hours_sql("FeedID")}) WHERE excess_seconds > 0
"""


def commercial_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive commercial entries into commercial breaks."""
    return schedule.commercial_breaks(*_load_logs_and_classes(spark, data_dir))


COMMERCIAL_BREAKS_SQL = f"""
    WITH spots AS (
        SELECT LogFileID, SequenceNO, coalesce(max(duration_seconds), 0) AS seconds,
            SequenceNO - row_number() OVER (PARTITION BY LogFileID ORDER BY SequenceNO) AS run
        FROM {FLAGGED_ENTRIES} WHERE LogFileID IS NOT NULL AND SequenceNO IS NOT NULL
        GROUP BY LogFileID, SequenceNO HAVING bool_or(is_commercial)
    )
    SELECT LogFileID, min(SequenceNO) AS first_sequence, count(*) AS spots,
        sum(seconds)::BIGINT AS duration_total
    FROM spots GROUP BY LogFileID, run
"""


def commercials_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commercial count and duration by the preceding programme's title."""
    return schedule.commercials_by_programme(*_load_logs_and_classes(spark, data_dir))


COMMERCIALS_BY_PROGRAMME_SQL = f"""
    WITH entries AS {FLAGGED_ENTRIES}, carried AS (
        SELECT duration_seconds, (
            SELECT p.ProgramTitle FROM entries p
            WHERE NOT p.is_commercial AND p.ProgramTitle IS NOT NULL
                AND p.LogFileID = c.LogFileID AND p.StartTime <= c.StartTime
            ORDER BY p.StartTime DESC, p.ProgramTitle LIMIT 1
        ) AS ProgramTitle
        FROM entries c WHERE is_commercial
    )
    SELECT ProgramTitle, count(*) AS spots,
        coalesce(sum(duration_seconds), 0)::BIGINT AS duration_commercial
    FROM carried GROUP BY ProgramTitle
"""


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time coverage, gaps and overlaps for each log file."""
    return schedule.coverage(load_table(spark, data_dir, "broadcast_logs"))


SCHEDULE_GAPS_SQL = f"""
    WITH spaced AS (
        SELECT *, greatest(0, epoch(began - max(ended) OVER earlier))::BIGINT AS gap
        FROM {SPANS} WHERE LogFileID IS NOT NULL
        WINDOW earlier AS (
            PARTITION BY LogFileID ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT LogFileID, min(began) AS first_start, max(ended) AS last_end,
        (epoch(last_end - first_start) - sum(gap))::BIGINT AS covered_seconds,
        count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS gap_seconds,
        (sum(duration_seconds) - covered_seconds)::BIGINT AS overlap_seconds
    FROM spaced GROUP BY LogFileID
"""
