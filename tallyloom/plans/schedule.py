"""Timeline analyses of the broadcast log: hourly totals, breaks, programme attribution and gaps.

Each analysis first aggregates a log file (``LogFileID``) to one row per sequence number or
timestamp and then processes it in blocks, so one very large log is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import SECONDS_PER_HOUR, clock_reading, epoch_seconds
from tallyloom.functions.numbers import floor_to_multiple, sum_or_zero
from tallyloom.operators.sequences import (
    aggregate_by_asof_label,
    split_spans_by_block,
    merge_spans,
)
from tallyloom.plans.broadcast import flag_commercials, with_duration_seconds
from tallyloom.plans.quality import get_latest_versions


def _aired_spans(logs: DataFrame, key: str) -> DataFrame:
    """Add ``start`` and ``end`` in epoch seconds to entries with a key, start time and duration."""
    return (
        with_duration_seconds(logs.dropna(subset=[key, "StartTime"]))
        .filter(F.col("duration_seconds") > 0)
        .withColumn("start", epoch_seconds("StartTime"))
        .withColumn("end", F.col("start") + F.col("duration_seconds"))
    )


def commercial_seconds_by_hour(
    logs: DataFrame, classes: DataFrame, key: str = "LogServiceID"
) -> DataFrame:
    """Sum commercial and total seconds per clock hour and ``key`` (the service by default).

    Entries are split at hour boundaries. Overlapping entries are all counted, so a service with
    regional feeds can total more than 3,600 seconds in an hour.
    """
    seconds_by_class = (
        split_spans_by_block(_aired_spans(logs, key), SECONDS_PER_HOUR)
        .groupBy(key, "block", "ProgramClassID")
        .agg(F.sum(F.col("end") - F.col("start")).alias("seconds"))
    )
    return (
        flag_commercials(seconds_by_class, classes)
        .groupBy(key, clock_reading("block").alias("hour_start"))
        .agg(
            sum_or_zero("seconds", where=F.col("is_commercial")).alias(
                "duration_commercial"
            ),
            F.sum("seconds").alias("duration_total"),
        )
    )


def hours_over_limit(
    logs: DataFrame, classes: DataFrame, limit_seconds: int
) -> DataFrame:
    """Return the clock hours in which a log file's commercial airtime exceeds ``limit_seconds``.

    Each log file covers one feed, and only the latest row versions are counted, so neither
    parallel regional feeds nor resubmitted rows can inflate an hour's total.
    """
    hourly = commercial_seconds_by_hour(get_latest_versions(logs), classes, "LogFileID")
    return _filter_over_limit(hourly, limit_seconds)


def feed_hours_over_limit(
    logs: DataFrame, classes: DataFrame, feeds: DataFrame, limit_seconds: int
) -> DataFrame:
    """Compute :func:`hours_over_limit` per feed, including hours split across two log files.

    Logs that are missing from the ``feeds`` lookup table are excluded.
    """
    by_log = commercial_seconds_by_hour(get_latest_versions(logs), classes, "LogFileID")
    sums = (
        F.sum(name).alias(name) for name in ("duration_commercial", "duration_total")
    )
    hourly = by_log.join(feeds, "LogFileID").groupBy("FeedID", "hour_start").agg(*sums)
    return _filter_over_limit(hourly, limit_seconds)


def _filter_over_limit(hourly: DataFrame, limit_seconds: int) -> DataFrame:
    excess = F.col("duration_commercial") - limit_seconds
    return hourly.filter(excess > 0).withColumn("excess_seconds", excess)


def commercial_breaks(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Reconstruct breaks from runs of commercial slots with consecutive sequence numbers.

    A slot with several versions is commercial if any version is, and takes the maximum duration.
    """
    keys = ["LogFileID", "SequenceNO"]
    slots = (
        flag_commercials(with_duration_seconds(logs.dropna(subset=keys)), classes)
        .groupBy(*keys)
        .agg(
            F.bool_or("is_commercial").alias("is_commercial"),
            F.coalesce(F.max("duration_seconds"), F.lit(0)).alias("duration_total"),
        )
    )
    sequence_no = F.col("SequenceNO").cast("bigint")
    spots = slots.filter("is_commercial").withColumns(
        {"start": sequence_no, "end": sequence_no, "spots": F.lit(1)}
    )
    breaks = merge_spans(
        spots, ["LogFileID"], max_gap=1, totals=["spots", "duration_total"]
    )
    first_sequence = F.col("start").cast("int").alias("first_sequence")
    return breaks.select("LogFileID", first_sequence, "spots", "duration_total")


def commercials_by_programme(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Attribute each commercial to the most recently started programme in the same log file.

    Ties on start time resolve to the smallest title. Commercials with no preceding programme, or
    with a null log file or start time, are aggregated under a null title.
    """
    is_commercial = F.col("is_commercial")
    has_keys = F.col("LogFileID").isNotNull() & F.col("StartTime").isNotNull()
    keys = (
        F.when(has_keys, F.col(name)).alias(name) for name in ("LogFileID", "StartTime")
    )
    by_start_time = (
        flag_commercials(with_duration_seconds(logs), classes)
        .groupBy(*keys)
        .agg(
            F.min(F.when(has_keys & ~is_commercial, F.col("ProgramTitle"))).alias(
                "ProgramTitle"
            ),
            F.count_if(is_commercial).alias("spots"),
            sum_or_zero("duration_seconds", where=is_commercial).alias("seconds"),
        )
    )
    attributed = aggregate_by_asof_label(
        by_start_time,
        ["LogFileID"],
        time="StartTime",
        label="ProgramTitle",
        totals=["spots", "seconds"],
        block=floor_to_multiple(epoch_seconds("StartTime"), SECONDS_PER_HOUR),
    )
    return (
        attributed.filter(F.col("spots") > 0)
        .groupBy("ProgramTitle")
        .agg(
            F.sum("spots").alias("spots"), F.sum("seconds").alias("duration_commercial")
        )
    )


def coverage(logs: DataFrame) -> DataFrame:
    """Summarise the time coverage of each log file, including gaps and overlapping seconds."""
    spans = (
        _aired_spans(logs, "LogFileID")
        .groupBy("LogFileID", "start")
        .agg(F.max("end").alias("end"), F.sum("duration_seconds").alias("logged"))
    )
    covered_seconds = F.sum(F.col("end") - F.col("start"))
    return (
        merge_spans(spans, ["LogFileID"], totals=["logged"])
        .groupBy("LogFileID")
        .agg(
            clock_reading(F.min("start")).alias("first_start"),
            clock_reading(F.max("end")).alias("last_end"),
            covered_seconds.alias("covered_seconds"),
            (F.count("*") - 1).alias("gaps"),
            (F.max("end") - F.min("start") - covered_seconds).alias("gap_seconds"),
            (F.sum("logged") - covered_seconds).alias("overlap_seconds"),
        )
    )
