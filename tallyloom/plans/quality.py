"""Data quality checks and latest-version deduplication for the broadcast log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.joins import Dimension, join_star, broadcast_small_dimensions
from tallyloom.operators.profiling import exact_percentiles
from tallyloom.operators.ranking import first_per_group, descending_order
from tallyloom.operators.sets import union_with_source_label
from tallyloom.plans.airtime import commercial_ratio
from tallyloom.plans.broadcast import Lookups

LOOKUP_NAMES = ("log_identifiers", "cd_category", "cd_program_class")

_WELL_FORMED_DURATION = r"\A[0-9]{2}:[0-5][0-9]:[0-5][0-9]"


def with_rejection_reasons(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``reasons``: the row's failed checks, comma-separated, or an empty string if valid."""
    known_keys = [
        Dimension(
            table.select(key).distinct().withColumn(f"_known_{key}", F.lit(True)), key
        )
        for table, key, _ in lookups.dimensions()
    ]
    rejection_rules = {
        "no_date": F.col("LogDate").isNull(),
        "bad_duration": ~F.coalesce(
            F.col("Duration").rlike(_WELL_FORMED_DURATION), F.lit(False)
        ),
        "no_channel": F.col("_known_LogServiceID").isNull(),
        "unknown_category": F.col("CategoryID").isNotNull()
        & F.col("_known_CategoryID").isNull(),
        "no_class": F.col("_known_ProgramClassID").isNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(rule, reason) for reason, rule in rejection_rules.items())
    )
    joined = join_star(logs, broadcast_small_dimensions(list(known_keys)))
    return joined.select(*logs.columns, reasons.alias("reasons"))


def count_by_rejection_reason(rejected: DataFrame) -> DataFrame:
    """Count the rejected rows that fail each check."""
    reasons = rejected.select(F.explode(F.split("reasons", ",")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count("*").alias("rows"))


def audit_keys(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the log's foreign keys that don't match exactly one lookup row, with row counts."""
    dimensions = dict(zip(LOOKUP_NAMES, lookups.dimensions()))
    key_structs = (
        F.struct(
            F.lit(name).alias("lookup_name"), F.col(dimension.key).alias("key_value")
        )
        for name, dimension in dimensions.items()
    )
    log_key_counts = (
        logs.groupBy(*(dimension.key for dimension in dimensions.values()))
        .count()
        .select(F.inline(F.array(*key_structs)), "count")
        .groupBy("lookup_name", "key_value")
        .agg(F.sum("count").alias("log_rows"))
    )
    lookup_keys = {
        name: table.select(F.col(key).alias("key_value"))
        for name, (table, key, _) in dimensions.items()
    }
    lookup_key_counts = (
        union_with_source_label(lookup_keys, "lookup_name")
        .groupBy("lookup_name", "key_value")
        .agg(F.count("*").alias("lookup_rows"))
    )
    problem = (
        F.when(F.col("key_value").isNull(), "null_key")
        .when(F.col("lookup_rows") == 0, "missing")
        .otherwise("repeated")
    )
    return (
        log_key_counts.join(lookup_key_counts, ["lookup_name", "key_value"], "left")
        .fillna(0, subset=["lookup_rows"])
        .filter(F.col("lookup_rows") != 1)
        .select(
            "lookup_name",
            "key_value",
            problem.alias("problem"),
            "log_rows",
            "lookup_rows",
        )
    )


def get_latest_versions(logs: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the entire most recently received row for each.

    Ties are broken on all other columns, so the result doesn't depend on input order.
    """
    return first_per_group(
        logs, ["BroadcastLogID"], descending_order(*version_order_columns(logs))
    )


def version_order_columns(logs: DataFrame) -> list[str]:
    """Return the columns that order an entry's versions: ``ReceivedAt``, then the tie-breakers."""
    tie_breakers = [
        name for name in logs.columns if name not in ("BroadcastLogID", "ReceivedAt")
    ]
    return ["ReceivedAt", *tie_breakers]


def correction_impact(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Compare each channel's airtime and commercial ratio before and after corrections.

    The received metrics include duplicate rows and superseded versions. ``ratio_change`` measures
    the effect of removing them.
    """
    versions = {"received": logs, "corrected": get_latest_versions(logs)}
    ratios = commercial_ratio(
        union_with_source_label(versions, "version"), lookups, by=["version"]
    )
    metrics = (
        sum_or_zero(measure, where=F.col("version") == version).alias(
            f"{name}_{version}"
        )
        for name, measure in (
            ("duration", "duration_total"),
            ("ratio", "commercial_ratio"),
        )
        for version in versions
    )
    change = F.col("ratio_corrected") - F.col("ratio_received")
    return (
        ratios.groupBy("LogIdentifierID")
        .agg(*metrics)
        .withColumn("ratio_change", change)
    )


def delivery_lag_percentiles(logs: DataFrame) -> DataFrame:
    """Compute per-service percentiles of the lag from broadcast to receipt, in calendar days.

    These show how long to wait for late-arriving data before treating a day's metrics as final.
    """
    lags = logs.withColumn(
        "days", F.date_diff(F.col("ReceivedAt").cast("date"), "LogDate")
    )
    lag_stats = exact_percentiles(lags, ["LogServiceID"], "days", (50, 99))
    return lag_stats.toDF(
        "LogServiceID", "entries", "min_days", "p50_days", "p99_days", "max_days"
    )
