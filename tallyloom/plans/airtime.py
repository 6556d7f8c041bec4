"""Airtime breakdowns by commercial content, class, category, title and captioning.

A channel is a primary ``LogIdentifierID``. Strings are compared exactly, and nulls form their own
group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import safe_ratio, sum_or_zero
from tallyloom.operators.joins import Dimension
from tallyloom.operators.ranking import descending_order, top_k, top_k_per_group
from tallyloom.plans.broadcast import (
    COMMERCIAL_CODES,
    Lookups,
    category_dimension,
    channel_dimension,
    flag_commercials,
    is_commercial_class,
    preaggregate_airtime,
    with_duration_seconds,
)


def _month_start() -> Column:
    return F.trunc("LogDate", "month").alias("month_start")


def _airtime_aggregates() -> list[Column]:
    return [
        sum_or_zero("entries").alias("entries"),
        sum_or_zero("seconds").alias("duration_total"),
    ]


def with_commercial_ratio(
    totals: DataFrame, undefined: float | None = 0.0
) -> DataFrame:
    """Add ``commercial_ratio``, falling back to ``undefined`` where ``duration_total`` is 0."""
    ratio = safe_ratio("duration_commercial", "duration_total", undefined)
    return totals.withColumn("commercial_ratio", ratio)


def commercial_totals(
    airtime: DataFrame,
    keys: Sequence[str],
    seconds: str = "seconds",
    codes: Sequence[str] = COMMERCIAL_CODES,
) -> DataFrame:
    """Sum commercial and total seconds of rows already joined to the class dimension."""
    return airtime.groupBy(*keys).agg(
        sum_or_zero(seconds, where=is_commercial_class(codes)).alias(
            "duration_commercial"
        ),
        sum_or_zero(seconds).alias("duration_total"),
    )


def commercial_ratio(
    logs: DataFrame,
    lookups: Lookups,
    *,
    by: Sequence[str] = (),
    codes: Sequence[str] = COMMERCIAL_CODES,
    undefined: float | None = 0.0,
) -> DataFrame:
    """Compute each channel's commercial airtime ratio, optionally grouped ``by`` log columns.

    Entries without a class count only towards the total.
    """
    airtime = preaggregate_airtime(logs, lookups.dimensions(), by)
    totals = commercial_totals(airtime, ["LogIdentifierID", *by], codes=codes)
    return with_commercial_ratio(totals, undefined)


def non_null_commercial_ratio(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute commercial ratios, excluding channels with a null name or no airtime."""
    return commercial_ratio(logs, lookups, undefined=None).dropna()


def top_channels_by_ratio(ratios: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` channels with the highest commercial ratio."""
    return top_k(ratios, descending_order("commercial_ratio", "LogIdentifierID"), k)


def merge_partial_ratios(ratios: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge commercial ratios that were computed from separate subsets of the log."""
    sums = (
        F.sum(name).alias(name) for name in ("duration_commercial", "duration_total")
    )
    return with_commercial_ratio(ratios.groupBy(*keys).agg(*sums))


def daily_service_totals(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Sum commercial and total ``duration_seconds`` per service and day, dropping null keys."""
    keys = ["LogServiceID", "LogDate"]
    class_totals = (
        entries.dropna(subset=keys)
        .groupBy(*keys, "ProgramClassID")
        .agg(F.sum("duration_seconds").alias("seconds"))
    )
    return (
        flag_commercials(class_totals, classes)
        .groupBy(*keys)
        .agg(
            sum_or_zero("seconds", where=F.col("is_commercial")).alias(
                "duration_commercial"
            ),
            sum_or_zero("seconds").alias("duration_total"),
        )
    )


def rolling_commercial_ratio(
    logs: DataFrame, classes: DataFrame, days: int = 7
) -> DataFrame:
    """Compute each service's commercial ratio for the trailing calendar ``days`` and prior period.

    The window input is pre-aggregated to one row per service and day.
    """
    date_window = Window.partitionBy("LogServiceID").orderBy(F.unix_date("LogDate"))
    current = date_window.rangeBetween(1 - days, 0)
    previous = date_window.rangeBetween(1 - 2 * days, -days)
    commercial = F.sum("duration_commercial")
    total = F.sum("duration_total")
    return daily_service_totals(with_duration_seconds(logs), classes).select(
        "LogServiceID",
        "LogDate",
        commercial.over(current).alias("duration_commercial"),
        total.over(current).alias("duration_total"),
        safe_ratio(commercial.over(current), total.over(current), 0.0).alias(
            "commercial_ratio"
        ),
        safe_ratio(commercial.over(previous), total.over(previous)).alias(
            "previous_ratio"
        ),
    )


def rank_classes_by_airtime(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Rank the programme classes by their airtime on primary channels."""
    keys = ("ProgramClassCD", "ProgramClass_Description")
    # The unpartitioned window is bounded by the class lookup's row count, regardless of log size.
    position = F.row_number().over(
        Window.orderBy(*descending_order("duration_total", *keys))
    )
    return (
        preaggregate_airtime(logs, lookups.dimensions())
        .groupBy(*keys)
        .agg(F.sum("seconds").alias("duration_total"))
        .withColumn("position", position)
    )


def rollup(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate airtime by channel, month and class, with subtotals and a grand total.

    ``depth`` is the number of keys a row is grouped by, which distinguishes a subtotal from a null
    key.
    """
    keys = ("LogIdentifierID", "month_start", "ProgramClassCD")
    depth = (len(keys) - F.bit_count(F.grouping_id())).alias("depth")
    airtime = preaggregate_airtime(logs, lookups.dimensions(), [_month_start()])
    subtotals = airtime.groupingSets([keys[:1], keys[:2], keys], *keys)
    # Spark's built-in rollup would omit the grand total for an empty log.
    grand_total = airtime.agg(F.lit(0).alias("depth"), *_airtime_aggregates())
    return (
        subtotals.agg(depth, *_airtime_aggregates())
        .unionByName(grand_total, allowMissingColumns=True)
        .select("depth", *keys, "entries", "duration_total")
    )


def category_mix(
    logs: DataFrame, channels: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each subject category's ``share`` of each channel's airtime."""
    channel_total = F.sum("duration_total").over(Window.partitionBy("LogIdentifierID"))
    return (
        preaggregate_airtime(
            logs, [channel_dimension(channels), category_dimension(categories)]
        )
        .groupBy("LogIdentifierID", "CategoryCD", "Category_Description")
        .agg(*_airtime_aggregates())
        .withColumn("share", safe_ratio("duration_total", channel_total))
    )


def top_titles(logs: DataFrame, channels: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` titles by airtime for each channel."""
    titled_logs = logs.filter(F.col("ProgramTitle").isNotNull())
    totals = (
        preaggregate_airtime(
            titled_logs, [channel_dimension(channels).measured()], ["ProgramTitle"]
        )
        .groupBy("LogIdentifierID", "ProgramTitle")
        .agg(*_airtime_aggregates())
    )
    order = descending_order("duration_total", "ProgramTitle")
    return top_k_per_group(totals, ["LogIdentifierID"], order, k)


def caption_share(
    logs: DataFrame, channels: DataFrame, captions: DataFrame
) -> DataFrame:
    """Compute each channel's monthly share of airtime with an active caption service."""
    caption_flags = captions.groupBy("ClosedCaptionID").agg(
        F.bool_or(F.col("ActiveFG") == 1).alias("captioned")
    )
    dimensions = [
        channel_dimension(channels),
        Dimension(caption_flags, "ClosedCaptionID"),
    ]
    return (
        preaggregate_airtime(logs, dimensions, [_month_start()])
        .groupBy("LogIdentifierID", "month_start")
        .agg(
            sum_or_zero("seconds", where=F.col("captioned")).alias(
                "duration_captioned"
            ),
            sum_or_zero("seconds").alias("duration_total"),
        )
        .withColumn(
            "caption_ratio", safe_ratio("duration_captioned", "duration_total", 0.0)
        )
    )
