"""Shared transformations for the broadcast log and its lookup tables.

The log has one row per aired entry, as received, so it may contain duplicates. Lookup keys may be
duplicated too. Joins through :class:`Lookups` then fan out, while :func:`flag_commercials` always
preserves the row count.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.functions import ColumnOrName
from tallyloom.functions.clock import parse_duration_parts, duration_seconds
from tallyloom.operators.columns import drop_columns, lowercase_columns
from tallyloom.operators.joins import (
    Dimension,
    broadcast_if_small,
    join_star,
    broadcast_small_dimensions,
)
from tallyloom.operators.ranking import descending_order, top_k

# The programme class codes that count as commercials.
COMMERCIAL_CODES = ("COM", "PRC", "PGI", "PRO", "LOC", "SPO", "MER", "SOL")

METADATA_COLUMNS = ("BroadcastLogID", "SequenceNO")


def channel_dimension(channels: DataFrame) -> Dimension:
    """Build the primary channel dimension, whose join drops unmatched entries."""
    return Dimension(channels.filter(F.col("PrimaryFG") == 1), "LogServiceID", "inner")


def category_dimension(categories: DataFrame) -> Dimension:
    """Build the subject category dimension, whose join keeps unmatched entries."""
    description = F.col("EnglishDescription").alias("Category_Description")
    return Dimension(
        categories.select("CategoryID", "CategoryCD", description), "CategoryID"
    )


def class_dimension(classes: DataFrame) -> Dimension:
    """Build the programme class dimension, whose join keeps unmatched entries."""
    description = F.col("EnglishDescription").alias("ProgramClass_Description")
    table = classes.select("ProgramClassID", "ProgramClassCD", description)
    return Dimension(table, "ProgramClassID")


class Lookups(NamedTuple):
    """The three lookup tables of the broadcast log."""

    channels: DataFrame
    categories: DataFrame
    classes: DataFrame

    def dimensions(self) -> list[Dimension]:
        """Return the channel, category and class dimensions to join to the log."""
        return [
            channel_dimension(self.channels),
            category_dimension(self.categories),
            class_dimension(self.classes),
        ]


def is_commercial_class(codes: Sequence[str] = COMMERCIAL_CODES) -> Column:
    """Check whether the trimmed ``ProgramClassCD`` is a commercial code."""
    return F.trim("ProgramClassCD").isin(*codes)


def class_labels(classes: DataFrame) -> DataFrame:
    """Return one row per class ID, with ``is_commercial`` true if any of its rows is commercial."""
    any_commercial = F.coalesce(F.bool_or(is_commercial_class()), F.lit(False))
    return classes.groupBy("ProgramClassID").agg(any_commercial.alias("is_commercial"))


def flag_commercials(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``is_commercial``, which is false for a missing or unknown class."""
    flagged = entries.join(
        broadcast_if_small(class_labels(classes)), "ProgramClassID", "left"
    )
    return flagged.fillna(False, subset=["is_commercial"])


def with_duration_seconds(logs: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, which is null where ``Duration`` cannot be parsed."""
    if not isinstance(logs.select("Duration").schema[0].dataType, StringType):
        # Slicing a timestamp string would silently parse the century as the hours.
        raise TypeError("Duration must be text; it was probably read as a time of day")
    return logs.withColumn("duration_seconds", duration_seconds("Duration"))


def clean_logs(logs: DataFrame) -> DataFrame:
    """Drop the metadata columns, add ``duration_seconds`` and lowercase the column names."""
    return lowercase_columns(
        with_duration_seconds(drop_columns(logs, *METADATA_COLUMNS))
    )


def join_channels(logs: DataFrame, channels: DataFrame) -> DataFrame:
    """Inner join each entry to all primary channels of its service."""
    return logs.join(*channel_dimension(channels).measured())


def join_lookups(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Join the channel, category and class lookups, keeping only primary-channel entries."""
    return join_star(logs, broadcast_small_dimensions(lookups.dimensions()))


def enrich(logs: DataFrame, lookups: Lookups) -> DataFrame:
    """Drop the metadata columns, add ``duration_seconds`` and join the lookups."""
    return join_lookups(
        with_duration_seconds(drop_columns(logs, *METADATA_COLUMNS)), lookups
    )


def preaggregate_airtime(
    logs: DataFrame, dimensions: Sequence[Dimension], by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate ``entries`` and ``seconds`` per join key and ``by`` column, then join the lookups.

    Sums over the result equal sums over the joined entries. The joins process a few thousand rows
    instead of the full log, so they are cheap and not skewed by a high-volume service or class.
    """
    totals = (
        with_duration_seconds(logs)
        .groupBy(*(dimension.key for dimension in dimensions), *by)
        .agg(F.count("*").alias("entries"), F.sum("duration_seconds").alias("seconds"))
    )
    return join_star(totals, dimensions)


def distinct_durations(logs: DataFrame) -> DataFrame:
    """Return each distinct ``Duration`` with its parsed components and total seconds."""
    parts = dict(zip(("hours", "minutes", "seconds"), parse_duration_parts("Duration")))
    return with_duration_seconds(logs.select("Duration").distinct().withColumns(parts))


def longest_entries(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` longest entries in the log."""
    detail_cols = ("LogServiceID", "LogDate", "ProgramTitle", "Duration")
    entries = with_duration_seconds(logs.select(*detail_cols))
    return top_k(entries, descending_order("duration_seconds", *detail_cols), k)


def longest_channel_entries(
    logs: DataFrame, lookups: Lookups, k: int = 10
) -> DataFrame:
    """Return the channel and duration of the ``k`` longest entries across all primary channels."""
    entries = enrich(logs, lookups).select("LogIdentifierID", "duration_seconds")
    return top_k(entries, descending_order("duration_seconds", "LogIdentifierID"), k)
