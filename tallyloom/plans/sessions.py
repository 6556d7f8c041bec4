"""Sessionization: split each host's requests wherever inactivity exceeds a gap.

A host's requests in the same gap-sized time slot always belong to one session. They are aggregated
by slot first, so the only per-host sort covers at most 48 rows a day, even for a crawler that
generates a third of the traffic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import clock_reading, epoch_seconds
from tallyloom.functions.numbers import floor_to_multiple, sum_or_zero
from tallyloom.operators.baskets import find_frequent_itemsets
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.sequences import label_runs, merge_runs

GAP_SECONDS = 1800

_TOTALS = ("requests", "total_bytes")


def _sessionize_url_counts(requests: DataFrame, gap: int) -> DataFrame:
    """Count requests (``uses``) per host, slot and URL, and add the session's ``run_start``.

    The requests are scanned once, and pre-aggregated by slot and URL before any shuffle.
    """
    url_counts = (
        requests.groupBy(
            "host", floor_to_multiple("time", gap).alias("slot"), "url"
        ).agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("uses"),
        )
        # Always true, but makes both branches require the same columns, so the shuffle is reused.
        .filter((F.col("uses") > 0) & (F.col("first") <= F.col("last")))
    )
    slots = url_counts.groupBy("host", "slot").agg(
        F.min("first").alias("start"), F.max("last").alias("end")
    )
    slot_sessions = label_runs(slots, ["host"], gap).select("host", "slot", "run_start")
    return join_group_summary(url_counts, slot_sessions, ["host", "slot"])


def summarize_sessions(requests: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return each session's time range, entry and exit URL, and request and distinct URL counts."""
    return (
        _sessionize_url_counts(requests, gap)
        .groupBy("host", "run_start", "url")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("uses").alias("requests"),
        )
        .groupBy("host", clock_reading("run_start").alias("session_start"))
        .agg(
            clock_reading(F.max("last")).alias("session_end"),
            F.min(F.struct("first", "url"))["url"].alias("entry_url"),
            F.max(F.struct("last", "url"))["url"].alias("exit_url"),
            F.sum("requests").alias("requests"),
            F.count("*").alias("urls"),
        )
    )


def landing_pages(requests: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Count sessions and ``bounces`` (sessions with only one distinct URL) per entry URL."""
    bounces = F.count_if(F.col("urls") == 1)
    return (
        summarize_sessions(requests, gap)
        .groupBy("entry_url")
        .agg(
            F.count("*").alias("sessions"),
            bounces.alias("bounces"),
            (bounces / F.count("*")).alias("bounce_rate"),
        )
    )


def frequent_url_sets(
    requests: DataFrame,
    min_share: float = 0.002,
    min_sessions: int = 5,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Find frequent itemsets of URLs across sessions, returned as tab-separated ``urls``."""
    counts = _sessionize_url_counts(requests, gap)
    return find_frequent_itemsets(
        counts, ["host", "run_start"], "url", min_share, min_sessions
    ).select(
        F.array_join("items", "\t").alias("urls"),
        F.size("items").alias("url_count"),
        F.col("baskets").alias("sessions"),
        "support",
        "lift",
    )


def session_totals(requests: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return each session's mergeable aggregates: time range, request count and total bytes."""
    slots = requests.groupBy("host", floor_to_multiple("time", gap)).agg(
        F.min("time").alias("start"),
        F.max("time").alias("end"),
        F.count("*").alias("requests"),
        sum_or_zero("bytes").alias("total_bytes"),
    )
    return _merge(slots, gap)


def merge_sessions(sessions: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Merge sessions from separate parts of a log that overlap or are within ``gap`` seconds."""
    spans = sessions.withColumns(
        {"start": epoch_seconds("session_start"), "end": epoch_seconds("session_end")}
    )
    return _merge(spans, gap)


def _merge(spans: DataFrame, gap: int) -> DataFrame:
    return merge_runs(spans, ["host"], gap, _TOTALS).select(
        "host",
        clock_reading("start").alias("session_start"),
        clock_reading("end").alias("session_end"),
        *_TOTALS,
    )
