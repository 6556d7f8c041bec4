"""Streaming sessionization of web log lines, with sessions corrected as late data arrives.

Spark's session windows must either drop late data or rewrite every session in each micro-batch.
Instead, each micro-batch is sessionized on its own and merged with the stored sessions within the
inactivity gap. Only the sessions that changed are written.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.clock import epoch_seconds
from tallyloom.operators.ranges import build_range_filter
from tallyloom.plans.requests import parse_requests
from tallyloom.plans.sessions import GAP_SECONDS, merge_sessions, session_totals
from tallyloom.sources.scratch import cached
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming.sink import start_table_sink

_KEYS = ["host", "session_start", "session_end"]


def maintain_sessions(
    lines_df: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
    gap: int = GAP_SECONDS,
) -> StreamingQuery:
    """Maintain a table of sessions, including those that are still open."""
    index = {
        "_end": epoch_seconds("session_end"),
        "_start": epoch_seconds("session_start"),
    }
    table = StoredTable(lines_df.sparkSession, table_path, _KEYS, index=index)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(session_totals(batch_df, gap)) as new_sessions_df:
            base = table.snapshot(new_sessions_df)
            upsert = partial(table.append, delivery=batch_id, base=base)
            if not base.folders:
                return upsert(new_sessions_df)
            with (
                cached(
                    table.read(
                        base, partial(sessions_in_reach, fresh=new_sessions_df, gap=gap)
                    )
                ) as existing_df,
                cached(
                    merge_sessions(existing_df.unionByName(new_sessions_df), gap)
                ) as merged_df,
            ):
                upsert(
                    merged_df.join(existing_df, merged_df.columns, "anti"),
                    removed=existing_df.join(merged_df, _KEYS, "anti"),
                )

    requests_df = parse_requests(lines_df).select("host", "time", "bytes")
    return start_table_sink(requests_df, table, write_batch, trigger_interval)


def sessions_in_reach(stored: DataFrame, fresh: DataFrame, gap: int) -> DataFrame:
    """Return the stored sessions that are candidates for merging with a session in ``fresh``."""

    def overlaps(start: Column | int, end: Column | int) -> Column:
        return (F.col("_end") >= start) & (F.col("_start") <= end)

    lower_bound = epoch_seconds("session_start") - gap
    upper_bound = epoch_seconds("session_end") + gap
    host_ranges_df = fresh.groupBy(F.col("host").alias("visitor")).agg(
        F.min(lower_bound).alias("earliest"), F.max(upper_bound).alias("latest")
    )
    join_condition = [
        F.col("host") == F.col("visitor"),
        overlaps(F.col("earliest"), F.col("latest")),
    ]
    pruned_df = stored.filter(
        build_range_filter(fresh, lower_bound, upper_bound, overlaps)
    )
    return pruned_df.join(host_ranges_df, join_condition, "left_semi")
