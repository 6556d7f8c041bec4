"""Streaming deduplication that stores each row once, however often or late duplicates arrive.

``dropDuplicates`` alone would send every duplicate of a hot row to one task. These streams
deduplicate map-side, before the shuffle, to avoid that skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranges import build_range_filter
from tallyloom.operators.sets import union_with_source_label
from tallyloom.plans.log_lines import extract_hosts
from tallyloom.sources.scratch import cached
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming.sink import start_table_sink
from tallyloom.streaming.state import get_unbounded_state_config

_LOG_ID_COLUMN = "BroadcastLogID"


def ingest_deduplicated_logs(
    logs_df: DataFrame, table_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each distinct broadcast log row to a table. Corrections are stored as separate rows.

    The stream is stateless: each micro-batch is deduplicated against the table itself. Rows are
    first matched on ID alone, so only stored rows with a matching ID are compared on all columns.
    """
    table = StoredTable(logs_df.sparkSession, table_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = table.snapshot(batch_df)
        stored_df = table.read(base)

        def append_new_rows(existing_df: DataFrame) -> None:
            table.append(
                _get_new_distinct_rows(batch_df, existing_df),
                delivery=batch_id,
                base=base,
                balanced=True,
            )

        if not base.folders:
            append_new_rows(stored_df)
            return
        with (
            cached(batch_df.select(_LOG_ID_COLUMN)) as incoming_ids_df,
            cached(
                find_rows_with_matching_ids(
                    stored_df.select(_LOG_ID_COLUMN), incoming_ids_df
                ).distinct()
            ) as matched_ids_df,
        ):
            append_new_rows(
                _semi_join_on_id(
                    _prune_by_id_range(stored_df, matched_ids_df),
                    broadcast_if_small(matched_ids_df),
                )
            )

    return start_table_sink(logs_df, table, write_batch, trigger_interval)


def find_rows_with_matching_ids(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return stored rows whose ID is in ``incoming_df``, skipping Parquet pages by ID range."""
    return _semi_join_on_id(
        _prune_by_id_range(stored_df, incoming_df),
        incoming_df.select(_LOG_ID_COLUMN).distinct(),
    )


def _prune_by_id_range(stored_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    log_id = F.col(_LOG_ID_COLUMN)
    return stored_df.filter(
        build_range_filter(ids_df, log_id, log_id, log_id.between) | log_id.isNull()
    )


def _semi_join_on_id(stored_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    join_keys_df = ids_df.select(F.col(_LOG_ID_COLUMN).alias("wanted"))
    return stored_df.join(
        join_keys_df, F.col(_LOG_ID_COLUMN).eqNullSafe(F.col("wanted")), "left_semi"
    )


def _get_new_distinct_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows not in ``existing_df``, using one evenly balanced shuffle."""
    combined_df = union_with_source_label(
        {"arrived": incoming_df, "known": existing_df}, "_side"
    )
    flagged_df = combined_df.groupBy(*incoming_df.columns).agg(
        F.bool_or(F.col("_side") == "known").alias("_known")
    )
    return flagged_df.filter(~F.col("_known")).drop("_known")


def report_common_hosts(
    first_df: DataFrame,
    second_df: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each host to a table as soon as it has appeared in both log streams.

    Hosts are deduplicated per log before counting, so a host's count reaches two exactly once and
    the table never has to be read.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    labeled_hosts_df = union_with_source_label(
        {"first": extract_hosts(first_df), "second": extract_hosts(second_df)}, "log"
    )
    common_hosts_df = (
        labeled_hosts_df.mapInArrow(
            deduplicate_within_batches, "log string, host string"
        )
        .dropDuplicates()
        .groupBy("host")
        .count()
        .filter(F.col("count") == 2)
        .select("host")
    )
    table = StoredTable(first_df.sparkSession, table_path)
    state_config = get_unbounded_state_config(first_df.sparkSession)
    return start_table_sink(
        common_hosts_df, table, None, trigger_interval, state_config
    )
