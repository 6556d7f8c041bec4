"""A ``foreachBatch`` sink that writes a stream to a stored table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.session import temporary_settings
from tallyloom.sources.stored import StoredTable


def start_table_sink(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None] | None,
    trigger_interval: str | None,
    state_config: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

    ``write_batch`` also receives the batch ID. It must be idempotent, as the last micro-batch may
    be replayed after a restart. If it is ``None``, each micro-batch is appended exactly once.
    ``trigger_interval`` is a duration such as ``"1 minute"``. If it is ``None``, the query
    processes the available files and stops. The checkpoint is stored under the table path, so the
    two stay in sync. ``state_config`` holds Spark settings that apply to this query only.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = table.snapshot(batch_df)
        if base.has(batch_id):
            # Evaluate a replayed batch anyway: Spark only commits state as the rows are computed.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, delivery=batch_id, base=base)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with temporary_settings(stream_df.sparkSession, state_config or {}):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch or append_batch)
            .option("checkpointLocation", f"{table.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )
