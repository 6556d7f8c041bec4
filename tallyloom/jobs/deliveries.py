"""Incremental updates to stored tables from batches of new, resent and corrected rows.

Each batch writes only its own rows and commits atomically. Updates are idempotent: retrying an
interrupted batch or applying one twice produces the same table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans import airports, airtime, quality
from tallyloom.plans.broadcast import Lookups
from tallyloom.sources.schemas import AIRPORTS, LINES
from tallyloom.sources.scratch import cached, scratch_table
from tallyloom.sources.stored import StoredTable


def upsert_log_batch(delivery: DataFrame, table_path: str) -> DataFrame:
    """Upsert broadcast log rows, keeping each entry's current version, and return the table."""
    version_order = quality.version_order_columns(delivery)
    table = StoredTable(
        delivery.sparkSession, table_path, ["BroadcastLogID"], version_order
    )
    table.append(delivery)
    return table.read()


def refresh_daily_ratios(
    delivery: DataFrame, batch_name: str, lookups: Lookups, table_path: str
) -> DataFrame:
    """Update the daily commercial ratios table from a broadcast log batch, and return the table.

    Duplicate rows are counted, so a replayed batch is detected only by its ``batch_name``. The
    sums are additive, so earlier batches are never reprocessed.
    """
    if not batch_name:
        raise ValueError("a delivery needs a name, or it could be counted twice")
    keys = ["LogIdentifierID", "LogDate"]
    table = StoredTable(delivery.sparkSession, table_path, keys)
    with cached(
        airtime.commercial_ratio(delivery, lookups, by=["LogDate"])
    ) as daily_df:

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return df.join(
                daily_df, [df[key].eqNullSafe(daily_df[key]) for key in keys], "semi"
            )

        snapshot = table.snapshot(daily_df)
        totals = airtime.merge_partial_ratios(
            table.read(snapshot, filter_to_batch_keys).unionByName(daily_df), keys
        )
        table.append(totals, delivery=batch_name, base=snapshot)
    return table.read()


def upsert_airport_batch(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert airport lines, keeping the latest record per airport, and return the table.

    Lines with no Id or with missing fields are deduplicated and quarantined.
    """
    spark = lines.sparkSession
    records = scratch_table(airports.screen_records(lines))
    quarantine = StoredTable(spark, quarantine_path, list(LINES))
    quarantine.append(records.filter(~F.col("accepted")).select(*LINES).distinct())
    table = StoredTable(spark, table_path, ["Id"], prefer=["line_id"])
    table.append(records.filter("accepted").select(*AIRPORTS, "line_id"))
    return table.read()
