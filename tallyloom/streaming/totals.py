"""Running totals held in Spark's state store. Each micro-batch upserts the totals it changed.

The aggregations reuse the batch plans, so hot keys are partially aggregated before the shuffle.
``num_partitions`` is the number of shuffle and state partitions, fixed on a query's first run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans import airtime, tallies, traffic, words
from tallyloom.plans.broadcast import Lookups, enrich
from tallyloom.plans.requests import parse_requests
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming.sink import start_table_sink
from tallyloom.streaming.state import (
    SMALL_STATE_PARTITIONS,
    get_unbounded_state_config,
    get_small_state_config,
)


def _start_upsert_stream(
    totals_df: DataFrame,
    keys: Sequence[str],
    table_path: str,
    trigger_interval: str | None,
    state_config: Mapping[str, str],
) -> StreamingQuery:
    return start_table_sink(
        totals_df,
        StoredTable(totals_df.sparkSession, table_path, keys),
        None,
        trigger_interval,
        state_config,
    )


def maintain_word_counts(
    lines_df: DataFrame, table_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain running word counts for a stream of text lines."""
    state_config = get_unbounded_state_config(lines_df.sparkSession)
    return _start_upsert_stream(
        words.count_words(lines_df),
        ["word"],
        table_path,
        trigger_interval,
        state_config,
    )


def maintain_color_totals(
    tallies_df: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
    num_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain running totals by state and color for a stream of tallies."""
    totals_df = tallies.color_totals(tallies_df)
    return _start_upsert_stream(
        totals_df,
        tallies.KEYS,
        table_path,
        trigger_interval,
        get_small_state_config(num_partitions),
    )


def maintain_commercial_ratios(
    logs_df: DataFrame,
    lookups: Lookups,
    table_path: str,
    trigger_interval: str | None = None,
    num_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain each channel's commercial ratio from a log stream and static lookup tables.

    Increase ``num_partitions`` if a lookup table is too large to broadcast, as entire micro-batches
    are then shuffled.
    """
    keys = ["LogIdentifierID"]
    totals_df = airtime.commercial_totals(
        enrich(logs_df, lookups), keys, seconds="duration_seconds"
    )
    ratios_df = airtime.with_commercial_ratio(totals_df)
    return _start_upsert_stream(
        ratios_df,
        keys,
        table_path,
        trigger_interval,
        get_small_state_config(num_partitions),
    )


def maintain_hourly_traffic(
    lines_df: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
    num_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain hourly totals for a web log stream. Late lines update their event-time hour."""
    totals_df = traffic.hourly_totals(parse_requests(lines_df))
    return _start_upsert_stream(
        totals_df,
        ["hour_start"],
        table_path,
        trigger_interval,
        get_small_state_config(num_partitions),
    )
