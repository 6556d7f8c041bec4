"""Operators that depend on the order of rows within a key.

A window partitioned by key sorts all of that key's rows in one task. To avoid this skew, these
operators first process fixed blocks of the ordering column in parallel, and then resolve only the
one or two boundary rows per block that depend on an adjacent block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.numbers import floor_to_multiple
from tallyloom.operators.sets import union_all

# Three levels cover every 64-bit position with at most 2^22 rows in any window partition.
_LEVEL_SHIFTS = (20, 42)


def _cumulative_window(
    window: WindowSpec, offset: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def split_spans_by_block(spans: DataFrame, block_size: int) -> DataFrame:
    """Split integer spans ``start``..``end`` at every multiple of ``block_size``.

    Each segment keeps the span's other columns and adds ``block``, the start of its block, and
    ``is_first_piece``. The segment lengths sum to the length of the original span.
    """
    start = F.col("start")
    end = F.col("end")
    block = F.col("block")
    last_block = floor_to_multiple(F.greatest(start, end - 1), block_size)
    blocks = F.sequence(
        floor_to_multiple(start, block_size), last_block, F.lit(block_size)
    )
    return spans.withColumn("block", F.explode(blocks)).withColumns(
        {
            "start": F.greatest(start, block),
            "end": F.least(end, block + block_size),
            "is_first_piece": start >= block,
        }
    )


def label_runs(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``run_start``, the start of each span's run of overlapping or nearby spans.

    A run continues while the next span starts at most ``max_gap`` after all previous spans have
    ended. Each key is sorted in one task, so the caller must bound the number of spans per key.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(_cumulative_window(window, -1))
    is_run_start = F.coalesce(F.col("start") - previous_max_end > max_gap, F.lit(True))
    # The default range frame includes all spans with the same start, so tie order doesn't matter.
    return spans.withColumn(
        "run_start", F.when(is_run_start, F.col("start"))
    ).withColumn("run_start", F.max("run_start").over(window))


def merge_runs(
    spans: DataFrame, keys: Sequence[str], max_gap: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge each run from :func:`label_runs` into one span, summing the ``totals`` columns."""
    return (
        label_runs(spans, keys, max_gap)
        .groupBy(*keys, F.col("run_start").alias("start"))
        .agg(F.max("end").alias("end"), *(F.sum(name).alias(name) for name in totals))
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    *,
    max_gap: int = 0,
    totals: Sequence[str] = (),
    block_size: int = 1 << 16,
) -> DataFrame:
    """Merge spans like :func:`merge_runs`, but scale to any number of spans per key.

    The input must have one span per key and ``start``, so that the rows per block are bounded by
    the block size and the longest span. Runs in the interior of a block are final; only the two
    boundary runs are merged with those of the key's other blocks.
    """
    piece_totals = {
        n: F.when(F.col("is_first_piece"), F.col(n)).otherwise(0) for n in totals
    }
    pieces = split_spans_by_block(spans, block_size).withColumns(piece_totals)
    runs = merge_runs(pieces, [*keys, "block"], max_gap, totals)

    block = F.col("block")
    is_final = (F.col("start") - block > max_gap) & (
        block + block_size - F.col("end") > max_gap
    )
    regrouped = runs.withColumn("block", F.when(is_final, block))
    return merge_runs(regrouped, [*keys, "block"], max_gap, totals).drop("block")


def aggregate_by_asof_label(
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    label: str,
    totals: Sequence[str],
    block: Column,
) -> DataFrame:
    """Attribute each event's ``totals`` to its key's latest non-null ``label`` at or before it.

    This combines an as-of join with an aggregation. The input must have one event per key and
    ``time``, and ``block`` must be a coarser time bucket, such as the hour. Returns the keys, the
    label and partial totals that need further summing. Events before a key's first label keep a
    null label.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(time)
    max_label_time = F.max(F.when(F.col(label).isNotNull(), F.col(time)))
    latest_label = F.last(label, ignorenulls=True).over(_cumulative_window(window))
    partial_totals = (
        events.withColumn("_block", block)
        .withColumns(
            {
                label: latest_label,
                "_since": max_label_time.over(_cumulative_window(window)),
                "_last": max_label_time.over(
                    _cumulative_window(window, Window.unboundedFollowing)
                ),
            }
        )
        .groupBy(*keys, "_block", "_since", "_last", label)
        .agg(F.min(time).alias(time), *(F.sum(name).alias(name) for name in totals))
    )
    # Only a block's leading unlabelled rows and last label need the cross-block forward fill.
    is_final = F.col("_since") < F.col("_last")
    return partial_totals.withColumn(
        "_block", F.when(is_final, F.col("_block"))
    ).select(*keys, latest_label.alias(label), *totals)


def pair_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    shifts: Sequence[int] = _LEVEL_SHIFTS,
) -> DataFrame:
    """Pair the ``tail`` of each row with the ``head`` of the next row with the same key.

    ``position_col`` must hold integers that are unique within a key, and ``head`` and ``tail`` must
    be non-null. Rows are paired within blocks of positions; each block is then reduced to a single
    row, with its first head and last tail, and paired at the next level.
    """
    pairs_by_level = []
    for shift in (*shifts, None):
        block = [] if shift is None else [F.shiftright(position_col, shift)]
        window = Window.partitionBy(*keys, *block).orderBy(position_col)
        lagged = df.select(
            *keys,
            position_col,
            "head",
            F.lag("tail").over(window).alias("_previous"),
            F.last("tail")
            .over(_cumulative_window(window, Window.unboundedFollowing))
            .alias("tail"),
        )
        previous = F.col("_previous")
        pairs_by_level.append(
            lagged.filter(previous.isNotNull()).select(previous.alias("tail"), "head")
        )
        df = lagged.filter(previous.isNull())
    return union_all(pairs_by_level)
