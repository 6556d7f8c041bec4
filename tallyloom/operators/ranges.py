"""Range filters for data skipping when matching a small batch of rows against sorted files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MOST_RANGES = 64


def build_range_filter(
    df: DataFrame, low: Column, high: Column, overlaps: Callable[[int, int], Column]
) -> Column:
    """Build an overlap predicate from a few ranges that cover the integer intervals in ``df``.

    Intervals are bucketed by lower bound and each non-empty bucket gets a tight range, so an old
    outlier adds a narrow range rather than widening a recent one. ``df`` is read twice.
    """
    min_low, max_low = df.agg(F.min(low), F.max(low)).first()
    if min_low is None:
        return F.lit(False)
    bucket = F.shiftright(
        low.cast("bigint"), ((max_low - min_low) // _MOST_RANGES).bit_length()
    )
    ranges = df.groupBy(bucket).agg(F.min(low), F.max(high)).collect()
    predicates = [overlaps(start, end) for _, start, end in ranges]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]
