"""Per-group aggregates and ranks for every row, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import get_shuffle_partitions

_NUM_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    salt: Column | str,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only groups that satisfy ``having``.

    Partial aggregation runs before the shuffle. For the join back, rows are assigned to buckets by
    ``salt``, and each group's aggregates are replicated only to its non-empty buckets. Adaptive
    query execution can split a bucket further. Keys must not be null. ``df`` is scanned twice.
    """
    df = df.withColumn("_lane", F.pmod(F.hash(salt), F.lit(_NUM_SALT_BUCKETS)))
    bucket_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_lane"))
    aggregated = df.groupBy(*keys).agg(
        *aggregates, F.bit_or(bucket_bit).alias("_lanes")
    )
    if having is not None:
        aggregated = aggregated.filter(having)
    all_buckets = F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))
    used_buckets = F.filter(
        all_buckets, lambda bucket: F.bit_get("_lanes", bucket) == 1
    )
    replicated = aggregated.withColumn("_lane", F.explode(used_buckets)).drop("_lanes")
    return df.join(replicated, [*keys, "_lane"]).drop("_lane")


def with_group_rank(
    df: DataFrame, key: str, sort_hash: Column, *tie_breakers: Column | str
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by the 64-bit ``sort_hash``.

    Groups are bucketed by the leading bits of the hash. Rows are ranked within each bucket and
    offset by the sizes of the preceding buckets, so ranks are independent of the bucket count.
    The key must not be null. ``df`` is scanned twice.
    """
    ranked, _ = rank_in_salt_buckets(df, key, sort_hash, *tie_breakers)
    return ranked.drop("_lane", "_before")


def rank_in_salt_buckets(
    df: DataFrame, key: str, sort_hash: Column, *tie_breakers: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows ranked as in :func:`with_group_rank`, and each bucket's row ``count``.

    Both DataFrames include the bucket ID (``_lane``) and its first rank (``_before``). Joining on
    the key and ``_lane`` reuses the ranked rows' partitioning, so they are not shuffled again.
    """
    prefix_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    df = df.withColumn("_draw", sort_hash).withColumn(
        "_lane", F.shiftright("_draw", 64 - prefix_bits)
    )
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("_lane"))
    buckets = (
        df.groupBy(key, "_lane")
        .count()
        .withColumn("_before", running_total - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(key, "_lane").orderBy("_draw", *tie_breakers)
    )
    with_offsets = df.join(buckets.drop("count"), [key, "_lane"])
    return (
        with_offsets.withColumn("rank", F.col("_before") + rank_in_bucket - 1).drop(
            "_draw"
        ),
        buckets,
    )
