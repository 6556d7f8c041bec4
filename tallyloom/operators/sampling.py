"""Sampling with replacement that is independent of input partitioning."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import get_shuffle_partitions

_HASH_RANGE = 2**32
_MAX_FRACTION = 100
_CELLS_PER_DRAW = 10_000


def poisson_thresholds(mean: float) -> list[int]:
    """Return the Poisson CDF scaled to 32-bit integer thresholds.

    The number of thresholds at or below a uniform 32-bit integer is Poisson-distributed.
    """
    if not 0 < mean <= _MAX_FRACTION:
        raise ValueError(
            f"the sampling fraction must be above 0 and at most {_MAX_FRACTION}"
        )
    thresholds: list[int] = []
    pmf, cdf = math.exp(-mean), 0.0
    while not thresholds or thresholds[-1] < _HASH_RANGE - 1:
        cdf += pmf
        thresholds.append(math.floor(cdf * _HASH_RANGE))
        pmf *= mean / len(thresholds)
    return thresholds


def deterministic_sample(
    df: DataFrame, fraction: float, keys: Sequence[str], seed: int
) -> DataFrame:
    """Emit each row a Poisson(``fraction``) number of times, numbering the copies in ``copy_no``.

    Even with a seed, the result of ``DataFrame.sample`` depends on how the input is partitioned.
    Here the draw is the MD5 of ``seed:key:key...``, so it is the same on every run and cluster.
    Rows with equal keys are sampled together, so the keys should uniquely identify a row.
    """
    hash_key = F.concat_ws(
        ":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys)
    )
    draw = F.conv(F.substring(F.md5(hash_key), 1, 8), 16, 10).cast("bigint")
    num_copies = sum(
        (F.col("_draw") >= threshold).cast("int")
        for threshold in poisson_thresholds(fraction)
    )
    copy_numbers = F.when(num_copies > 0, F.sequence(F.lit(1), num_copies))
    return df.withColumn("_draw", draw).select(
        *df.columns, F.explode(copy_numbers).alias("copy_no")
    )


def bootstrap_ratio(
    df: DataFrame,
    key: str,
    numerator: str,
    denominator: str,
    *,
    resamples: int,
    seed: int,
) -> DataFrame:
    """Return each group's ``ratio`` of two sums and its Poisson bootstrap ``standard_error``.

    A resample draws each row Poisson(1) times, so n identical rows together are drawn Poisson(n)
    times. Rows are therefore pre-aggregated into counts, and a task receives one row per distinct
    pair of values instead of the whole group. Both columns should be integers with a bounded range,
    and the denominator should be positive. Empty resamples are skipped.
    """

    def bootstrap_group(histogram: pd.DataFrame) -> pd.DataFrame:
        # Sorted input and a per-group seed keep the draws deterministic across task retries.
        histogram = histogram.sort_values([numerator, denominator])
        rng = np.random.default_rng(int(histogram["_seed"].iloc[0]) % 2**64)
        counts = histogram["_rows"].to_numpy()
        values = histogram[[numerator, denominator]].to_numpy(dtype=np.int64)
        sums = sum(
            rng.poisson(counts[chunk], (resamples, len(chunk))) @ values[chunk]
            for chunk in np.array_split(
                np.arange(len(counts)), len(counts) // _CELLS_PER_DRAW + 1
            )
        )
        sums = sums[sums[:, 1] > 0]
        numerator_sum, denominator_sum = counts @ values
        std_error = np.std(sums[:, 0] / sums[:, 1], ddof=1) if len(sums) > 1 else 0.0
        return (
            histogram[[key]]
            .head(1)
            .assign(ratio=numerator_sum / denominator_sum, standard_error=std_error)
        )

    schema = f"`{key}` {dict(df.dtypes)[key]}, ratio double, standard_error double"
    return (
        df.groupBy(key, numerator, denominator)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_seed", F.xxhash64(F.lit(seed), key))
        .repartition(get_shuffle_partitions(df.sparkSession), key)
        .groupBy(key)
        .applyInPandas(bootstrap_group, schema)
    )
