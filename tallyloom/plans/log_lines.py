"""Merge, sample and compare raw web access log lines without parsing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import first_field, starts_and_contains
from tallyloom.operators import sketches
from tallyloom.operators.sets import intersect_distinct, union_with_source_label

# Header lines are detected by their first field name and one later field name.
HEADER_START = "host"
HEADER_MARKER = "bytes"


def drop_headers(
    lines: DataFrame, prefix: str = HEADER_START, marker: str = HEADER_MARKER
) -> DataFrame:
    """Drop lines that look like a header, at any position in the file.

    The check is cheap but has false positives: a request from ``host7`` for ``/bytes`` is also
    dropped. The parser in :mod:`tallyloom.plans.requests` distinguishes the two.
    """
    return lines.filter(~starts_and_contains("value", prefix, marker))


def sample_lines(
    lines: DataFrame, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Sample non-header lines with replacement, emitting each Poisson(``fraction``) times."""
    return drop_headers(lines).sample(
        withReplacement=True, fraction=float(fraction), seed=seed
    )


def extract_hosts(lines: DataFrame) -> DataFrame:
    """Extract ``host`` from every line, even malformed ones, excluding the header value "host"."""
    return lines.select(first_field("value").alias("host")).filter(
        F.col("host") != HEADER_START
    )


def common_hosts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct hosts that appear in both logs."""
    return intersect_distinct(extract_hosts(left), extract_hosts(right))


def estimate_common_hosts(logs: dict[str, DataFrame]) -> DataFrame:
    """Estimate distinct host counts for two named logs, their union and their intersection.

    Only sketches are shuffled, not the hosts themselves.
    """
    left, right = logs
    hosts = union_with_source_label(
        {name: extract_hosts(lines) for name, lines in logs.items()}, "log_name"
    )
    measures = {
        name: sketches.distinct_sketch(F.when(F.col("log_name") == name, F.col("host")))
        for name in logs
    }
    left_count = F.hll_sketch_estimate(left)
    right_count = F.hll_sketch_estimate(right)
    # Clamp the union estimate to its valid range to keep the four estimates consistent.
    union_estimate = F.hll_sketch_estimate(F.hll_union(left, right))
    union_count = F.least(
        F.greatest(union_estimate, left_count, right_count), left_count + right_count
    )
    return sketches.tree_aggregate(hosts, measures).select(
        left_count.alias(f"{left}_hosts"),
        right_count.alias(f"{right}_hosts"),
        union_count.alias("either_hosts"),
        (left_count + right_count - union_count).alias("common_hosts"),
    )
