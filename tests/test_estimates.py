"""Check that sketch and sampling estimates match exact results within their error bounds."""

import bisect
import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import profiling, sketches
from tallyloom.plans import commercial_models, log_lines, traffic
from tallyloom.plans.broadcast import with_duration_seconds
from tallyloom.plans.requests import parse_requests
from tallyloom.queries import quality, words
from tallyloom.sources.schemas import BROADCAST_LOG, PROGRAM_CLASSES
from tallyloom.sources.tables import load_table
from tests.compare import assert_rows
from tests.warehouse import WEBLOG_HEADER, make_lines_df, log, make_weblog_line, table


def assert_percentiles(summary_df, df):
    for name, count, min_value, p10, p90, max_value in summary_df.collect():
        values = sorted(row[0] for row in df.select(name).dropna().collect())
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in ((0.1, p10), (0.9, p90)):
            first = bisect.bisect_left(values, value) + 1
            last = bisect.bisect_right(values, value)
            tolerance = 0.001 * count + 1
            assert (
                first <= last
                and first - tolerance <= quantile * count <= last + tolerance
            )


def test_percentiles_beyond_sketch_capacity(spark):
    df = spark.range(0, 100_000, numPartitions=3).select(F.xxhash64("id").alias("n"))
    assert_percentiles(profiling.approximate_percentiles(df, ["n"]), df)


def test_broadcast_log_percentiles(spark, awkward_dir):
    summary_df = quality.broadcast_percentiles_approx(spark, awkward_dir)
    assert_percentiles(
        summary_df,
        with_duration_seconds(load_table(spark, awkward_dir, "broadcast_logs")),
    )


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_sketches_handle_empty_and_all_null_input(spark, rows):
    df = table(spark, rows, "n int")
    assert_rows(
        profiling.approximate_percentiles(df, ["n"]), [("n", 0, None, None, None, None)]
    )
    assert_rows(profiling.approximate_cardinality(df), [("n", 0, len(rows), 0)])


def test_broadcast_log_cardinality(spark, awkward, awkward_dir):
    columns = dict(zip(BROADCAST_LOG, zip(*awkward["broadcast_logs"])))
    actual = quality.approx_column_cardinality(spark, awkward_dir).collect()
    assert [row.column_name for row in actual] == list(columns)
    for name, non_null_count, null_count, distinct_count in actual:
        assert (
            null_count
            == columns[name].count(None)
            == len(columns[name]) - non_null_count
        )
        assert distinct_count == pytest.approx(len(set(columns[name]) - {None}), abs=2)


def test_unique_key_cardinality(spark):
    (row,) = profiling.approximate_cardinality(spark.range(300_000)).collect()
    assert 0.97 * 300_000 <= row.distinct_values <= 300_000


def test_frequent_items_beyond_sketch_capacity(spark):
    rng = random.Random(1)
    values = [f"item {int(rng.paretovariate(0.25))}" for _ in range(20_000)]
    df = table(spark, zip(values), "item string")
    actual = sketches.frequent_items(df, "item", share=0.04, error=0.015).collect()
    counts = Counter(values)
    assert {item for item, n in counts.items() if n >= 800} <= {
        row.item for row in actual
    }
    for item, estimate, total in actual:
        assert (
            total == 20_000
            and counts[item] >= 200
            and abs(estimate - counts[item]) <= 300
        )


def test_frequent_words_are_exact_for_small_input(spark, awkward_dir):
    counts = dict(words.word_count_apostrophes(spark, awkward_dir).collect())
    total = sum(counts.values())
    expected = [(word, count, total) for word, count in counts.items()]
    assert_rows(words.get_approx_frequent_words(spark, awkward_dir), expected)


def test_common_hosts_estimate(spark):
    def make_hosts_df(start, stop):
        return spark.range(start, stop).select(
            F.concat("id", F.lit("\t-")).alias("value")
        )

    logs = {"a": make_hosts_df(0, 90_000), "b": make_hosts_df(60_000, 100_000)}
    row = log_lines.estimate_common_hosts(logs).first()
    assert row[:3] == pytest.approx((90_000, 40_000, 100_000), rel=0.03)
    assert row.common_hosts == pytest.approx(30_000, abs=5000)


def test_common_hosts_estimate_counts_empty_host_and_skips_header(spark):
    logs = {
        "a": make_lines_df(spark, [WEBLOG_HEADER, "", "x", "x"]),
        "b": make_lines_df(spark, ["host", "\ty"]),
    }
    assert_rows(log_lines.estimate_common_hosts(logs), [(2, 1, 2, 1)])


def test_daily_and_weekly_host_estimates(spark):
    hosts = {day: range(100 * day, 100 * day + 300) for day in (0, 1, 6, 7, 20)}
    lines = [
        make_weblog_line(f"h{host}", 86400 * day)
        for day in hosts
        for host in hosts[day]
    ]
    requests_df = parse_requests(
        make_lines_df(spark, [WEBLOG_HEADER, "", *lines, *lines])
    )
    actual = {
        row.request_day: row
        for row in traffic.estimate_daily_hosts(requests_df).collect()
    }
    assert len(actual) == len(hosts)
    for day in hosts:
        week_hosts = set().union(*(hosts.get(day - lag, ()) for lag in range(7)))
        row = actual[date(1970, 1, 1) + timedelta(day)]
        assert row.requests == 600
        assert (row.hosts, row.week_hosts) == pytest.approx(
            (300, len(week_hosts)), rel=0.05
        )


def test_lines_are_sampled_with_replacement(spark):
    lines = [f"line {i}" for i in range(20_000)]
    sample_df = log_lines.sample_lines(
        make_lines_df(spark, lines + [WEBLOG_HEADER] * 500), seed=3
    )
    counts = Counter(row.value for row in sample_df.collect())
    assert set(counts) <= set(lines)
    assert counts.total() == pytest.approx(2000, abs=5 * math.sqrt(2000))
    expected_dups = 20_000 * (1 - 1.1 * math.exp(-0.1))
    assert sum(n > 1 for n in counts.values()) == pytest.approx(
        expected_dups, abs=5 * expected_dups**0.5
    )


def test_traffic_estimate_from_sample(spark):
    counts = {(0, "200"): 8000, (0, "4xx"): 900, (1, "200"): 3000}
    lines = [
        make_weblog_line("a", 86400 * day, response=code)
        for day, code in Counter(counts).elements()
    ]
    actual = traffic.estimate_from_sample(
        make_lines_df(spark, lines + ["", "cut"] * 99), seed=5
    ).collect()
    assert len(actual) == len(counts)
    for day, code, sample_size, estimate, std_error in actual:
        assert (estimate, std_error) == pytest.approx(
            (10 * sample_size, 10 * math.sqrt(sample_size))
        )
        assert estimate == pytest.approx(counts[day.day - 1, code], abs=5 * std_error)


def test_bootstrap_error_matches_analytic_error_and_is_deterministic(spark):
    def make_entry(service, class_id, seconds):
        return {
            "LogServiceID": service,
            "ProgramClassID": class_id,
            "Duration": f"00:00:{seconds}",
        }

    rng = random.Random(6)
    airings = [
        (rng.choice([1, 2, None]), rng.choice([15, 30, 30, 90])) for _ in range(500)
    ]
    edge_cases = [
        make_entry(2, 1, 30),
        make_entry(3, 1, -5),
        make_entry(3, 1, "xx"),
        make_entry(None, 1, 30),
    ]
    logs_df = log(spark, [make_entry(1, *airing) for airing in airings] + edge_cases)
    classes_df = table(
        spark, [(1, "COM", None), (1, "COM", None), (2, "SHW", None)], PROGRAM_CLASSES
    )
    multi_entry, single_entry = actual = sorted(
        commercial_models.ratio_standard_error(logs_df, classes_df).collect()
    )

    total = sum(seconds for _, seconds in airings)
    ratio = sum(seconds for class_id, seconds in airings if class_id == 1) / total
    analytic_error = (
        math.hypot(
            *(((class_id == 1) - ratio) * seconds for class_id, seconds in airings)
        )
        / total
    )
    assert multi_entry.commercial_ratio == ratio
    assert multi_entry.standard_error == pytest.approx(analytic_error, rel=0.2)
    assert tuple(single_entry) == (2, 1.0, 0.0)
    rerun_df = commercial_models.ratio_standard_error(
        logs_df.repartition(3), classes_df
    )
    assert sorted(rerun_df.collect()) == actual


def test_percentiles_preserve_fractional_values(spark):
    df = spark.range(1, 101).selectExpr("id / 128 AS ratio")
    actual_df = profiling.approximate_percentiles(df, ["ratio"], [25, 50])
    assert_rows(actual_df, [("ratio", 100, 1 / 128, 25 / 128, 50 / 128, 100 / 128)])
