"""Test nearest-neighbour, frequent itemset and pair searches against brute force on synthetic data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyloom.operators.globe import find_nearest_places
from tallyloom.operators.neighbours import nearest_by_cosine
from tallyloom.plans import sessions, traffic
from tallyloom.plans.requests import parse_requests
from tests.compare import assert_rows, count_rows_shuffled
from tests.warehouse import make_lines_df, make_weblog_line


def great_circle_distance_km(start, end) -> float:
    (lat1, lat2), delta_lon = map(math.radians, (start[0], end[0])), math.radians(
        end[1] - start[1]
    )
    north = math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(
        lat2
    ) * math.cos(delta_lon)
    cos_angle = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
        lat2
    ) * math.cos(delta_lon)
    return 6371 * math.atan2(
        math.hypot(math.cos(lat2) * math.sin(delta_lon), north), cos_angle
    )


def generate_locations():
    rng = random.Random(1)
    locations = [(rng.uniform(0, 90), rng.uniform(-180, 180)) for _ in range(150)]
    for stddev in (1e-2, 1e-5):
        locations += [(rng.gauss(0, stddev), rng.gauss(0, stddev)) for _ in range(40)]
    locations += [(12.5, 7.0)] * 100 + [
        (90, 0),
        (90, 77),
        (-90, 0),
        (-40, 180),
        (-40, -180),
    ]
    return rng.sample(locations, len(locations))


def test_nearest_places_avoids_full_shuffle_per_level(spark, planned_as_large):
    rng = random.Random(4)
    rows = [(n, rng.uniform(-60, 60), rng.uniform(-180, 180)) for n in range(1000)]
    locations = spark.createDataFrame(rows, "id int, latitude double, longitude double")
    assert 0 < count_rows_shuffled(find_nearest_places(locations, 3)) < 25 * len(rows)


@pytest.mark.parametrize("min_share, min_sessions", [(0.07, 2), (0.0, 5), (0.0, 101)])
def test_frequent_url_sets_match_brute_force(spark, min_share, min_sessions):
    rng = random.Random(2)
    urls = ["/", "", "/a", "/B", "/é", "/c", "/d"]
    visits = [
        [*rng.choices(urls, k=rng.randint(0, 7)), f"/rare{n}"] for n in range(100)
    ]
    log_lines = [
        make_weblog_line(f"h{n % 2}", n // 2 * 1801, url)
        for n in range(100)
        for url in visits[n]
    ]
    counts = Counter(
        itemset
        for session_urls in visits
        for size in range(1, 8)
        for itemset in combinations(sorted(set(session_urls)), size)
    )

    def get_item_supports(itemset):
        return [counts[url,] / 100 for url in itemset]

    expected = [
        (
            "\t".join(itemset),
            len(itemset),
            n,
            n / 100,
            n / 100 / math.prod(get_item_supports(itemset)),
        )
        for itemset, n in counts.items()
        if len(itemset) > 1 and n >= max(min_sessions, round(100 * min_share))
    ]
    requests = parse_requests(make_lines_df(spark, log_lines))
    assert_rows(sessions.frequent_url_sets(requests, min_share, min_sessions), expected)


def test_hash_rounds_are_added_until_min_recall_is_reached(spark):
    matrix = np.random.default_rng(3).normal(size=(1500, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest_ids = np.argsort(-matrix @ matrix.T)[:, 1:4].tolist()
    expected = {
        (n, neighbour)
        for n, neighbours in enumerate(nearest_ids)
        for neighbour in neighbours
    }
    vectors = spark.createDataFrame(
        enumerate(matrix.tolist()), "id int, vector array<double>"
    )

    def measure_recall(**options) -> float:
        actual = nearest_by_cosine(
            vectors, 3, hashings=2, bucket_size=50, **options
        ).collect()
        return len(expected & {(row.id, row.neighbour) for row in actual}) / len(
            expected
        )

    assert measure_recall(min_recall=0) < 0.8 and measure_recall() > 0.9


@pytest.mark.parametrize(
    "days", [[0, 255, 256, 257, 19_540, 19_541, 115_000], []], ids=len
)
def test_returning_hosts_pairs_all_days_across_centuries(spark, days):
    hosts = {day: {f"own{day}", f"shared{day % 2}"} for day in days}
    log_lines = [
        make_weblog_line(host, day * 86_400, "/") for day in days for host in hosts[day]
    ]
    rows = traffic.returning_hosts(
        parse_requests(make_lines_df(spark, log_lines))
    ).collect()
    actual = [((row.day_b - row.day_a).days, row.common_hosts) for row in rows]
    expected = [(b - a, len(hosts[a] & hosts[b])) for a, b in combinations(days, 2)]
    assert sorted(actual) == sorted(expected)
