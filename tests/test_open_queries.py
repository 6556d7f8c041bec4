"""Check queries that have no SQL equivalent against exact statistics from the same tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.queries import log_lines, services, traffic, words
from tallyloom.queries.inputs import FLAGGED_ENTRIES, LOG_LINES, REQUESTS, WORDS
from tests.compare import assert_matches_sql, connect_duckdb


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_host_estimates_are_exact_at_low_cardinality(spark, awkward_dir):
    overall_sql = f"""
        SELECT count(DISTINCT host) FILTER (log_name = 'july') AS july_hosts,
            count(DISTINCT host) FILTER (log_name = 'august') AS august_hosts,
            count(DISTINCT host) AS either_hosts,
            july_hosts + august_hosts - either_hosts AS common_hosts
        FROM (SELECT log_name, {log_lines.HOST} FROM {LOG_LINES} WHERE host <> 'host')
    """
    assert_matches_sql(
        log_lines.approx_common_hosts(spark, awkward_dir), overall_sql, awkward_dir
    )
    daily_sql = f"""
        SELECT request_day, count(*) AS requests, count(DISTINCT host) AS hosts, (
            SELECT count(DISTINCT host) FROM {REQUESTS} w
            WHERE d.request_day - w.request_day BETWEEN 0 AND 6
        ) AS week_hosts
        FROM {REQUESTS} d GROUP BY request_day
    """
    assert_matches_sql(
        traffic.approx_daily_hosts(spark, awkward_dir), daily_sql, awkward_dir
    )


def test_samples_contain_about_ten_percent_of_population(spark, awkward_dir):
    def assert_valid_sample(sample: Counter, population: Counter):
        assert set(sample) <= set(population)
        expected = 0.1 * population.total()
        assert sample.total() == pytest.approx(
            expected, abs=5 * math.sqrt(expected) + 3
        )

    lines = run_duckdb_query(
        awkward_dir, f"SELECT value FROM ({log_lines.WEBLOG_MERGED_LINES_SQL})"
    )
    assert_valid_sample(
        Counter(log_lines.merged_log_sample(spark, awkward_dir).collect()),
        Counter(lines),
    )
    requests = run_duckdb_query(
        awkward_dir, f"SELECT request_day, response FROM {REQUESTS}"
    )
    estimates = traffic.sampled_traffic_estimate(spark, awkward_dir).collect()
    assert_valid_sample(
        Counter({row[:2]: row.draws for row in estimates}), Counter(requests)
    )


def test_bootstrap_reports_exact_ratios(spark, awkward_dir):
    actual = services.commercial_ratio_bootstrap(spark, awkward_dir).collect()
    ratios_sql = f"""
        SELECT LogServiceID, sum(if(is_commercial, duration_seconds, 0)) / sum(duration_seconds)
        FROM {FLAGGED_ENTRIES} WHERE LogServiceID IS NOT NULL AND duration_seconds > 0 GROUP BY ALL
    """
    assert sorted(row[:2] for row in actual) == sorted(
        run_duckdb_query(awkward_dir, ratios_sql)
    )
    assert all(0 <= row.standard_error <= 1 for row in actual)


def test_classifier_is_accurate_on_sample_log(spark, sample_dir):
    predictions = services.commercial_classifier(spark, sample_dir).collect()
    holdout_sql = """
        SELECT BroadcastLogID FROM broadcast_logs
        WHERE (LogDate < '2023-09-01'
            AND ProgramClassID IN (SELECT ProgramClassID FROM cd_program_class)) IS NOT TRUE
    """
    assert sorted(row[:1] for row in predictions) == sorted(
        run_duckdb_query(sample_dir, holdout_sql)
    )
    recalls = [
        np.mean([row.predicted == label for row in predictions if row.label is label])
        for label in (True, False)
    ]
    assert np.mean(recalls) >= 0.8


def test_every_service_is_assigned_to_nearest_centroid(spark, awkward_dir):
    categories_sql = """
        SELECT LogServiceID, list(CategoryID) FROM broadcast_logs
        WHERE LogServiceID IS NOT NULL AND CategoryID IN (SELECT CategoryID FROM cd_category)
        GROUP BY ALL ORDER BY LogServiceID
    """
    service_ids, categories = zip(*run_duckdb_query(awkward_dir, categories_sql))
    features = np.array(
        [np.bincount(ids, minlength=5) / len(ids) for ids in categories]
    )
    actual = sorted(services.service_clusters(spark, awkward_dir).collect())
    assert [row[:2] for row in actual] == list(zip(service_ids, map(len, categories)))

    clusters = np.array([row.cluster for row in actual])
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    min_distances = np.linalg.norm(features[:, None] - centroids, axis=2).min(axis=1)
    assert [row.distance for row in actual] == pytest.approx(min_distances)


def test_every_book_with_words_has_valid_topic_distribution(spark, awkward_dir):
    distributions = defaultdict(list)
    for row in words.book_topics(spark, awkward_dir).collect():
        distributions[row.file_name].append(row.share)
    assert set(zip(distributions)) == set(
        run_duckdb_query(awkward_dir, f"SELECT file_name FROM {WORDS}")
    )
    assert all(
        min(weights) >= 0 and sum(weights) == pytest.approx(1)
        for weights in distributions.values()
    )


def test_every_cooccurring_word_has_top_matches_ranked_by_similarity(
    spark, awkward_dir
):
    similarities = defaultdict(list)
    for row in sorted(words.similar_words(spark, awkward_dir).collect()):
        similarities[row.word].append(row.similarity)
    cooccurring_words_sql = f"""
        SELECT word FROM {WORDS} QUALIFY count(DISTINCT word) OVER (PARTITION BY line_id) > 1
    """
    assert set(zip(similarities)) == set(
        run_duckdb_query(awkward_dir, cooccurring_words_sql)
    )
    assert all(
        len(scores) == 5 and scores == sorted(scores, reverse=True)
        for scores in similarities.values()
    )
