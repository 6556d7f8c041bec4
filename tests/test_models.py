"""Check that the trained models recover known structure from synthetic data."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyloom.plans import commercial_models, services, topics, word_vectors
from tallyloom.plans.words import count_words_by_book
from tallyloom.sources.schemas import CATEGORIES, PROGRAM_CLASSES, LINES
from tallyloom.sources.scratch import scratch_table
from tests.compare import assert_rows, count_rows_shuffled
from tests.warehouse import make_lines_df, log, table

CUTOFF = date(2023, 9, 1)
SUBJECTS = ("sea", "farm", "city")


@pytest.fixture
def classes(spark):
    return table(
        spark, [(1, "COM ", None), (1, "CLP", None), (2, "SHW", None)], PROGRAM_CLASSES
    )


def test_classifier_is_accurate_on_holdout_entries(spark, classes):
    rng = random.Random(1)

    def make_entry(day, class_id):
        looks_commercial = (class_id == 1) != (rng.random() < 0.05)
        durations = (
            ["00:00:15", "00:00:30"] if looks_commercial else ["00:00:20", "00:11:07"]
        )
        return {
            "LogDate": day,
            "ProgramClassID": class_id,
            "Duration": rng.choice([*durations * 9, None]),
            "ProgramTitle": rng.choice([None, f"title {rng.randrange(500)}"]),
        }

    train = [
        make_entry(date(2023, 8, 31), rng.choice([1, 1, 1, 2])) for _ in range(600)
    ]
    holdout = [
        make_entry(rng.choice([CUTOFF, None]), rng.choice([1, 2])) for _ in range(300)
    ]
    unlabelled = [make_entry(date(2023, 7, 1), 99), {}]
    logs_df = log(spark, train + holdout + unlabelled)
    predictions = commercial_models.classify_entries(logs_df, classes, CUTOFF).collect()

    assert sorted(row.BroadcastLogID for row in predictions) == list(range(600, 902))
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert all(row.predicted == (row.probability >= 0.5) for row in predictions)
    assert sum(row.label is None for row in predictions) == 2
    for label in (True, False):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.label is label]
            )
            > 0.8
        )


@pytest.mark.parametrize("kinds, probability", [([], 0.5), ([1, 1], 1.0), ([2], 0.0)])
def test_classifier_with_empty_or_single_class_training_set(
    spark, classes, kinds, probability
):
    train = [
        {"LogDate": date(2023, 7, 1), "ProgramClassID": class_id} for class_id in kinds
    ]
    predictions_df = commercial_models.classify_entries(
        log(spark, [{}, *train]), classes, CUTOFF
    )
    assert_rows(predictions_df, [(0, None, None, probability, probability >= 0.5)])


def cluster(spark, service_categories: dict[int, list[int]], k: int) -> dict:
    entries = [
        {"LogServiceID": service, "CategoryID": category_id}
        for service, category_ids in service_categories.items()
        for category_id in category_ids
    ]
    invalid_entries = [
        {"CategoryID": 0},
        {"LogServiceID": -1},
        {"LogServiceID": 0, "CategoryID": 99},
    ]
    categories_df = table(spark, [(i, None, None) for i in [0, 0, 1, 2]], CATEGORIES)
    rows = services.cluster_by_category_mix(
        log(spark, entries + invalid_entries), categories_df, k
    ).collect()
    return {row.LogServiceID: row for row in rows}


def test_clustering_recovers_service_groups(spark):
    rng = random.Random(2)
    service_categories = {
        service: [service % 3] * 15 + rng.choices(range(3), k=5)
        for service in range(18)
    }
    assignments = cluster(spark, service_categories, k=3)
    assert (
        len(
            {
                (service % 3, assignments[service].cluster)
                for service in service_categories
            }
        )
        == 3
    )
    assert {row.cluster for row in assignments.values()} == {0, 1, 2}

    features = np.array(
        [np.bincount(ids, minlength=3) / 20 for ids in service_categories.values()]
    )
    for service, row in assignments.items():
        centroid = features[service % 3 :: 3].mean(axis=0)
        assert row.entries == 20
        assert row.distance == pytest.approx(
            np.linalg.norm(features[service] - centroid)
        )


@pytest.mark.parametrize("different", [2, 6])
def test_cluster_count_matches_distinct_feature_vectors(spark, different):
    service_categories = {service: [0] for service in range(60)}
    service_categories |= {100 + i: [1] * 200 + [2] * i for i in range(1, different)}
    assignments = cluster(spark, service_categories, k=6).values()
    assert {row.cluster for row in assignments} == set(range(different))
    assert max(row.distance for row in assignments) < 1e-9


@pytest.fixture
def library(spark):
    """Build a corpus of single-topic books in which most tokens are shared across topics."""
    rng = random.Random(3)
    common_words = [f"any{letter}" for letter in "abcdefghij"]
    rows = [("blank.txt", "12 (no) 34"), ("vague.txt", "anya")]
    for topic in SUBJECTS:
        topic_words = [f"{topic}{letter}" for letter in "abcdefghijklmnop"]
        for book in range(8):
            word_pool = common_words * 4 + topic_words
            rows += [
                (f"{topic}-{book}", " ".join(rng.choices(word_pool, k=10)))
                for _ in range(25)
            ]
    return table(spark, [(line_id, *row) for line_id, row in enumerate(rows)], LINES)


def test_topic_model_recovers_known_topics(library):
    distributions = defaultdict(dict)
    topic_labels = {}
    for book, topic, weight, top_words in topics.book_subjects(
        library, topics=3
    ).collect():
        distributions[book][topic] = weight
        (topic_labels[topic],) = {word[:-1] for word in top_words.split()}
    assert sorted(topic_labels.values()) == sorted(SUBJECTS)
    assert all(
        sum(weights.values()) == pytest.approx(1) for weights in distributions.values()
    )
    # This book's only word is shared across topics, so its distribution is roughly uniform.
    assert list(distributions.pop("vague.txt").values()) == pytest.approx(
        [1 / 3] * 3, abs=0.1
    )
    assert len(distributions) == 24
    for book, weights in distributions.items():
        dominant_topic = max(weights, key=weights.get)
        assert (
            book.startswith(topic_labels[dominant_topic])
            and weights[dominant_topic] > 0.8
        )


def test_fit_topics_covers_every_word_and_book(spark, library):
    books_df = library.union(make_lines_df(spark, ["solitary"], "tiny.txt"))
    counts_df = scratch_table(count_words_by_book(books_df))
    doc_topic_df, topic_word_df = topics.fit_topics(counts_df, topics=3)
    for df, weights_col, key in (
        (doc_topic_df, "mix", "file_name"),
        (topic_word_df, "chances", "word"),
    ):
        positive_df = df.filter(f"array_min({weights_col}) > 0").select(key)
        assert_rows(positive_df, counts_df.select(key).distinct().collect())
    assert np.sum(
        [row.chances for row in topic_word_df.collect()], axis=0
    ) == pytest.approx([1] * 3)


def test_topic_model_iterations_do_not_shuffle_word_counts(
    library, planned_as_large, monkeypatch
):
    shuffled_row_counts = []

    def spy_scratch_table(df):
        shuffled_row_counts.append(count_rows_shuffled(df))
        return scratch_table(df)

    monkeypatch.setattr(topics, "scratch_table", spy_scratch_table)
    topics.book_subjects(library, topics=3)
    assert 0 < max(shuffled_row_counts) < count_words_by_book(library).count() / 2


@pytest.mark.parametrize("wanted", [1, 8])
def test_topic_weights_sum_to_one_for_single_book(spark, wanted):
    weights = [
        row.share
        for row in topics.book_subjects(
            make_lines_df(spark, ["a b a"]), wanted
        ).collect()
    ]
    assert len(weights) == wanted and sum(weights) == pytest.approx(1)


def test_clustering_handles_high_cardinality_categories(spark):
    categories_df = table(spark, [(i, None, None) for i in range(20_000)], CATEGORIES)
    entries = [{"LogServiceID": i % 3, "CategoryID": i} for i in range(6000)]
    actual_df = services.cluster_by_category_mix(
        log(spark, entries), categories_df, k=3
    )
    assert_rows(
        actual_df.drop("LogServiceID"),
        [(2000, cluster_id, 0.0) for cluster_id in range(3)],
    )


def test_similar_words_belong_to_same_topic(library):
    actual = word_vectors.similar_words(library, k=3).collect()
    assert set(Counter(row.word for row in actual).values()) == {3}
    assert all(
        row.word != row.similar_word and abs(row.similarity) <= 1 + 1e-9
        for row in actual
    )
    topic_word_rows = [row for row in actual if not row.word.startswith("any")]
    assert len(topic_word_rows) == 3 * 48
    assert (
        np.mean([row.word[:-1] == row.similar_word[:-1] for row in topic_word_rows])
        > 0.9
    )


def test_cooccurrences_respect_window_and_line_boundaries(spark):
    pairs_df = word_vectors.count_cooccurrences(
        make_lines_df(spark, ["c a a 7 b", "", "d"]), window=2
    )
    assert_rows(pairs_df, [("a", "c", 2), ("a", "b", 2)])


@pytest.mark.parametrize("model", [topics.book_subjects, word_vectors.similar_words])
def test_text_without_words_returns_no_rows(spark, model):
    assert_rows(model(make_lines_df(spark, ["", "1 2 3"])), [])
