"""Test the generic operators against brute force, using small blocks to cover block boundaries."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators import columns, profiling, ranking, sampling, sequences, sets
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.neighbours import find_bucket_neighbours, nearest_by_cosine
from tallyloom.operators.overlap import count_shared_items
from tests.compare import assert_rows, count_rows_shuffled
from tests.warehouse import table


def test_column_matching_is_case_insensitive(spark, configure):
    configure({"spark.sql.caseSensitive": "true"})
    df = table(spark, [(1, 2, 3)], "SequenceNO int, Title int, a.b int")
    assert columns.drop_columns(df, "sequenceno", "A.B", "unknown").columns == ["Title"]
    renamed = columns.rename_columns(df, {"TITLE": "Name", "unknown": "x"})
    assert renamed.columns == ["SequenceNO", "Name", "a.b"]
    assert columns.lowercase_columns(df).columns == ["sequenceno", "title", "a.b"]


def test_intersection_is_distinct_and_matches_nulls(spark):
    left = table(spark, [("a",), ("a",), ("b",), ("b",), (None,)], "x string")
    right = table(spark, [("a",), ("c",), (None,)], "x string")
    assert_rows(sets.intersect_distinct(left, right), [("a",), (None,)])


def test_join_group_summary_preserves_null_keys(spark):
    df = table(spark, [("a",), ("a",), (None,)], "key string")
    joined = join_group_summary(df, df.groupBy("key").count(), ["key"])
    assert_rows(joined, [("a", 2), ("a", 2), (None, 1)])


def test_top_k_breaks_ties_and_puts_nulls_last(spark):
    df = table(
        spark,
        [("b", 5), (None, 5), ("a", 5), ("c", 9), ("d", None)],
        "name string, n int",
    )
    top = ranking.top_k(df, ranking.descending_order("n", "name"), 4)
    assert list(map(tuple, top.collect())) == [
        (1, "c", 9),
        (2, "a", 5),
        (3, "b", 5),
        (4, None, 5),
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [(name, name % 3 * name % 5) for name in range(200)]
    df = table(spark, rows, "name int, n int")
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(itertools.accumulate(n for _, n in ordered))
    assert_rows(
        ranking.add_global_row_number(
            df, ranking.descending_order("n", "name"), weight="n"
        ),
        [
            (*row, i + 1, 200, running_totals[i], running_totals[-1])
            for i, row in enumerate(ordered)
        ],
    )


@pytest.mark.parametrize("max_gap, block_size", [(0, 8), (1, 16), (5, 4)])
def test_spans_merge_across_blocks(spark, max_gap, block_size):
    rng = random.Random(max_gap)
    spans = [
        (key, start, start + rng.choice([0, 0, 1, 1, 2, 3, 25]), rng.randrange(9))
        for key in range(6)
        for start in sorted(rng.sample(range(-200, 200), 50))
    ]
    merged = []
    for key, start, end, amount in spans:
        if merged and merged[-1][0] == key and start - merged[-1][2] <= max_gap:
            merged[-1][2:] = max(end, merged[-1][2]), merged[-1][3] + amount
        else:
            merged.append([key, start, end, amount])
    df = table(spark, spans, "key int, start bigint, end bigint, n int")
    actual = sequences.merge_spans(
        df, ["key"], max_gap=max_gap, totals=["n"], block_size=block_size
    )
    assert_rows(actual, merged)


def test_asof_label_is_forward_filled_across_blocks(spark):
    rng = random.Random(1)
    events, expected = [], Counter()
    for key in range(5):
        latest_label = None
        for time in sorted(rng.sample(range(300), 120)):
            label = f"label {time}" if rng.random() < key / 12 else None
            latest_label = label or latest_label
            events.append((key, time, label, time))
            expected[key, latest_label] += time
    actual = sequences.aggregate_by_asof_label(
        table(spark, events, "key int, time int, label string, n int"),
        ["key"],
        time="time",
        label="label",
        totals=["n"],
        block=F.floor(F.col("time") / 16),
    )
    assert_rows(
        actual.groupBy("key", "label").sum("n"), [(*k, n) for k, n in expected.items()]
    )


def test_adjacent_rows_are_paired_at_every_block_level(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for key in range(4):
        positions = sorted(rng.sample(range(-100, 100), 1 + 20 * key))
        rows += [
            (key, pos, f"head {key} {pos}", f"tail {key} {pos}") for pos in positions
        ]
        expected += [
            (f"tail {key} {a}", f"head {key} {b}")
            for a, b in zip(positions, positions[1:])
        ]
    df = table(spark, rows, "key int, place bigint, head string, tail string")
    assert_rows(
        sequences.pair_adjacent_rows(df, ["key"], "place", shifts=(2, 5)), expected
    )


@pytest.mark.parametrize("sets_per_block", [100, 4])
def test_shared_items_are_counted_exactly(spark, configure, sets_per_block):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    rng = random.Random(3)
    item_sets = {
        set_id: set(rng.sample(range(80), rng.randrange(1, 30)))
        for set_id in range(-5, 12)
    }
    rows = [(set_id, item) for set_id in item_sets for item in item_sets[set_id]]
    df = table(spark, rows, "set_id int, item int")
    pairs = [
        (a, b, len(item_sets[a] & item_sets[b]))
        for a, b in itertools.combinations(item_sets, 2)
    ]
    actual = count_shared_items(df, len(item_sets), sets_per_block=sets_per_block)
    assert_rows(actual, [pair for pair in pairs if pair[2]])


def make_clustered_vectors(spark, count: int):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(count // 40, 16))
    vectors = rng.choice(centres, count) + 0.4 * rng.normal(size=(count, 16))
    vectors[: count // 3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (-1, [0.0] * 16)]
    return vectors, table(spark, rows, "id int, vector array<double>")


@pytest.mark.parametrize("task_size", [10_000, 200])
def test_nearest_neighbours_have_high_recall_against_brute_force(spark, task_size):
    vectors, df = make_clustered_vectors(spark, 3000)
    actual = nearest_by_cosine(df, 3, bucket_size=50, task_size=task_size).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    third_best = np.sort(cosines)[:, -3]
    assert (
        len({(row.id, row.neighbour) for row in actual})
        == len(actual)
        == 3 * len(vectors)
    )
    assert all(
        abs(row.similarity - cosines[row.id, row.neighbour]) < 1e-9 for row in actual
    )
    assert (
        np.mean(
            [r.similarity >= third_best[r.id] - 1e-9 for r in actual if r.id >= 1000]
        )
        > 0.95
    )


@pytest.mark.parametrize("count", [1000, 8000])
def test_pairs_scored_per_vector_stay_bounded_as_input_grows(spark, count):
    candidates = find_bucket_neighbours(
        make_clustered_vectors(spark, count)[1], 3, hashings=4, bucket_size=50
    )
    pair_counts = [row[1] for row in candidates.groupBy("id").sum("scored").collect()]
    assert (
        len(pair_counts) == count and 0 < min(pair_counts) <= max(pair_counts) < 4 * 50
    )


def test_each_hash_round_shuffles_vectors_and_candidates_once(spark, planned_as_large):
    candidates = find_bucket_neighbours(
        make_clustered_vectors(spark, 1000)[1], 3, hashings=4, task_size=200
    )
    assert 2 * 4 * 1000 <= count_rows_shuffled(candidates) < 2.1 * 4 * 1000


@pytest.mark.parametrize("k", [1, 5, 11])
def test_bucket_neighbours_are_top_k_by_similarity(spark, k):
    vectors, df = make_clustered_vectors(spark, 120)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_similarities = np.sort(unit_vectors @ unit_vectors.T)[:, -k - 1 : -1]
    candidates = find_bucket_neighbours(df, k, hashings=1).collect()
    assert len(candidates) == len(vectors)
    for row in candidates:
        assert len(set(row.neighbour) - {row.id}) == k
        assert sorted(row.similarity) == pytest.approx(top_similarities[row.id])


def test_nearest_neighbours_with_fewer_than_k_vectors(spark):
    df = table(
        spark,
        [("a", [2.0, 0.0]), ("b", [-1.0, 0.0])],
        "id string, vector array<double>",
    )
    assert_rows(nearest_by_cosine(df, 3), [("a", 1, "b", -1.0), ("b", 1, "a", -1.0)])


def test_deterministic_sample_ignores_partitioning_and_has_expected_size(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(0, 5000, numPartitions=num_partitions)
        return sorted(
            map(tuple, sampling.deterministic_sample(df, 2.0, ["id"], seed).collect())
        )

    sample = collect_sample(1, seed=1)
    assert sample == collect_sample(5, seed=1) != collect_sample(1, seed=2)
    assert len(sample) == pytest.approx(10_000, abs=500)
    assert len({row_id for row_id, _ in sample}) == pytest.approx(
        5000 * (1 - np.exp(-2)), abs=120
    )


@pytest.mark.parametrize("fraction", [0, -1, 1000])
def test_rejects_invalid_sampling_fractions(fraction):
    with pytest.raises(ValueError, match="fraction"):
        sampling.poisson_thresholds(fraction)


def test_profile_of_known_values(spark):
    rows = [
        (1, " 2 ", None),
        (2, "", None),
        (4, "x", None),
        (9, None, None),
        (None, None, None),
    ]
    df = table(spark, rows, "n int, a.b string, blank date")
    assert_rows(
        profiling.describe_columns(df),
        [
            ("n", 4, 4.0, (38 / 3) ** 0.5, "1", "9"),
            ("a.b", 2, 2.0, None, " 2 ", "x"),
            ("blank", 0, None, None, None, None),
        ],
    )
    assert_rows(
        profiling.exact_percentiles(df, [], "n", (10, 50, 90)), [(4, 1, 1, 2, 9, 9)]
    )
