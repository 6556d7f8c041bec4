import math
import random
from collections import Counter
from fractions import Fraction
from itertools import count, islice

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import mixing, pfair, queries
from tests.llm.corpus import documents, collect_row_counts


def corpus(spark, sizes):
    sources = Counter(sizes).elements()
    return documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )


def make_large_corpus(spark, sizes):
    sources = spark.createDataFrame(list(sizes.items()), "source string, size int")
    exploded = sources.withColumn("n", F.explode(F.sequence(F.lit(1), "size")))
    return exploded.select(F.xxhash64("source", "n").alias("doc_id"), "source")


def earliest_deadline_first(shares, block_counts):
    emitted = dict.fromkeys(shares, 0)
    for slot in count():
        released = [
            name for name in shares if math.floor(emitted[name] / shares[name]) <= slot
        ]
        selected = min(
            released,
            key=lambda name: (math.ceil((emitted[name] + 1) / shares[name]), name),
        )
        if emitted[selected] == block_counts[selected]:
            return
        emitted[selected] += 1
        yield selected


@pytest.mark.parametrize(
    "weights",
    [
        # Sorting by deadline alone would let the heavy source exceed its share by several blocks.
        {"heavy": 11, **dict.fromkeys("abcdefgijklm", 1)},
        {"a": 0.5, "b": 0.313, "c": 0.187},
        {"a": 7_000_003, "b": 1_009_901, "c": 1_999},
    ],
)
def test_each_source_stays_within_one_block_of_target_share(spark, weights):
    sizes = {name: 700 if name in ("heavy", "a") else 101 for name in weights}
    weights_df = mixing.create_weights_table(spark, weights)
    rows = mixing.build_mixing_schedule(
        corpus(spark, sizes), weights_df, block_size=2
    ).collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert len(rows) == sum(sizes.values()) and len(
        {r.position for r in selected}
    ) == len(selected)
    assert all(row.release <= row.slot < row.deadline for row in selected)

    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    shares = {
        name: weight / sum(exact_weights.values())
        for name, weight in exact_weights.items()
    }
    block_counts = {name: math.ceil(size / 2) for name, size in sizes.items()}
    order = sorted({(row.slot, row.source) for row in selected})
    emitted = Counter()
    assert order == list(enumerate(earliest_deadline_first(shares, block_counts)))
    for slot, source in order:
        emitted[source] += 1
        assert all(
            abs(emitted[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def make_streams_df(spark, weights):
    rows = [(name, weight, sum(weights.values())) for name, weight in weights.items()]
    return spark.createDataFrame(rows, "stream string, parts bigint, total bigint")


@pytest.mark.parametrize("streams", [1, 3, 14])
def test_independently_scheduled_frames_match_sequential_schedule(spark, streams):
    rng = random.Random(streams)
    weights = {
        f"s{n:02}": rng.randint(10**5, 10 ** rng.randint(6, 7)) for n in range(streams)
    }
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    expected, emitted = [], Counter()
    for slot, name in enumerate(islice(earliest_deadline_first(shares, weights), 4000)):
        expected.append((slot, name, emitted[name]))
        emitted[name] += 1
    actual = pfair.interleave(
        make_streams_df(spark, weights), range(4000), frame_slots=1
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_shares_still_hold_after_a_trillion_slots(spark):
    weights = {"a": 61_803_398_874_989, "b": 31_415_926_535_897, "c": 6_780_674_589_114}
    slots = range(10**12, 10**12 + 300)
    total = sum(weights.values())
    actual = sorted(
        pfair.interleave(
            make_streams_df(spark, weights), slots, frame_slots=1
        ).collect()
    )
    assert [row.slot for row in actual] == list(slots)
    for name, weight in weights.items():
        stream_rows = [row for row in actual if row.stream == name]
        assert [row.block - stream_rows[0].block for row in stream_rows] == list(
            range(len(stream_rows))
        )
        assert all(
            k * total // weight <= slot < Fraction(k + 1) * total / weight
            for slot, _, k in stream_rows
        )


def test_small_source_is_fully_consumed_alongside_large_sources(spark):
    sizes = {"a": 1500, "b": 1481, "small": 59}
    docs = corpus(spark, sizes)
    weights = mixing.compute_capped_weights(docs, block_size=1)
    mixed = mixing.mix_sources(docs, weights, block_size=1, resolution=100)
    assert Counter(row.source for row in mixed.collect()) == sizes


def test_missing_sources_and_low_weight_pool_do_not_truncate_mixture(spark):
    docs = corpus(spark, {"a": 60, "b": 30, "tiny": 1})
    weights = mixing.create_weights_table(
        spark, {"a": 2, "b": 1, "tiny": 1e-30, "absent": 50}
    )
    mixed = mixing.mix_sources(docs, weights, block_size=1, resolution=10)
    assert collect_row_counts(mixed) == collect_row_counts(docs)


def test_joining_slots_to_documents_adds_no_shuffle(spark, odd_docs, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    mixing.mix_sources(odd_docs, mixing.compute_capped_weights(odd_docs)).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


def test_capped_weights_downsample_only_the_dominant_source(spark):
    docs = corpus(spark, {"hot": 800, "a": 80, "b": 80, None: 30, "tiny": 1})
    mixed = mixing.mix_sources(docs, mixing.compute_capped_weights(docs))
    # The cap is 50 blocks; two more are scheduled before another source is detected as exhausted.
    expected = {"hot": 416, "a": 80, "b": 80, None: 30, "tiny": 1}
    assert Counter(row.source for row in mixed.collect()) == expected


def test_pools_low_weight_sources_and_excludes_unweighted_sources(spark):
    small_sources = {f"site{n}": 1 for n in range(40)}
    docs = corpus(spark, {"main": 100, "unlisted": 5, "zero": 5} | small_sources)
    weights = mixing.create_weights_table(
        spark, {"main": 40, "zero": 0} | small_sources
    )
    mixed = mixing.mix_sources(docs, weights, block_size=1, resolution=10)
    is_main = [row.source == "main" for row in mixed.collect()]
    assert is_main == [True, False] * 40 + [True]


def test_single_document_sources_do_not_truncate_large_mixture(spark):
    sizes = {f"large{n}": 5000 for n in range(20)} | {
        f"single{n}": 1 for n in range(16)
    }
    docs = make_large_corpus(spark, sizes)
    rows = (
        mixing.build_mixing_schedule(docs, mixing.compute_capped_weights(docs))
        .where("selected")
        .collect()
    )
    assert Counter(row.source for row in rows) == sizes
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_dominant_source_is_downsampled_among_many_small_sources(spark):
    sites = {f"site{n}": 8 for n in range(40_000)}
    docs = make_large_corpus(spark, sites | {"hot": 160_000})
    selected = (
        mixing.build_mixing_schedule(docs, mixing.compute_capped_weights(docs))
        .where("selected")
        .toPandas()
    )
    assert Counter(selected.source) == sites | {"hot": 24}
    assert set(selected.weight[selected.source == "hot"]) == {3 / 40_003}
    assert selected.position.is_unique
    assert selected.slot.between(selected.release, selected.deadline - 1).all()


@pytest.mark.parametrize("heavy", [{}, {"main": 900}])
def test_low_weight_sources_are_scheduled_by_weight_not_size(spark, heavy):
    weights = {f"site{n}": 1 + n % 45 for n in range(60)} | heavy
    sizes = {name: 2 * weight + 100 for name, weight in weights.items()} | {
        "site30": 62
    }
    weights_df = mixing.create_weights_table(spark, weights)
    schedule = mixing.build_mixing_schedule(
        corpus(spark, sizes), weights_df, block_size=1, resolution=10
    )
    rows = schedule.where("selected").orderBy("position").collect()
    emitted = Counter()
    shares = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    for slot, row in enumerate(rows):
        assert (row.slot, row.block, row.weight) == (
            slot,
            emitted[row.source],
            shares[row.source],
        )
        emitted[row.source] += 1
        deviations = {
            name: abs(emitted[name] - share * (slot + 1))
            for name, share in shares.items()
        }
        assert max(deviations.values()) < 1.25 and deviations.get("main", 0) < 1
    assert emitted["site30"] == 62


def test_near_zero_weight_is_not_rounded_up(spark):
    docs = make_large_corpus(spark, {"a": 200, "b": 100, "tiny": 100_000})
    weights = mixing.create_weights_table(spark, {"a": 2, "b": 1, "tiny": 1e-30})
    mixed = mixing.mix_sources(docs, weights, block_size=1, resolution=10)
    assert Counter(row.source for row in mixed.collect()) == {
        "a": 200,
        "b": 100,
        "tiny": 1,
    }


def test_edge_case_rows_are_preserved_in_schedule_order(
    spark, odd_dir, odd_docs, configure
):
    schedule = queries.source_mixture(spark, odd_dir).collect()
    assert Counter((row.doc_id,) for row in schedule) == collect_row_counts(
        odd_docs, "doc_id"
    )
    configure({"spark.sql.shuffle.partitions": 7})
    mixed = mixing.mix_sources(
        odd_docs, mixing.compute_capped_weights(odd_docs)
    ).collect()
    assert Counter(map(tuple, mixed)) == collect_row_counts(odd_docs)
    planned = sorted(schedule, key=lambda row: row.position)
    assert [row.doc_id for row in mixed] == [row.doc_id for row in planned]


def test_empty_input_returns_empty_schedule(no_docs):
    assert (
        mixing.build_mixing_schedule(
            no_docs, mixing.compute_capped_weights(no_docs)
        ).count()
        == 0
    )


def test_mixing_duplicate_ids_is_independent_of_input_order(spark):
    rows = [(None, f"text {n}", None, "many" if n % 5 else "few") for n in range(100)]
    weights = mixing.create_weights_table(spark, {"many": 1, "few": 1})
    results = [
        mixing.mix_sources(
            documents(spark, input_rows, num_partitions), weights, block_size=2
        ).collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 3))
    ]
    assert results[0] == results[1] and len(results[0]) == 40
