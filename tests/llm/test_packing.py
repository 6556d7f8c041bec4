import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tallyloom.llm.packing.plan import plan_sequences
from tallyloom.llm.packing.sequences import (
    _permute_evenly,
    assemble_sequences,
    pack_pieces,
)
from tallyloom.llm.packing.tokens import default_tokenizer_path, tokenize_documents
from tests.llm.corpus import documents, collect_row_counts


def reference_chunks(rows, capacity, path=None):
    tokenizer = Tokenizer.from_file(
        (path or default_tokenizer_path()).removeprefix("file://")
    )
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def test_every_chunk_is_packed_once_without_gaps(spark, odd, odd_dir):
    packed = queries.packed_pieces(spark, odd_dir).collect()
    expected = Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(odd, 2048)
    )
    assert Counter(row[:5] for row in packed) == expected

    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert sorted(sequence_lengths) == list(
        range(-(-sum(sequence_lengths.values()) // 2048))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(3)
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "　",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "a",
        "é",
        "я",
        "1",
    ]
    parts += ["!", "中", "😀", "<|endoftext|>", "\0"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for n in range(400)]
    path = default_tokenizer_path().replace("byte_bpe_50k", name)
    actual = tokenize_documents(documents(spark, rows, 1), path, capacity=16)
    assert collect_row_counts(actual) == Counter(reference_chunks(rows, 16, path))


def test_assembled_sequences_contain_chunk_token_ids(spark):
    rows = [(1, "one two three"), (2, "four"), (3, "a b c d e"), (4, "a b c d e f")]
    packed = pack_pieces(tokenize_documents(documents(spark, rows), capacity=6), 6)
    actual = Counter()
    for sequence in assemble_sequences(packed).collect():
        ends = 4 * np.cumsum(sequence.lengths)
        actual.update(
            zip(sequence.doc_ids, (sequence.ids[a:b] for a, b in zip([0, *ends], ends)))
        )
    assert actual == Counter(
        (chunk[0], chunk[-1]) for chunk in reference_chunks(rows, 6)
    )
    assert packed.select("sequence_id").distinct().count() == 4


def test_each_sequence_decile_matches_overall_token_mix(spark):
    length = F.when(F.col("id") % 6 == 0, 2048).otherwise(200 + F.col("id") % 400)
    chunks = (
        spark.range(6000)
        .select("id", F.lit(0), length)
        .toDF("doc_id", "piece", "length")
    )
    ids, lengths = np.array(
        pack_pieces(chunks).select("sequence_id", "length").collect()
    ).T
    decile = ids * 10 // (ids.max() + 1)
    long_chunk_tokens = lengths * (lengths == 2048)
    shares = np.bincount(decile, long_chunk_tokens) / np.bincount(decile, lengths)
    assert shares == pytest.approx(long_chunk_tokens.sum() / lengths.sum(), abs=0.02)


@pytest.mark.parametrize("total", [1, 2, 6, 210, 3 * 10**12])
def test_permuted_ids_are_distinct_and_in_range(spark, total):
    last_ids = spark.range(max(0, total - 500), total)
    permuted = {
        n for (n,) in last_ids.select(_permute_evenly(F.col("id"), total)).collect()
    }
    assert (
        len(permuted) == min(total, 500) and 0 <= min(permuted) <= max(permuted) < total
    )


def test_packing_null_doc_ids_is_independent_of_input_order(spark):
    rows = [(None, f"text {n}") for n in range(200)]
    results = [
        collect_row_counts(
            pack_pieces(
                documents(spark, input_rows, num_partitions).withColumn(
                    "length", F.lit(3)
                ),
                10,
            )
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 3))
    ]
    assert results[0] == results[1] and len({row[-2:] for row in results[0]}) == len(
        rows
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_pieces(tokenize_documents(no_docs)).count() == 0


@pytest.mark.parametrize(
    "histogram, capacity, best_fit_needs",
    [
        (
            {51: 6 * 10**11, 27: 6 * 10**11, 26: 6 * 10**11, 23: 12 * 10**11},
            100,
            11 * 10**11,
        ),
        (dict.fromkeys(range(450, 900), 200), 2048, 32_000),
    ],
)
def test_plan_beats_best_fit_and_is_close_to_lower_bound(
    histogram, capacity, best_fit_needs
):
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for lengths, count in plan.sequences.items():
        assert sum(lengths) <= capacity
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == histogram
    assert plan.lower_bound <= plan.sequences.total() <= 1.01 * plan.lower_bound
    assert plan.sequences.total() < 0.95 * best_fit_needs


def test_dual_bound_is_tighter_than_token_count_bound():
    plan = plan_sequences({60: 10, 70: 5}, 100)
    assert plan.sequences.total() == plan.lower_bound == 15


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequences({9: 1}, 8)
