import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.repeats import suffix_dedup
from tallyloom.llm.repeats.blocks import store_blocks
from tallyloom.llm.repeats.de_bruijn import find_repeated_paths
from tallyloom.llm.repeats.external import Spool, Tape
from tallyloom.llm.repeats.induced_sort import suffix_array
from tallyloom.llm.repeats.substring_dedup import remove_repeated_words
from tallyloom.llm.repeats.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    generate_text,
    run_duckdb_query,
    collect_row_counts,
)


def windows(tokens, length):
    return [(i, tokens[i : i + length]) for i in range(len(tokens) - length + 1)]


def build_expected_result(doc_id, tokens, starts, length, join):
    mask = bytearray(len(tokens))
    for start in starts:
        mask[start : start + length] = b"x" * length
    spans = tuple(match.span() for match in re.finditer(b"x+", mask))
    deduplicated = join(
        token for token, is_removed in zip(tokens, mask) if not is_removed
    )
    return doc_id, len(tokens), mask.count(b"x"), spans, deduplicated


def reference_byte_removal(rows, length):
    texts = [
        (n, float("inf") if n is None else n, (text or "").encode())
        for n, text, *_ in rows
    ]
    min_rank = {}
    for _, rank, text in sorted(texts, key=lambda row: -row[1]):
        min_rank.update((ngram, rank) for _, ngram in windows(text, length))
    for doc_id, rank, text in texts:
        starts = [i for i, ngram in windows(text, length) if min_rank[ngram] < rank]
        yield build_expected_result(doc_id, text, starts, length, bytes)


def reference_word_removal(rows, length):
    texts = [
        (n, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for n, text, *_ in rows
    ]
    counts = Counter(ngram for _, words in texts for _, ngram in windows(words, length))
    for doc_id, words in texts:
        starts = [i for i, ngram in windows(words, length) if counts[ngram] > 1]
        yield build_expected_result(doc_id, words, starts, length, " ".join)


def collect_results(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.kept) for row in df.collect()
    )


def make_repetitive_documents():
    """Generate texts from a tiny vocabulary so short n-grams recur with varied continuations."""
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices(["a", "b", "é"], k=rng.randint(0, 150))) for _ in range(60)
    ]
    return [(rng.randrange(40), text) for text in texts + texts[:5]]


def test_repeated_bytes_match_brute_force_on_edge_case_rows(spark, odd, odd_dir):
    expected = Counter(
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in reference_byte_removal(odd, 50)
    )
    assert collect_row_counts(queries.repeated_bytes(spark, odd_dir)) == expected


def test_small_shard_memory_and_block_limits_do_not_change_results(odd, odd_docs):
    actual = remove_repeated_bytes(
        odd_docs, shard_bytes=300, memory_bytes=1 << 16, block_bytes=4000
    )
    assert collect_results(actual) == Counter(reference_byte_removal(odd, 50))


@pytest.mark.parametrize("length", [2, 19])
def test_repeated_bytes_match_brute_force_on_repetitive_texts(spark, length):
    rows = make_repetitive_documents()
    actual = remove_repeated_bytes(documents(spark, rows), length, memory_bytes=1 << 17)
    assert collect_results(actual) == Counter(reference_byte_removal(rows, length))


@pytest.mark.parametrize("memory_bytes", [1 << 14, 1 << 22])
def test_finds_oldest_occurrence_across_page_boundaries(
    tmp_path, monkeypatch, memory_bytes
):
    def suffix_array_with_small_pages(*args):
        for page in suffix_array(*args):
            yield from (page[start : start + 3] for start in range(0, len(page), 3))

    monkeypatch.setattr(suffix_dedup, "suffix_array", suffix_array_with_small_pages)
    text = np.frombuffer(b"abcde\xff" * 40, np.uint8)
    ranks = np.roll(np.arange(40), 17)
    with Spool(tmp_path.as_uri(), memory_bytes) as spool:
        pages = suffix_dedup._find_oldest_occurrences(
            Tape(spool, [text]), np.arange(41) * 6, ranks, 4
        )
        actual = [pair for page in pages for pair in page[["key", "age"]].tolist()]
    assert actual == [(start, 0) for start in range(240) if start % 6 < 2]


def test_repeated_words_match_reference_sql_on_edge_case_rows(spark, odd_dir, odd_docs):
    expected = run_duckdb_query(queries.REPEATED_WORDS_SQL, documents=odd_docs)
    assert collect_row_counts(queries.repeated_words(spark, odd_dir)) == expected


@pytest.mark.parametrize("strain", [{}, {"node_bits": 6}, {"route_edges": 40}])
def test_repeated_words_match_brute_force_with_hash_collisions_and_anchor_skew(
    spark, strain
):
    rows = make_repetitive_documents()
    actual = remove_repeated_words(
        documents(spark, rows), 9, block_bytes=2000, **strain
    )
    assert collect_results(actual) == Counter(reference_word_removal(rows, 9))


def test_repeated_passage_forms_single_path_regardless_of_routing(spark, configure):
    configure({"spark.sql.shuffle.partitions": 8})
    rng = random.Random(8)
    passage = generate_text(rng, 400).split()
    # Short excerpts appear in earlier documents, so the passage's anchors get many different routes.
    excerpts = [" ".join(passage[i : i + 34]) for i in range(0, 366, 12)]
    rows = list(enumerate([*excerpts, " ".join(passage), " ".join(passage)]))
    blocks = store_blocks(
        documents(spark, rows, 1).sortWithinPartitions("doc_id"), block_bytes=1
    )
    segments = find_repeated_paths(blocks, 35).collect()
    assert len(segments) > 20 and sum(segment.length for segment in segments) == 2 * 366
    assert {(segment.source_block, segment.path) for segment in segments} == {
        (len(excerpts), 0)
    }


def test_bucketed_blocks_are_not_shuffled(spark, odd_docs):
    blocks = store_blocks(odd_docs)
    result = blocks.visit(
        spark.range(5).select(F.col("id").alias("block")), print, "x int"
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(no_docs):
    assert (
        remove_repeated_bytes(no_docs).count()
        == remove_repeated_words(no_docs).count()
        == 0
    )
