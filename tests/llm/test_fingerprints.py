import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import fingerprints
from tallyloom.llm.common.batches import Texts
from tallyloom.llm.fingerprints import NUM_ENTROPY_CLASSES, WINDOW
from tests.llm.corpus import generate_text, collect_row_counts, with_conflicting_columns


@pytest.fixture(scope="module")
def rarity(odd_docs):
    return fingerprints.rank_entropy_classes(odd_docs)


def test_entropy_classes_match_window_entropy():
    data = (generate_text(random.Random(1), 7000) + "a" * 50).encode()
    classes = fingerprints._compute_entropy_classes(Texts.of(pa.array([data])))
    for start in [*range(0, len(data) - WINDOW, 97), len(data) - WINDOW]:
        probs = [
            count / WINDOW for count in Counter(data[start : start + WINDOW]).values()
        ]
        entropy = -sum(prob * math.log(prob, WINDOW) for prob in probs)
        assert classes[start] == pytest.approx(
            (NUM_ENTROPY_CLASSES - 1) * (1 - entropy), abs=1.5
        )
    assert set(classes[1 - WINDOW :]) == {NUM_ENTROPY_CLASSES}


def test_popular_window_mask_matches_brute_force():
    ranks = np.random.default_rng(2).integers(0, 40, 3000)
    popularity = Counter(
        i + ranks[i : i + WINDOW].argmin() for i in range(len(ranks) - WINDOW + 1)
    )
    expected = [
        popularity[i] >= WINDOW // 2 for i in range(WINDOW - 1, len(ranks) - WINDOW + 1)
    ]
    assert fingerprints._popular_window_mask(ranks).tolist() == expected


def test_rarer_classes_rank_first(odd, rarity):
    texts = fingerprints._pad_short_texts(Texts.of(pa.array([row[1] for row in odd])))
    counts = np.bincount(fingerprints._compute_entropy_classes(texts))[
        :NUM_ENTROPY_CLASSES
    ]
    assert counts[np.argsort(rarity)].tolist() == sorted(counts)


def test_fingerprint_is_independent_of_other_rows(odd, odd_docs, rarity):
    def fingerprint_single_text(text):
        (digest,) = fingerprints._compute_digests(
            Texts.of(pa.array([text], pa.string())), rarity
        )
        assert bool(digest) == bool(text)
        return base64.b64encode(digest).decode()

    actual = collect_row_counts(fingerprints.fingerprint_documents(odd_docs, rarity))
    assert actual == Counter(
        (doc_id, fingerprint_single_text(text)) for doc_id, text, *_ in odd
    )


def test_similarity_approximates_text_overlap(spark, rarity):
    rng = random.Random(3)
    rows = [(1.0, None, ""), (0.0, "", "tiny"), (1.0, "tiny", "tiny")]
    for num_words in (300, 30_000):
        text = generate_text(rng, num_words)
        other = generate_text(rng, num_words)
        for overlap in (0.0, 0.5, 0.75, 1.0):
            prefix_len = int(len(text) * overlap)
            rows.append(
                (overlap, text, text[:prefix_len] + other[: len(text) - prefix_len])
            )
    pairs = with_conflicting_columns(
        spark.createDataFrame(pa.table(list(zip(*rows)), list("sab")))
    )
    compared = fingerprints.compare_texts(pairs, "a", ["b"], rarity)
    similarity_col = fingerprints.fingerprint_similarity(F.col("b"), F.col("a"))
    for overlap, score, recomputed in compared.select(
        "s", "b_likeness", similarity_col
    ).collect():
        assert (
            score
            == recomputed
            == pytest.approx(overlap, abs=0.15 if 0 < overlap < 1 else 0.02)
        )


@pytest.mark.parametrize("size", [8, 20, 40, 80, 160, 320])
def test_short_text_is_more_similar_to_edited_copy_than_to_unrelated_text(rarity, size):
    rng = random.Random(size)
    for _ in range(50):
        text = generate_text(rng, size)[:size]
        other = generate_text(rng, size)[:size]
        edited = text[: size - size // 4] + other[: size // 4]
        original, similar, unrelated = fingerprints._compute_digests(
            Texts.of(pa.array([text, edited, other])), rarity
        )
        assert fingerprints._likeness(original, similar) > max(
            0.25, fingerprints._likeness(original, unrelated)
        )


def test_empty_input_returns_no_fingerprints(no_docs):
    class_ranks = fingerprints.rank_entropy_classes(no_docs)
    assert class_ranks.tolist() == list(range(NUM_ENTROPY_CLASSES))
    assert fingerprints.fingerprint_documents(no_docs, class_ranks).count() == 0
