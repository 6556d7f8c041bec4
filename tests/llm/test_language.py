import random
import zlib

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.language.identify import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tallyloom.llm.language.network import PADDING, Network
from tests.llm.corpus import SYLLABLES, documents, generate_text, collect_row_counts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), [8, 1, 1], k=400)
    return [
        (n, generate_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    return queries.language_model(documents(spark, rows))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(param.astype(float) for param in Network.random(3, 4, rng)))
    symbols = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[4:, 1] = PADDING

    def loss(weights):
        probs = Network(*weights).probabilities(symbols)[:, labels, np.arange(4)]
        return -np.log(probs[symbols != PADDING]).mean()

    for index, gradient in enumerate(network.gradients(symbols, labels)):
        step = 1e-6 * rng.normal(size=gradient.shape) * (network[index] != 0)
        plus, minus = list(network), list(network)
        plus[index], minus[index] = network[index] + step, network[index] - step
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_predicts_held_out_rows_without_label_leakage(spark, rows, model, tmp_path):
    held_out = {n for n, *_ in rows if zlib.crc32(str(n).encode()) % 5 == 0}
    relabelled = [(n, text, "xx" if n in held_out else lang) for n, text, lang in rows]
    documents(spark, relabelled, 2).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.document_languages(spark, str(tmp_path)).collect())
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert [row.lang_pred for row in actual] == [lang for *_, lang in rows]
    expected = sorted(identify_languages(documents(spark, rows), model).collect())
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=1e-4
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 3000, "wr")[:10_000] + generate_text(rng, 9000)[:30_000]
    mixed = "".join(generate_text(rng, 900, lang)[:2000] for lang in SYLLABLES)
    docs = documents(
        spark, [(1, text, "wr"), (2, mixed), (3, generate_text(rng, 50, "ou"))]
    )
    first = min(identify_languages(docs, model).collect())
    assert first.lang_pred == "ka" and first.score == pytest.approx(0.73, abs=0.05)
    assert set(collect_row_counts(filter_by_language(docs, model), "doc_id")) == {
        (1,),
        (3,),
    }
    assert set(
        collect_row_counts(filter_by_language(docs, model, ["ou"]), "doc_id")
    ) == {(3,)}


def test_only_texts_without_letters_are_undetermined(odd, odd_docs, model):
    predictions = identify_languages(odd_docs, model).collect()
    non_alpha_ids = {n for n, text, *_ in odd if not any(map(str.isalpha, text or ""))}
    assert len(predictions) == len(odd) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id for row in predictions if row.lang_pred == "und"
    } == non_alpha_ids
    confident_ids = {row.doc_id for row in predictions if row.score >= 0.5}
    expected = {
        row: count
        for row, count in collect_row_counts(odd_docs).items()
        if row[0] in confident_ids
    }
    assert (
        collect_row_counts(filter_by_language(odd_docs, model)) == expected
        and not confident_ids & non_alpha_ids
    )


def test_sample_size_limits_number_of_languages(spark):
    docs = documents(spark, [(n, f"text {n}", f"label {n}") for n in range(20_000)])
    assert len(fit_languages(docs, max_rows=6, steps_per_language=1).languages) == 6


def test_training_and_prediction_handle_empty_input(odd_docs, no_docs, model):
    predictions = identify_languages(odd_docs, fit_languages(no_docs))
    assert set(collect_row_counts(predictions, "lang_pred", "score")) == {("und", 0.0)}
    assert identify_languages(no_docs, model).collect() == []
