"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.personal_data import chain
from tallyloom.llm.personal_data.patterns import find_pattern_spans
from tallyloom.llm.personal_data.tagger import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def generate_labelled_examples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        digits = str(rng.randrange(10**9, 10**10))
        kind, cue, value = rng.choice(
            [
                ("name", "Dr. ", generate_text(rng, 2).title()),
                ("phone", "", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}"),
                (None, "", generate_text(rng, 2).title()),
                (None, "", generate_text(rng, 2).upper()),
                (None, "page ", digits[:3]),
            ]
        )
        prefix = f"{generate_text(rng, rng.randint(1, 6), 'ou')} {cue}"
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        text = f"{prefix}{value}{rng.choice(['', ','])} {generate_text(rng, rng.randint(0, 4))}"
        yield {"text": text, "spans": [span] if kind else None}


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(generate_labelled_examples(1, 300)))
    )


@pytest.fixture(scope="module")
def tagger(examples):
    return fit_tagger(examples)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 a.b@example.com.", [("email", 2, 17)]),
        ("255.0.0.0255 1.2.3.256 999.1.2.3.4", [("ip", 0, 12)]),
        (
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 00000",
            [("card", 0, 19)],
        ),
        ("+1 (555) 555-0100. +1234567", [("phone", 0, 17)]),
        ("+1.202.55.101", [("ip", 1, 13), ("phone", 0, 13)]),
        ("1" * 200_000 + ".1.1.1 " + "a" * 200_000 + " @", []),
    ],
    ids=range(6),
)
def test_finds_and_validates_pattern_matches(text, expected):
    assert find_pattern_spans(text) == expected


def test_email_spans_match_reference_regex():
    rng = random.Random(2)
    email_re = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(rng.choices("aaa@@.._ é", k=25))
        assert find_pattern_spans(text) == [
            ("email", *match.span()) for match in email_re.finditer(text)
        ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    bounds = np.array([0, 2, 7, 8, 12])
    emissions = rng.normal(size=(3, 12))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros((3, 12))
    counts = np.zeros((3, 3))
    for start, end in zip(bounds, bounds[1:]):
        paths, positions = list(itertools.product(range(3), repeat=end - start)), range(
            start, end
        )
        path_weights = np.exp(
            [
                emissions[p, positions].sum() + transitions[(0, *p[:-1]), p].sum()
                for p in paths
            ]
        )
        best_labels += paths[path_weights.argmax()]
        for path, prob in zip(paths, path_weights / path_weights.sum()):
            marginals[path, positions] += prob
            np.add.at(counts, ((0, *path[:-1]), path), prob)

    packing = chain.Packing.of(bounds)
    actual_marginals, actual_counts = chain.compute_marginals(
        emissions[:, packing.order], transitions, packing
    )
    assert np.allclose(actual_marginals, marginals[:, packing.order]) and np.allclose(
        actual_counts, counts
    )
    labels = chain.viterbi(emissions[:, packing.order], transitions, packing)
    assert labels.tolist() == np.array(best_labels)[packing.order].tolist()


def test_tagger_finds_held_out_spans_missed_by_patterns(spark, tagger):
    held_out = list(generate_labelled_examples(2, 400))
    docs = documents(spark, [(n, row["text"]) for n, row in enumerate(held_out)])
    actual = {
        (n, *s[:3])
        for n, spans in find_personal_data(docs, tagger).collect()
        for s in spans
    }
    expected = {
        (n, *s.values()) for n, row in enumerate(held_out) for s in row["spans"] or ()
    }
    assert len(actual & expected) >= 0.97 * len(actual | expected)


def test_report_includes_pattern_matches_and_tagger_spans(spark, examples):
    long_line = generate_text(random.Random(4), 30_000)
    text = f"é Dr. Kato Muna ki\n(555) 555-0100 na 10.0.0.1 to a@example.org {long_line} b@x.org"
    (row,) = queries.personal_data_report(
        documents(spark, [(1, text)]), examples
    ).collect()
    pattern_spans = f"email:49:62,email:{len(text) - 7}:{len(text)},ip:37:45"
    assert row[1:6] == (2, 1, 0, 0, hashlib.sha256(pattern_spans.encode()).hexdigest())
    assert row.spans == f"{pattern_spans},phone:19:33,name:6:15"


def test_masking_replaces_spans_and_preserves_other_columns(spark, tagger):
    rows = [
        (1, "ç a@example.org, Dr. Kato Muna ki"),
        (2, "ki +1.202.55.101"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    masked = mask_personal_data(docs, tagger)
    texts = dict(masked.select("doc_id", "text").collect())
    assert texts == {1: "ç [email], Dr. [name] ki", 2: "ki [phone]", 3: None, 4: ""}
    assert collect_row_counts(masked.drop("text")) == collect_row_counts(
        docs.drop("text")
    )


def test_edge_case_documents_without_pii_are_unchanged(odd_docs, no_docs, tagger):
    assert collect_row_counts(
        mask_personal_data(odd_docs, tagger)
    ) == collect_row_counts(odd_docs)
    assert find_personal_data(no_docs, tagger).collect() == []


def test_patterns_still_match_without_training_examples(spark, examples):
    docs = documents(spark, [(None, "Dr. Kato Muna 10.0.0.1")])
    (row,) = find_personal_data(docs, fit_tagger(examples.limit(0))).collect()
    assert row == (None, [("ip", 14, 22, True)])


def test_training_ignores_examples_with_invalid_spans(spark, tagger):
    # These spans are intentionally invalid.
    span_values = [
        (None, 0, 4),
        ("x", None, 4),
        ("x", 0, None),
        ("x", -1, 4),
        ("x", 4, 4),
        ("x", 0, 99),
    ]
    invalid_spans = [
        None,
        *(dict(zip(("kind", "start", "end"), values)) for values in span_values),
    ]
    valid_span = {"kind": "x", "start": 5, "end": 9}
    invalid_rows = [
        {"text": "Kato Muna", "spans": [valid_span, span]} for span in invalid_spans
    ]
    rows = [
        *generate_labelled_examples(1, 300),
        *invalid_rows,
        {"text": None, "spans": [valid_span]},
    ]
    actual = fit_tagger(spark.createDataFrame(pa.Table.from_pylist(rows)))
    assert actual.kinds == tagger.kinds and np.array_equal(
        actual.weights, tagger.weights
    )
