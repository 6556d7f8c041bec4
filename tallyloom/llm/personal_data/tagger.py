"""Train a tagger on labelled spans, and detect and mask personal data (PII) in a corpus.

The tagger is a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001). Labels
use BIO encoding: 0 is outside any span, ``2k + 1`` begins a span of kind ``k``, and ``2k + 2`` is
inside one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import adam, arrays
from tallyloom.llm.common.batches import Texts, split_batches_by_size
from tallyloom.llm.common.documents import document_id, document_text
from tallyloom.llm.personal_data import chain, patterns
from tallyloom.llm.personal_data.shapes import Tokens

SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)

_SPAN_ARROW_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "by_pattern": pa.bool_(),
}
_BATCH_BYTES = 2 << 20
_MIN_WORD_COUNT = 3
_LEARNING_RATE = 0.15
_PENALTY = 0.3
_FORBIDDEN = -1e4


class CrfTagger(NamedTuple):
    """A trained CRF. ``rows`` maps each template's values to rows of ``weights`` (0 if unseen).

    There is one row per feature seen in training, so the training row limit bounds the model size.
    """

    kinds: list[str]
    vocabulary: np.ndarray
    rows: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Texts) -> Iterator[tuple[int, str, int, int]]:
        """Return the text index, kind, and start and end in code points of each predicted span."""
        tokens = Tokens.of(texts)
        packing = chain.Packing.of(tokens.line_bounds)
        features = zip(self.rows, tokens.features(self.vocabulary))
        feature_ids = [
            rows.take(values, mode="clip").take(packing.order)
            for rows, values in features
        ]
        labels = np.empty(len(packing.order), dtype=np.intp)
        labels[packing.order] = chain.viterbi(
            self.scores(feature_ids), self.transitions, packing
        )

        first_idx = np.flatnonzero(labels & 1)
        boundaries = np.flatnonzero(np.append((labels == 0) | (labels & 1 == 1), True))
        last_idx = boundaries[np.searchsorted(boundaries, first_idx, "right")] - 1
        row_idx = np.searchsorted(texts.bounds, tokens.starts[first_idx], "right") - 1
        continuation_bytes = np.flatnonzero(texts.data >> 6 == 2)
        offsets = np.stack(
            (texts.bounds[row_idx], tokens.starts[first_idx], tokens.ends[last_idx])
        )
        base, start, end = offsets - np.searchsorted(continuation_bytes, offsets)
        kinds = [self.kinds[label // 2] for label in labels[first_idx]]
        return zip(
            row_idx.tolist(), kinds, (start - base).tolist(), (end - base).tolist()
        )

    def scores(self, feature_ids: list[np.ndarray]) -> np.ndarray:
        """Sum each token's feature weights into emission scores of shape (labels, tokens)."""
        scores = np.empty(
            (self.weights.shape[1], len(feature_ids[0])), dtype=self.weights.dtype
        )
        step = arrays.CHUNK_SIZE // 8
        for start in range(0, len(feature_ids[0]), step):
            terms = (
                self.weights.take(ids[start : start + step], axis=0)
                for ids in feature_ids
            )
            total = next(terms)
            for term in terms:
                total += term
            scores[:, start : start + step] = total.T
        return scores


def fit_tagger(
    examples: DataFrame, *, max_rows: int = 20_000, steps: int = 60
) -> CrfTagger:
    """Train a tagger on at most ``max_rows`` short examples, sampled deterministically by hash.

    Each example has ``text`` and ``spans``; each span has a ``kind`` and ``start`` and ``end``
    offsets in code points. Null ``spans`` are treated as empty, making the row a negative example.
    An example is skipped if any span is null, has a null field, or is not a non-empty range within
    the text. A tagger trained without spans predicts nothing, so only the patterns apply.
    """
    labelled = examples.select(document_text(), "spans")
    labelled = labelled.filter(
        F.col("spans").isNull() | F.forall("spans", _is_valid_span)
    )
    rows = labelled.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    kinds = sorted({span.kind for row in rows for span in row.spans or ()})
    texts = Texts.of(pa.array([row.text for row in rows], pa.string()))
    tokens = Tokens.of(texts)
    packing = chain.Packing.of(tokens.line_bounds)
    labels = _encode_labels(rows, kinds, texts, tokens)

    hashes, counts = np.unique(tokens.hashes, return_counts=True)
    vocabulary = hashes[counts >= _MIN_WORD_COUNT]
    lookups = []
    feature_ids = []
    n_features = 1
    for values in tokens.features(vocabulary):
        unique_values = np.unique(values)
        lookups.append(np.zeros(values.max(initial=0) + 2, dtype=np.int32))
        lookups[-1][unique_values] = n_features + np.arange(len(unique_values))
        feature_ids.append(lookups[-1][values[packing.order]])
        n_features += len(unique_values)

    prev, curr = np.indices((2 * len(kinds) + 1,) * 2)
    is_allowed = (curr == 0) | (curr & 1 == 1) | (prev == curr) | (prev == curr - 1)
    weights = np.zeros((n_features, len(prev)))
    transitions = np.where(is_allowed, 0.0, _FORBIDDEN)
    tagger = CrfTagger(kinds, vocabulary, lookups, weights, transitions)
    if kinds:
        prev_labels = np.roll(labels, 1)
        prev_labels[tokens.line_bounds[:-1]] = 0
        _train(
            tagger,
            feature_ids,
            packing,
            prev_labels[packing.order],
            labels[packing.order],
            steps,
        )
    return tagger._replace(
        weights=weights.astype("f4"), transitions=transitions.astype("f4")
    )


def find_personal_data(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern``
    flag. The result includes all pattern matches, plus the tagger's spans that overlap none of
    them. Spans are ordered by kind (pattern kinds first), then by start. Null or empty text has no
    spans. Rows are processed independently, so duplicates and null ids are allowed.
    """
    return docs.select(document_id(), _detect_spans(tagger).alias("spans"))


def mask_personal_data(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[email]``.

    Overlapping spans are merged into one placeholder. Null text and other columns are preserved.
    """
    text = F.make_valid_utf8("row.text")

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["done"] + 1, span["start"] - acc["done"])
        appended = F.concat(
            acc["text"], preceding_text, F.lit("["), span["kind"], F.lit("]")
        )
        return F.struct(
            F.when(span["start"] < acc["done"], acc["text"])
            .otherwise(appended)
            .alias("text"),
            F.greatest(acc["done"], span["end"]).alias("done"),
        )

    masked = F.aggregate(
        F.array_sort(
            "spans", lambda a, b: F.signum(a["start"] - b["start"]).cast("int")
        ),
        F.struct(F.lit(""), F.lit(0)).cast("struct<text: string, done: bigint>"),
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["done"] + 1)),
    )
    with_spans = docs.select(
        _detect_spans(tagger).alias("spans"), F.struct("*").alias("row")
    )
    return with_spans.select(
        F.col("row").withField("text", masked).alias("row")
    ).select("row.*")


def _is_valid_span(span: Column) -> Column:
    in_bounds = span["start"].between(0, span["end"] - 1) & (
        span["end"] <= F.length("text")
    )
    return span["kind"].isNotNull() & in_bounds


def _encode_labels(
    rows: list, kinds: list[str], texts: Texts, tokens: Tokens
) -> np.ndarray:
    labels = np.zeros(len(tokens.starts), dtype=np.intp)
    for row, base in zip(rows, texts.bounds):
        for span in row.spans or ():
            start, end = (
                base + len(row.text[:pos].encode()) for pos in (span.start, span.end)
            )
            first = tokens.ends.searchsorted(start, "right")
            stop = tokens.starts.searchsorted(end)
            labels[first:stop] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(first, stop) > first)
            )
    # A multi-line span restarts with a begin label on each new line.
    first_labels = labels[tokens.line_bounds[:-1]]
    labels[tokens.line_bounds[:-1]] -= (first_labels > 0) & (first_labels & 1 == 0)
    return labels


def _train(
    tagger: CrfTagger,
    feature_ids: list[np.ndarray],
    packing: chain.Packing,
    prev_labels: np.ndarray,
    labels: np.ndarray,
    steps: int,
) -> None:
    """Fit the tagger in place by minimising the L2-regularised negative log-likelihood.

    The gradient is the expected counts minus the observed counts, plus the regularisation term.
    """
    observed = np.zeros_like(tagger.transitions)
    np.add.at(observed, (prev_labels, labels), 1)
    ids = np.column_stack(feature_ids).ravel().astype(np.intp)
    n_features = len(tagger.weights)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        errors, expected = chain.compute_marginals(
            tagger.scores(feature_ids), tagger.transitions, packing
        )
        errors[labels, np.arange(len(labels))] -= 1
        grads = [
            np.bincount(ids, error.repeat(len(feature_ids)), n_features)
            for error in errors
        ]
        return np.column_stack(grads) + _PENALTY * tagger.weights, expected - observed

    adam.minimise(
        (tagger.weights, tagger.transitions), compute_gradients, steps, _LEARNING_RATE
    )


def _detect_spans(tagger: CrfTagger) -> Column:
    kinds = list(dict.fromkeys([*patterns.PII_TYPES, *tagger.kinds]))

    def merge_with_pattern_spans(text: str, tagger_spans: list[list]) -> list[tuple]:
        spans = [(*span, True) for span in patterns.find_pattern_spans(text)]
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        spans += [
            (*span, False) for span in tagger_spans if covered.find(1, *span[1:]) < 0
        ]
        return sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans_udf(column: pa.Array) -> pa.Array:
        spans_by_row = []
        for batch in split_batches_by_size(
            [pa.record_batch({"text": column})], _BATCH_BYTES
        ):
            tagger_spans = [[] for _ in range(len(batch))]
            for row_idx, *span in tagger.spans(Texts.of(batch["text"])):
                tagger_spans[row_idx].append(span)
            spans_by_row += map(
                merge_with_pattern_spans, batch["text"].to_pylist(), tagger_spans
            )
        return pa.array(spans_by_row, pa.list_(pa.struct(_SPAN_ARROW_FIELDS)))

    return detect_spans_udf(F.make_valid_utf8(document_text()))
