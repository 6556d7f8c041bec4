"""Learning languages from labelled documents, and labelling or filtering a corpus with them.

The network reads a text in consecutive segments, so that texts of any length fill the same dense
batches. It labels every byte, and a document's probabilities are the means over all its bytes.
"""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import adam, arrays
from tallyloom.llm.common.batches import Texts, split_batches_by_size
from tallyloom.llm.common.documents import document_id, document_text
from tallyloom.llm.language.network import PADDING, Network
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.sources.scratch import scratch_table

UNDETERMINED = "und"

_SEGMENT_BYTES, _EXCERPT_BYTES = 64, 256
_SEGMENTS_PER_STEP, _SEGMENTS_PER_PASS = 48, 512
_LEARNING_RATE = 0.03
_BATCH_BYTES = 2 << 20


class LanguageModel(NamedTuple):
    """A trained network and the language of each of its labels. It is about 100 kB in size."""

    languages: list[str]
    network: Network


def fit_languages(
    labelled: DataFrame,
    *,
    max_rows: int = 4000,
    units: int = 16,
    steps_per_language: int = 40,
    seed: int = 0,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most ``max_rows`` rows, and from nothing else.

    The sample is balanced between the languages, and each row gives an excerpt from a
    pseudo-random place in its text. It doesn't depend on the order or partitioning of the rows.
    Rows with a null ``lang`` or without a letter are passed over; if all are, nothing is learned.
    """
    rows = _sample_training_rows(labelled, max_rows, seed)
    languages, labels = np.unique([row.lang for row in rows], return_inverse=True)
    random = np.random.default_rng(seed)
    network = Network.random(len(languages), units, random)
    if rows:
        segments, counts = _segment_texts(
            Texts.of(pa.array([bytes(row.excerpt) for row in rows]))
        )
        labels = np.repeat(labels, counts)
        chances = np.cumsum(1 / np.bincount(labels)[labels])

        def gradients() -> Network:
            chosen = np.searchsorted(
                chances, random.uniform(0, chances[-1], _SEGMENTS_PER_STEP)
            )
            return network.gradients(segments[chosen].T, labels[chosen])

        adam.minimise(
            network, gradients, steps_per_language * len(languages), _LEARNING_RATE
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Give each row's ``doc_id``, its likeliest language ``lang_pred``, and that one's ``score``.

    The score is a probability. Only the text is read, and all of it, so repeated rows and null ids
    need no care. A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model has learned nothing. A tie goes to the language that sorts first.
    """
    found = docs.select(document_id(), _predict_language(model).alias("prediction"))
    return found.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the whole rows that are in one of ``languages``, by default any that the model knows.

    Texts without letters go, and so do those whose language gets less than ``min_score``.
    """
    wanted = list(model.languages if languages is None else languages)
    found = docs.select(
        _predict_language(model).alias("prediction"), F.struct("*").alias("row")
    )
    is_wanted = F.col("prediction.lang_pred").isin(wanted)
    return found.filter(is_wanted & (F.col("prediction.score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return document_text().rlike(r"\p{L}")


def _sample_training_rows(labelled: DataFrame, max_rows: int, seed: int) -> list:
    usable = labelled.filter(F.col("lang").isNotNull() & _has_letter())
    usable = usable.select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    sizes = broadcast_if_small(scratch_table(usable.groupBy("lang").count()))
    draw = F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(draw, F.greatest(F.length("text") - _EXCERPT_BYTES + 1, F.lit(1))) + 1
    )
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_BYTES)
    excerpts = usable.select("lang", draw.alias("draw"), excerpt.alias("excerpt"))
    # About one row of each language falls into each unit of `turn`.
    turn = F.shiftrightunsigned("draw", 11) / 2.0**53 * F.col("count")
    drawn = excerpts.join(sizes, "lang").select(turn.alias("turn"), "lang", "excerpt")
    early = drawn.filter(F.col("turn") < max_rows).distinct()
    return early.orderBy(*drawn.columns).limit(max_rows).collect()


def _segment_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into a matrix with a segment in each row, and count each text's rows."""
    sizes = np.diff(texts.bounds)
    counts = -(-sizes // _SEGMENT_BYTES)
    starts = arrays.lengths_to_offsets(counts) * _SEGMENT_BYTES
    symbols = np.full(starts[-1], PADDING, dtype=np.int16)
    symbols[arrays.spans_to_mask(len(symbols), starts[:-1], starts[:-1] + sizes)] = (
        texts.data
    )
    return symbols.reshape(-1, _SEGMENT_BYTES), counts


def _predict_mean_probabilities(network: Network, texts: Texts) -> np.ndarray:
    """Give each text's mean probability of each language."""
    segments, counts = _segment_texts(texts)
    owners = np.repeat(np.arange(len(counts)), counts)
    totals = np.zeros((len(counts), network.outputs.shape[1]))
    for start in range(0, len(segments), _SEGMENTS_PER_PASS):
        chosen = slice(start, start + _SEGMENTS_PER_PASS)
        sums = network.probabilities(segments[chosen].T).sum(axis=0)
        np.add.at(totals, owners[chosen], sums.T.astype(float))
    return totals / np.diff(texts.bounds).clip(1)[:, None]


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": column})], _BATCH_BYTES
        )
        pooled = [
            _predict_mean_probabilities(model.network, Texts.of(batch["text"]))
            for batch in batches
        ]
        # Without any bytes all languages score 0, and so the first column wins.
        scores = np.pad(np.concatenate(pooled), ((0, 0), (1, 0)))
        names = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        best = pa.array(scores.max(axis=1).round(5).clip(0, 1))
        return pa.StructArray.from_arrays([names, best], ["lang_pred", "score"])

    # Marked as it is, the function is never copied into each filter on its result.
    return predict.asNondeterministic()(F.when(_has_letter(), document_text()))
