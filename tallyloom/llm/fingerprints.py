"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding window of bytes is assigned an entropy class, and classes are ranked by corpus
frequency. A window is selected as a *feature* if it is the rarest in at least half of the
neighbourhoods containing it. Features are hashed into a sequence of small Bloom filters, and two
digests are scored by how far their bit overlap exceeds that expected by chance. Digests are only
comparable if they were built with the same ranking.

Short texts have so few windows that a single edit can change every feature. They get additional
fallback features: the smallest hashes over a narrower window.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import Texts, split_batches_by_size
from tallyloom.llm.common.documents import document_id, document_text

WINDOW = 32
NUM_ENTROPY_CLASSES = 1001

_MIN_POPULARITY = WINDOW // 2
_FILTER_BITS = 2048
_FEATURES_PER_FILTER = 128
_HASHES = 5
_FEWEST_FEATURES, _NARROW_WINDOW = 24, 6

# Bloom filters are treated as unrelated unless their chance-adjusted overlap exceeds this fraction.
_NOISE_FLOOR = 0.2
_BATCH_BYTES = 2 << 20

# Change in a window's sum of c log c when a byte's count c grows by one, in 1/16ths of a class.
_COUNTS = np.arange(WINDOW + 1)
_ENTROPY_TERMS = _COUNTS * np.log2(_COUNTS.clip(1))
_ENTROPY_DELTAS = np.diff(
    np.round(_ENTROPY_TERMS / _ENTROPY_TERMS[-1] * 16 * (NUM_ENTROPY_CLASSES - 1))
).astype(np.int16)


def rank_entropy_classes(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by frequency across all windows in the corpus, with 0 for the rarest.

    Ties go to the class with higher entropy, so the ranking is well defined for any corpus.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_ENTROPY_CLASSES + 1, dtype=np.int64)
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            counts += np.bincount(
                _compute_entropy_classes(_pad_short_texts(Texts.of(batch["text"]))),
                minlength=len(counts),
            )
        seen_classes = np.flatnonzero(counts[:NUM_ENTROPY_CLASSES])
        yield pa.record_batch({"kind": seen_classes, "windows": counts[seen_classes]})

    partial_counts = docs.select(document_text()).mapInArrow(
        count_classes, "kind bigint, windows bigint"
    )
    totals = np.zeros(NUM_ENTROPY_CLASSES, dtype=np.int64)
    for entropy_class, num_windows in (
        partial_counts.groupBy("kind").sum("windows").collect()
    ):
        totals[entropy_class] = num_windows
    return np.argsort(np.argsort(totals, kind="stable"))


def fingerprint_documents(docs: DataFrame, class_ranks: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and the Base64-encoded ``fingerprint`` of its full text.

    Fingerprints depend only on the text and ``class_ranks``, so duplicate rows and null IDs need
    no special handling. Null and empty texts get an empty fingerprint; all other texts have at
    least one feature.
    """
    texts = docs.select(document_id(), document_text().alias("fingerprint"))
    return compare_texts(texts, "fingerprint", [], class_ranks)


def compare_texts(
    df: DataFrame,
    reference_col: str,
    other_cols: Sequence[str],
    class_ranks: np.ndarray,
) -> DataFrame:
    """Replace the given text columns with their fingerprints and compare them in a single pass.

    For each of ``other_cols``, ``<name>_likeness`` is set to its :func:`fingerprint_similarity`
    to ``reference_col``. All remaining columns pass through unchanged.
    """
    text_cols = [reference_col, *other_cols]
    score_cols = [f"{name}_likeness" for name in other_cols]
    df = df.drop(*score_cols)
    input_cols = df.columns
    schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    for name in score_cols:
        schema.add(name, DoubleType())

    def fingerprint_and_score(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            columns = dict(zip(input_cols, batch.columns))
            texts = pa.concat_arrays([columns[name] for name in text_cols]).fill_null(
                ""
            )
            dict_encoded = texts.dictionary_encode()
            digests = _compute_digests(Texts.of(dict_encoded.dictionary), class_ranks)
            fingerprints = pa.array(map(base64.b64encode, digests), texts.type)
            digest_indices = dict_encoded.indices.to_numpy().reshape(len(text_cols), -1)
            columns |= {
                name: fingerprints.take(indices)
                for name, indices in zip(text_cols, digest_indices)
            }
            for name, indices in zip(score_cols, digest_indices[1:].tolist()):
                pairs = zip(digest_indices[0].tolist(), indices)
                columns[name] = pa.array(
                    [_likeness(digests[a], digests[b]) for a, b in pairs]
                )
            yield pa.record_batch(columns)

    # Rename columns by position, because Spark would parse a dot in a name as nested field access.
    return df.toDF(*map(str, range(len(input_cols)))).mapInArrow(
        fingerprint_and_score, schema
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of content two texts share, from 0 to 1, using stored fingerprints.

    The score is symmetric. Equal fingerprints score 1, and null is treated as an empty fingerprint.
    """

    @F.arrow_udf("double")
    def compare(first: pa.Array, second: pa.Array) -> pa.Array:
        decoded = (
            map(base64.b64decode, column.fill_null("").to_pylist())
            for column in (first, second)
        )
        return pa.array(map(_likeness, *decoded), pa.float64())

    return compare(left, right)


def _pad_short_texts(texts: Texts) -> Texts:
    """Right-pad non-empty texts to at least ``WINDOW`` bytes."""
    lengths = np.diff(texts.bounds)
    pad_lengths = np.where(lengths > 0, WINDOW - lengths, 0).clip(0)
    if not pad_lengths.any():
        return texts
    data = np.insert(texts.data, np.repeat(texts.bounds[1:], pad_lengths), 0xFF)
    return Texts(data, arrays.lengths_to_offsets(lengths + pad_lengths))


def _compute_entropy_classes(texts: Texts) -> np.ndarray:
    """Return the entropy class of the window starting at each byte.

    Class 0 has the highest entropy. Windows that extend past the end of their text get the
    sentinel ``NUM_ENTROPY_CLASSES``. Integer sums keep a window's class independent of position.
    """

    def classify_windows(data: np.ndarray) -> np.ndarray:
        matches_before, matches_after = np.zeros((2, len(data)), dtype=np.uint8)
        for distance in range(1, WINDOW):
            is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
            matches_before[distance:] += is_equal
            matches_after[:-distance] += is_equal
        deltas = _ENTROPY_DELTAS.take(matches_before)
        deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
        return np.cumsum(deltas, dtype=np.int16)[WINDOW - 1 :] >> 4

    classes = arrays.apply_sliding_in_chunks(
        np.pad(texts.data, (0, WINDOW - 1)), WINDOW, classify_windows
    )
    ends = texts.bounds[1:][np.diff(texts.bounds) > 0]
    classes[ends[:, None] - np.arange(1, WINDOW)] = NUM_ENTROPY_CLASSES
    return classes


def _popular_window_mask(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of windows that are the rarest in at least ``_MIN_POPULARITY`` neighbourhoods.

    Ties go to the leftmost window. The result excludes ``WINDOW - 1`` positions at each end.
    """
    positions = np.arange(len(ranks), dtype=np.uint32)
    minima = arrays.sliding_min(ranks.astype(np.uint32) << 20 | positions, WINDOW)
    starts_long_run = minima[_MIN_POPULARITY - 1 :] == minima[: 1 - _MIN_POPULARITY]
    starts_long_run[1:] &= ~starts_long_run[:-1]
    is_popular = np.zeros(len(ranks), dtype=bool)
    is_popular[minima.take(np.flatnonzero(starts_long_run)) & 0xFFFFF] = True
    return is_popular[WINDOW - 1 : 1 - WINDOW]


def _extract_features(
    texts: Texts, class_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of all texts and the number of features per text."""
    texts = _pad_short_texts(texts)
    ranks = (
        np.append(class_ranks, NUM_ENTROPY_CLASSES)
        .astype(np.uint16)
        .take(_compute_entropy_classes(texts))
    )
    padded_ranks = np.pad(ranks, WINDOW - 1, constant_values=NUM_ENTROPY_CLASSES)
    is_popular = arrays.apply_sliding_in_chunks(
        padded_ranks, 2 * WINDOW - 1, _popular_window_mask
    )
    feature_starts = np.flatnonzero(is_popular & (ranks < NUM_ENTROPY_CLASSES))
    hashes = arrays.hash_slices(
        texts.data, feature_starts, np.full(len(feature_starts), WINDOW)
    )
    return hashes, np.diff(np.searchsorted(feature_starts, texts.bounds))


def _add_fallback_features(
    texts: Texts, hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the smallest narrow-window hashes as extra features for texts that have too few."""
    fallback_counts = np.zeros_like(counts)
    fallback_hashes = [hashes[:0]]
    for row in np.flatnonzero((counts > 0) & (counts < _FEWEST_FEATURES)).tolist():
        data = texts.data[texts.bounds[row] : texts.bounds[row + 1]]
        candidates = np.sort(
            arrays.sliding_hashes(data, min(_NARROW_WINDOW, len(data) // 2 + 1))
        )
        fallback_hashes.append(
            candidates[arrays.run_start_mask(candidates)][
                : _FEWEST_FEATURES - counts[row]
            ]
        )
        fallback_counts[row] = len(fallback_hashes[-1])
    positions = np.cumsum(counts).repeat(fallback_counts)
    return (
        np.insert(hashes, positions, np.concatenate(fallback_hashes)),
        counts + fallback_counts,
    )


def _compute_digests(texts: Texts, class_ranks: np.ndarray) -> list[bytes]:
    hashes, counts = _add_fallback_features(
        texts, *_extract_features(texts, class_ranks)
    )
    hashes = arrays.mix(hashes)
    filter_offsets = arrays.lengths_to_offsets(-(-counts // _FEATURES_PER_FILTER))
    filter_indices = (
        np.repeat(filter_offsets[:-1], counts)
        + arrays.concat_ranges(0, counts) // _FEATURES_PER_FILTER
    )
    bits = np.zeros(filter_offsets[-1] * _FILTER_BITS, dtype=bool)
    for _ in range(_HASHES):
        bits[
            filter_indices * _FILTER_BITS + (hashes & _FILTER_BITS - 1).view(np.int64)
        ] = True
        hashes //= _FILTER_BITS
    packed = np.packbits(bits).tobytes()
    byte_offsets = (filter_offsets * _FILTER_BITS // 8).tolist()
    return [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def _likeness(first: bytes, second: bytes) -> float:
    """Return the chance-adjusted fraction of both digests' set bits that match in the other."""
    if first == second or not first or not second:
        return float(first == second)
    left, right = (
        np.frombuffer(digest, np.uint64).reshape(-1, _FILTER_BITS // 64)
        for digest in sorted((first, second))
    )
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(1, dtype=float) for filters in (left, right)
    )
    left_total, right_best = 0.0, 0.0
    step = max(1, arrays.CHUNK_SIZE // len(right))
    for start in range(0, len(left), step):
        chunk_bits = left_bits[start : start + step, None]
        overlap = np.bitwise_count(left[start : start + step, None] & right).sum(
            2, dtype=float
        )
        expected_overlap = chunk_bits * right_bits / _FILTER_BITS
        max_overlap = np.minimum(chunk_bits, right_bits)
        scores = (overlap - expected_overlap) / (max_overlap - expected_overlap)
        matched_bits = max_overlap * scores * (scores > _NOISE_FLOOR)
        left_total += matched_bits.max(axis=1).sum()
        right_best = np.maximum(right_best, matched_bits.max(axis=0))
    return min(
        1.0,
        float((left_total + right_best.sum()) / (left_bits.sum() + right_bits.sum())),
    )
