"""Near-duplicate detection with MinHash LSH, exact Jaccard verification and connected components.

Documents that share an LSH band and most of their signature form candidate *clusters*. Only texts
within a cluster are compared, on their full shingle sets, so there are no false positives. With the
default bands, the false negative rate is about 6e-6 for a pair exactly at the threshold and about
5e-8 at similarity 0.8, unless other members bring the pair into the same cluster anyway.

When thousands of documents share a band or cluster without being near-duplicates, candidates are
selected by their rare shingles.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import (
    Texts,
    split_batches_by_size,
    make_list_array,
    as_contiguous_array,
)
from tallyloom.llm.common.documents import (
    document_id,
    document_text,
    select_rows_by_key,
    row_key,
)
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.llm.near_dedup.forests import link_groups
from tallyloom.llm.near_dedup.rare_shingles import candidate_groups
from tallyloom.llm.near_dedup.stars import find_component_roots
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.sources.scratch import scratch_table

_SKETCHES = (
    "id bigint, text_hash bigint, n_shingles bigint, "
    "set_digest binary, signature binary, bands array<bigint>"
)
_BATCH_BYTES = 2 << 20
_SHINGLES_PER_PRODUCT = 512

# Tolerance of the signature check, in standard deviations below the threshold.
_DEVIATIONS = 5

# For block sizing: the shingles that count as one row, and a text's maximum fraction of a block.
_SHINGLES_PER_ROW, _LARGEST_LOAD = 64, 0.125


class MinHashConfig(NamedTuple):
    """Similarity and candidate search parameters for near-duplicate detection.

    ``block_rows`` is the block size used to split large groups; it never affects the result.
    ``bands`` and ``rows`` must be tuned to the threshold: a pair with similarity ``s`` shares no
    band with probability ``(1 - s ** rows) ** bands``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    rows: int = 4
    seed: int = 0
    block_rows: int = 2048


def find_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into components connected by Jaccard similarity at or above the threshold.

    Each document is represented by its distinct word shingles, after ASCII lowercasing and splitting
    on ASCII whitespace. A text with too few words is a single shingle. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component), ``kept``
    (whether that is its own id) and ``row_key``.

    Null, empty and blank texts never match. Rows that share an id, such as duplicate rows, are
    treated as one node and get the same result. Rows with a null id never match and are kept.
    """
    keyed = docs.select(row_key(), document_text()).select("row_key.*", "text")
    sketches = scratch_table(
        keyed.mapInArrow(lambda rows: _compute_sketches(method, rows), _SKETCHES)
    )

    # Link identical shingle sets directly, and include only the smallest id in the candidate search.
    valid_sketches = sketches.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )
    min_id = F.min("id").alias("first")
    exact_edges = with_group_aggregates(
        valid_sketches, ["set_digest"], [min_id], salt="id"
    ).select("id", "first")
    grouped_by_set = valid_sketches.groupBy(
        "set_digest", "n_shingles", "signature", "bands"
    )
    unique_sketches = scratch_table(grouped_by_set.agg(F.min("id").alias("id")))
    edges = _find_verified_edges(
        docs,
        unique_sketches,
        _find_candidate_clusters(docs, unique_sketches, method),
        method,
    )

    roots = find_component_roots(edges.union(exact_edges)).toDF("id", "root")
    return sketches.join(roots, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
        F.struct(F.col("id").alias("doc_id"), "text_hash").alias("row_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`find_near_duplicates`, with repeated rows deduplicated."""
    return select_rows_by_key(docs, find_near_duplicates(docs, method).filter("kept"))


def _find_candidate_clusters(
    docs: DataFrame, unique_sketches: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Cluster sets that share a band and pass the signature check, as (``group``, ``id``) rows."""
    load = F.lit(1 / method.block_rows).cast("decimal(12, 9)").alias("load")
    buckets = unique_sketches.select(F.explode("bands").alias("group"), "id", load)
    signatures = unique_sketches.select("id", "n_shingles", "signature")
    splitter = partial(_group_by_rare_shingles, method, docs)
    return _label_components(
        link_groups(
            buckets, signatures, partial(_make_signature_matcher, method), splitter
        )
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in ``edges`` with its connected component as ``group``."""
    roots = find_component_roots(edges)
    root_labels = roots.select("root", "root").toDF("group", "id").distinct()
    return root_labels.union(roots.select("root", "node"))


def _find_verified_edges(
    docs: DataFrame,
    unique_sketches: DataFrame,
    clusters: DataFrame,
    method: MinHashConfig,
) -> DataFrame:
    row_cost = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW)
    load = F.least(row_cost / method.block_rows, F.lit(_LARGEST_LOAD)).cast(
        "decimal(12, 9)"
    )
    members = scratch_table(
        clusters.join(unique_sketches, "id").select("group", "id", load.alias("load"))
    )

    def split_group(ids: DataFrame) -> DataFrame:
        """Group by rare shingles, merging overlaps so each text is sent to at most one group."""
        return _label_components(_group_by_rare_shingles(method, docs, ids))

    return link_groups(
        members,
        _get_member_texts(docs, members),
        partial(_make_jaccard_matcher, method),
        split_group,
    )


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    texts = docs.select(
        document_id().alias("id"), document_text().cast("binary").alias("text")
    )
    return texts.join(
        broadcast_if_small(members.select("id")), "id", "left_semi"
    ).distinct()


def _group_by_rare_shingles(
    method: MinHashConfig, docs: DataFrame, ids: DataFrame
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            shingle_sets = list(_shingle_sets(method, Texts.of(batch["text"])))
            offsets = arrays.lengths_to_offsets(
                [len(shingles) for shingles in shingle_sets]
            )
            hashes = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {"id": batch["id"], "shingles": make_list_array(offsets, hashes)}
            )

    shingle_sets = _get_member_texts(docs, ids).mapInArrow(
        compute_shingles, "id bigint, shingles array<bigint>"
    )
    return candidate_groups(scratch_table(shingle_sets), method.threshold)


def _shingle_sets(method: MinHashConfig, texts: Texts) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    texts = texts.lower_ascii()
    width = method.shingle_words
    words = texts.words()
    hashes = arrays.hash_slices(texts.data, words.starts, words.ends - words.starts)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, width - word_counts, 0).clip(0)
    shingles = arrays.sliding_hashes(
        np.insert(hashes, words.bounds[1:].repeat(padding), 0), width
    )
    offsets = arrays.lengths_to_offsets(word_counts + padding).tolist()
    for start, end in zip(offsets, offsets[1:]):
        sorted_shingles = np.sort(shingles[start : max(start, end - width + 1)])
        yield sorted_shingles[arrays.run_start_mask(sorted_shingles)]


def _compute_minhashes(
    method: MinHashConfig, shingle_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute each set's MinHash values with multiply-add-shift hashing (Dietzfelbinger, 1996)."""
    num_hashes = method.bands * method.rows
    coefficients = np.random.default_rng(method.seed).integers(
        1 << 64, size=(2, num_hashes, 1), dtype=np.uint64
    )
    minhashes = np.full((len(shingle_sets), num_hashes), np.iinfo(np.uint64).max)
    for running_min, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_PRODUCT):
            hashes = coefficients[0] * (
                shingles[start : start + _SHINGLES_PER_PRODUCT] >> 32
            )
            hashes += coefficients[1]
            np.minimum(running_min, hashes.min(axis=1), out=running_min)
    return minhashes >> 32


def _compute_sketches(
    method: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sketch each text. Signatures keep the low byte of each MinHash value (Li and König, 2010)."""
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        shingle_sets = list(_shingle_sets(method, Texts.of(batch["text"])))
        minhashes = _compute_minhashes(method, shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1)
        bands = arrays.hash_rows(*minhashes.reshape(-1, method.rows).T).view(np.int64)
        signatures = Texts(
            minhashes.astype(np.uint8).ravel(), row_offsets * minhashes.shape[1]
        )
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    hashlib.sha256(shingles).digest() for shingles in shingle_sets
                ],
                "signature": signatures.to_arrow(),
                "bands": make_list_array(row_offsets * method.bands, bands),
            }
        )


def _make_signature_check(
    method: MinHashConfig, sizes: np.ndarray, signatures: np.ndarray
) -> Callable:
    threshold = Fraction(method.threshold).limit_denominator()
    num_hashes = signatures.shape[1]
    min_matches = num_hashes * float(threshold) - _DEVIATIONS * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_sizes = sizes[left], sizes[right]
        smaller = np.minimum(*pair_sizes)
        larger = np.maximum(*pair_sizes)
        num_matches = (signatures.take(left, 0) == signatures.take(right, 0)).sum(
            1, dtype=np.uint16
        )
        passes_size_filter = (
            smaller * threshold.denominator >= larger * threshold.numerator
        )
        return (num_matches >= min_matches) & passes_size_filter & (smaller > 0)

    return is_candidate


def _make_signature_matcher(method: MinHashConfig, rows: pa.Table) -> Callable:
    signatures = Texts.of(rows["signature"]).data.reshape(len(rows), -1)
    return _make_signature_check(method, rows["n_shingles"].to_numpy(), signatures)


def _make_jaccard_matcher(method: MinHashConfig, rows: pa.Table) -> Callable:
    """Build a matcher that checks signatures, then exact Jaccard similarity on unhashed shingles."""
    texts = as_contiguous_array(rows["text"])
    width = method.shingle_words
    hashed_sets = list(_shingle_sets(method, Texts.of(texts)))
    sizes = np.array([len(shingles) for shingles in hashed_sets])
    is_candidate = _make_signature_check(
        method, sizes, _compute_minhashes(method, hashed_sets).astype(np.uint8)
    )
    numerator, denominator = (
        Fraction(method.threshold).limit_denominator().as_integer_ratio()
    )
    interned, set_cache = {}, {}

    def get_shingle_set(row: int) -> set[bytes]:
        if row not in set_cache:
            words = texts[row].as_py().lower().split()
            windows = zip(*(words[offset:] for offset in range(min(width, len(words)))))
            # Intern shingles so set intersection can compare by identity instead of by bytes.
            set_cache[row] = {
                interned.setdefault(shingle, shingle)
                for shingle in map(b" ".join, windows)
            }
        return set_cache[row]

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = is_candidate(left, right)
        for index in np.flatnonzero(matches).tolist():
            left_set = get_shingle_set(left.item(index))
            right_set = get_shingle_set(right.item(index))
            overlap = len(left_set & right_set)
            matches[index] = (
                overlap * denominator
                >= (len(left_set) + len(right_set) - overlap) * numerator
            )
        return matches

    return is_match
