"""Block storage for the corpus, and minimiser anchors for finding candidate duplicate windows.

Repeat detection takes several passes over the text. Blocks give every byte and word a stable
position across passes. They are bucketed, so intermediate results are shuffled but the text is not.

A window's *anchor* is its minimiser: the n-gram in it with the smallest hash. Equal windows have
equal anchors, so a window with a unique anchor cannot be a duplicate. Partitioning the remaining
windows by any function of the anchor alone co-locates all copies of a window.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import (
    Texts,
    split_batches_by_size,
    flatten_lists,
    make_list_array,
)
from tallyloom.llm.common.documents import document_id, document_text
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize_bucketed

DEFAULT_BLOCK_BYTES = 2 << 20

# Bytes of source text per hash bucket. Each bucket is processed by one UDF call.
_BUCKET_BYTES = 8 << 20

# Windows whose anchors first occur in the same range of up to 2 ** 12 units share a routing key.
_STRETCH_BITS = 12

_REPORTS_SCHEMA = "bucket bigint, block bigint, check array<int>, position array<int>, count array<int>"
_REPLIES_SCHEMA = (
    "block bigint, position array<int>, route array<bigint>, lanes array<int>"
)


class BlockStore(NamedTuple):
    """The table of stored blocks, and the bucket count needed to keep each hash bucket small."""

    table: DataFrame
    buckets: int

    def visit(self, results_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup with ``results_df`` and call ``func(block ID, documents, rows)`` per block."""

        def process_block(block_rows: pa.Table, result_rows: pa.Table) -> pa.Table:
            return func(
                block_rows["block"][0].as_py(),
                _deserialize_batch(block_rows["documents"][0]),
                result_rows,
            )

        cogrouped = self.table.groupBy("block").cogroup(results_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def store_blocks(docs: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> BlockStore:
    """Store whole documents in compressed blocks of about ``block_bytes`` of text."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for batch in split_batches_by_size(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch({"size": [batch.nbytes], "documents": [payload]})

    texts_df = docs.select(document_id(), document_text().cast("binary").alias("text"))
    serialized_df = texts_df.mapInArrow(
        serialize_blocks, "size bigint, documents binary"
    )
    blocks_df = materialize_bucketed(
        serialized_df.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    total_bytes = blocks_df.agg(F.sum("size")).first()[0] or 0
    return BlockStore(
        blocks_df,
        max(
            2 * get_shuffle_partitions(docs.sparkSession), total_bytes // _BUCKET_BYTES
        ),
    )


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def bundle_by_key(
    key: str, keys: np.ndarray, constants: dict[str, int], **columns: np.ndarray
) -> pa.Table:
    """Group records into one row of lists per key, several times cheaper than a row per record."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts, _ = arrays.find_runs(keys[order])
    offsets = np.append(starts, len(keys))
    return pa.table(
        {key: keys[order[starts]].astype(np.int64)}
        | {name: np.full(len(starts), value) for name, value in constants.items()}
        | {
            name: make_list_array(offsets, values[order])
            for name, values in columns.items()
        }
    )


def get_source_blocks(bundles: pa.Table) -> np.ndarray:
    """Return each row's ``block`` ID, repeated once per element of its ``position`` list."""
    sizes = pc.list_value_length(bundles["position"])
    return np.repeat(bundles["block"].to_numpy(), sizes.to_numpy())


def merge_spans_by_text(
    text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge a block's spans without crossing text boundaries.

    Returns the coverage mask, the covered length per text, and spans relative to each text's start.
    """
    # Insert a one-position gap between texts so that spans in adjacent texts are not merged.
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    starts, ends = arrays.merge_spans(starts + text_idx, ends + text_idx)
    span_offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    text_idx = np.repeat(np.arange(len(text_offsets) - 1), np.diff(span_offsets))
    starts, ends = starts - text_idx, ends - text_idx
    relative_bounds = [starts - text_offsets[text_idx], ends - text_offsets[text_idx]]
    spans = make_list_array(
        span_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    )
    covered_lengths = np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets])
    return arrays.spans_to_mask(text_offsets[-1], starts, ends), covered_lengths, spans


class CandidateRuns(NamedTuple):
    """Runs of consecutive candidate windows, with their routing keys and salt counts (lanes)."""

    starts: np.ndarray
    lengths: np.ndarray
    routes: np.ndarray
    lanes: np.ndarray


class AnchorScheme(NamedTuple):
    """A minimiser scheme for windows of ``window`` units, using n-grams of ``gram`` units.

    ``units`` tokenises texts, returning the integer units and the offsets of each text.
    A routing key receives at most about ``route_units`` units, or that many per salt value (lane).
    Unless ``within_texts`` is set, an anchor found in only one text does not count as repeated.
    """

    units: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    route_units: int = 1 << 22
    within_texts: bool = True

    def shared(self, blocks: BlockStore) -> DataFrame:
        """Return the anchors in each block that occur more than once in the whole corpus.

        Counts are pre-aggregated within blocks, so a hot anchor shuffles one record per block.
        Hash collisions merge anchors, which can cause false positives but no false negatives.
        """
        num_buckets = blocks.buckets

        def count_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(
                    batch["block"].to_pylist(), batch["documents"]
                ):
                    units, text_offsets = self.units(
                        Texts.of(_deserialize_batch(payload)["text"])
                    )
                    starts, _, hashes, counts = self._runs(units, text_offsets)
                    unique_hashes, first_idx, codes = _factorize(hashes)
                    if not self.within_texts:
                        text_idx = np.searchsorted(text_offsets, starts, "right")
                        counts[text_idx == text_idx[first_idx[codes]]] = 0
                        counts[first_idx] = 1
                    yield from bundle_by_key(
                        "bucket",
                        arrays.mix(unique_hashes) % np.uint64(num_buckets),
                        {"block": block},
                        check=unique_hashes.astype(np.int32),
                        position=starts[first_idx].astype(np.int32),
                        count=np.bincount(codes, counts).astype(np.int32),
                    ).to_batches()

        counts_df = blocks.table.mapInArrow(count_anchors, _REPORTS_SCHEMA)
        return counts_df.groupBy("bucket").applyInArrow(
            lambda rows: self._reply(rows), _REPLIES_SCHEMA
        )

    def _reply(self, bundles: pa.Table) -> pa.Table:
        """Derive each repeated anchor's routing key from its first occurrence to co-locate passages."""
        bundles = bundles.sort_by("block")
        blocks = get_source_blocks(bundles)
        positions = flatten_lists(bundles["position"])
        _, first_idx, codes = _factorize(flatten_lists(bundles["check"]))
        totals = np.bincount(codes, flatten_lists(bundles["count"]))[codes]
        repeated_idx = np.flatnonzero(totals > 1)
        totals = totals[repeated_idx]
        first_idx = first_idx[codes[repeated_idx]]
        # Limit skew: the more copies a passage has, the shorter the range each routing key covers.
        range_bits = (
            np.log2(self.route_units / totals).clip(0, _STRETCH_BITS).astype(np.int32)
        )
        routes = arrays.hash_rows(
            blocks[first_idx], positions[first_idx] >> range_bits, range_bits
        )
        salt_counts = np.ceil(totals * self.window / self.route_units).astype(np.int32)
        columns = {
            "position": positions[repeated_idx],
            "route": routes.view(np.int64),
            "lanes": salt_counts,
        }
        return bundle_by_key("block", blocks[repeated_idx], {}, **columns)

    def shared_runs(
        self, units: np.ndarray, text_offsets: np.ndarray, anchor_rows: pa.Table
    ) -> CandidateRuns:
        """Return the runs of windows whose anchors appear in the block's rows from :meth:`shared`."""
        starts, lengths, hashes, _ = self._runs(units, text_offsets)
        unique_hashes, _, codes = _factorize(hashes)
        positions = flatten_lists(anchor_rows["position"])
        anchor_idx = np.full(len(unique_hashes), -1)
        anchor_idx[codes[np.searchsorted(starts, positions)]] = np.arange(
            len(positions)
        )
        run_idx = np.flatnonzero(anchor_idx[codes] >= 0)
        routes, salt_counts = (
            flatten_lists(anchor_rows[name])[anchor_idx[codes[run_idx]]]
            for name in ("route", "lanes")
        )
        return CandidateRuns(starts[run_idx], lengths[run_idx], routes, salt_counts)

    def _runs(self, units: np.ndarray, text_offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, length, anchor hash and anchor count of each run of windows."""
        start_limits = np.maximum(text_offsets[1:] - self.window + 1, text_offsets[:-1])
        in_one_text = arrays.spans_to_mask(len(units), text_offsets[:-1], start_limits)
        index_mask, chunk_runs = np.uint64(0xFFFFFFFF), []
        for offset in range(0, len(units) + 1, arrays.CHUNK_SIZE):
            chunk = units[offset : offset + arrays.CHUNK_SIZE + self.window - 1]
            gram_hashes = arrays.sliding_hashes(chunk, self.gram)
            indexed_hashes = gram_hashes & ~index_mask | np.arange(
                len(gram_hashes), dtype=np.uint64
            )
            minima = arrays.sliding_min(indexed_hashes, self.window - self.gram + 1)
            starts, lengths = arrays.find_runs(
                minima, in_one_text[offset : offset + len(minima)]
            )
            hashes, is_valid = (
                gram_hashes[minima[starts] & index_mask],
                in_one_text[offset + starts],
            )
            first_idx, counts = arrays.find_runs(hashes, is_valid)
            merged = (
                offset + starts[first_idx],
                np.add.reduceat(lengths, first_idx),
                hashes[first_idx],
                counts,
            )
            chunk_runs.append([column[is_valid[first_idx]] for column in merged])
        return [np.concatenate(column) for column in zip(*chunk_runs)]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique values in order of appearance, their first indices, and each input's code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        encoded.dictionary.to_numpy(),
        arrays.find_runs(np.maximum.accumulate(codes))[0],
        codes,
    )
