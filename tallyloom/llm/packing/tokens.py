"""Tokenise documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyloom.llm.common.arrays import lengths_to_offsets, concat_ranges
from tallyloom.llm.common.batches import Texts, split_batches_by_size
from tallyloom.llm.common.documents import document_id, document_text
from tallyloom.sources.filesystem import read_small_file

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 512


def default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE tokenizer in the local ``TOKENIZER_DIR`` directory."""
    return "file://" + os.path.abspath(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every piece after a document's first has exactly
    ``capacity`` tokens. Null or empty text produces only ``end_id``. Duplicate rows are tokenised
    independently, and a null ``doc_id`` is preserved. ``tokenizer_path`` points to a JSON file in
    the ``tokenizers`` library's format.
    """
    spark = docs.sparkSession
    config_json = read_small_file(spark, tokenizer_path or default_tokenizer_path())
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The broadcast size is bounded by the vocabulary size.
    broadcast = spark.sparkContext.broadcast(
        (tokenizer, _token_sizes(json.loads(config_json)))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _CachingTokenizer(*broadcast.value)
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(Texts.of(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            end = doc_lengths[row] - (n_pieces[row] - 1 - piece) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": _token_ids_to_binary(ids, lengths_to_offsets(length)),
                }
            )

    return docs.select(document_id(), document_text()).mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return each token's size in bytes, or None if word-by-word tokenisation is unsafe.

    It is safe for plain byte-level BPE, where no token spans a word and the space after it.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    size_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    size_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    sizes = np.zeros(max(size_by_id) + 1, dtype=np.int64)
    sizes[list(size_by_id)] = list(size_by_id.values())
    return sizes


def _token_ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(ids.view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize).to_arrow()


class _CachingTokenizer:
    """Batch tokenizer that caches token ids per word when the tokenizer config allows it."""

    def __init__(self, tokenizer: Tokenizer, token_sizes: np.ndarray | None):
        self._tokenizer = tokenizer
        self._token_sizes = token_sizes
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._token_sizes is None:
            chunks = [self._call(text) for text in _decode_strings(texts.to_arrow())]
            return np.concatenate(chunks), lengths_to_offsets(
                [len(chunk) for chunk in chunks]
            )

        word_offsets = _find_word_boundaries(texts)
        all_words = pa.concat_arrays(
            [self._words, Texts(texts.data, word_offsets).to_arrow()]
        )
        all_words = all_words.dictionary_encode()
        words = all_words.dictionary
        word_indices = all_words.indices[len(self._words) :]
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words[len(self._words) :])]
        )
        # Frequent words tend to appear early, so cache the first words seen.
        self._words, self._word_ids = (
            words[:_WORD_CACHE_SIZE],
            word_ids[:_WORD_CACHE_SIZE],
        )
        ids = Texts.of(word_ids.take(word_indices))
        return (
            ids.data.view(_TOKEN_ID_DTYPE),
            ids.bounds[np.searchsorted(word_offsets, texts.bounds)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = [
            self._call(_decode_strings(words[start : start + _WORDS_PER_CALL]))
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, _TOKEN_ID_DTYPE), *chunks])
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return _token_ids_to_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), word_offsets),
        )

    def _call(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, dtype=_TOKEN_ID_DTYPE)


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in column.to_numpy(zero_copy_only=False)
    ]


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets of text boundaries and of spaces or newlines after known non-whitespace."""
    data = texts.data
    is_non_space = data - np.uint8(0x21) < 0x5E
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    is_non_space[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_non_space[:-1] & ((data[1:] == 32) | (data[1:] == 10))
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
