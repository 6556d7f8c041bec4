"""Tokenise a batch of texts and extract word-shape features for each token."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import Texts

# A word shape has one bit per character class. Non-ASCII bytes count as lowercase.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "@",
    ".",
    "-",
    "/:",
    "+()",
)
_CHAR_CLASS_BITS = np.array(
    [
        sum((chr(byte) in chars) << bit for bit, chars in enumerate(_CHAR_CLASSES))
        for byte in range(128)
    ]
    + [1] * 128,
    dtype=np.uint8,
)
_CHAR_CLASS_IDS = np.array(
    [int(bits).bit_length() for bits in _CHAR_CLASS_BITS], dtype=np.int32
)
_IS_CORE_BYTE = (_CHAR_CLASS_BITS & 0b111 > 0) | (_CHAR_CLASS_BITS >> 7 > 0)
_TRAILING_PUNCTUATION_IDS = np.array(
    [",.:".find(chr(byte)) + 2 for byte in range(256)], dtype=np.int32
)
_MOST_TRIMMED, _LONGEST = 4, 31

# Maps each attribute to the relative token positions at which it is used as a feature.
FEATURE_TEMPLATES = {
    "shape": (-2, -1, 0, 1, 2),
    "size": (-1, 0, 1),
    "ending": (-1, 0),
    "word": (-2, -1, 0, 1),
}


class Tokens(NamedTuple):
    """Byte spans of words with surrounding punctuation trimmed. Each line is one sequence."""

    starts: np.ndarray
    ends: np.ndarray
    line_bounds: np.ndarray
    hashes: np.ndarray
    attributes: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Tokenise the texts and compute each token's attributes."""
        words = texts.words()
        data = np.append(texts.data, np.uint8(32))
        line_starts = np.searchsorted(words.starts, np.flatnonzero(data == 10))
        starts = words.starts.copy()
        ends = words.ends.copy()
        for boundary, step, byte_offset in ((starts, 1, 0), (ends, -1, -1)):
            to_trim = np.flatnonzero(
                ~_IS_CORE_BYTE.take(data.take(boundary + byte_offset))
            )
            for _ in range(_MOST_TRIMMED):
                to_trim = to_trim[ends[to_trim] - starts[to_trim] > 1]
                boundary[to_trim] += step
                to_trim = to_trim[~_IS_CORE_BYTE[data[boundary[to_trim] + byte_offset]]]

        bits = _CHAR_CLASS_BITS.take(data)
        for left, right in ((words.starts, starts), (ends, words.ends)):
            trimmed = np.flatnonzero(right > left)
            bits[
                arrays.concat_ranges(left[trimmed], right[trimmed] - left[trimmed])
            ] = 0
        class_masks = np.bitwise_or.reduceat(bits, starts).astype(np.int32)
        first_class = _CHAR_CLASS_IDS.take(data.take(starts))
        attributes = {
            "shape": first_class << 8 | class_masks,
            "size": np.minimum(ends - starts, _LONGEST).astype(np.int32) << 8
            | class_masks,
            "ending": first_class << 3
            | _TRAILING_PUNCTUATION_IDS.take(data.take(ends)) * (ends < words.ends),
        }
        hashes = arrays.hash_slices(texts.lower_ascii().data, starts, ends - starts)
        return cls(
            starts, ends, np.union1d(words.bounds, line_starts), hashes, attributes
        )

    def features(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-token values for each feature template, with 0 for positions outside a line."""
        word_ids = pc.index_in(self.hashes, pa.array(vocabulary)).fill_null(
            len(vocabulary)
        )
        attributes = self.attributes | {"word": word_ids.to_numpy()}
        line_lengths = np.diff(self.line_bounds)
        for name, offsets in FEATURE_TEMPLATES.items():
            values = attributes[name].astype(np.intp) + 1
            for offset in offsets:
                shifted = np.roll(values, -offset)
                padding = np.minimum(line_lengths, abs(offset))
                pad_starts = (
                    self.line_bounds[:-1]
                    if offset < 0
                    else self.line_bounds[1:] - padding
                )
                shifted[arrays.concat_ranges(pad_starts, padding)] = 0
                yield shifted
