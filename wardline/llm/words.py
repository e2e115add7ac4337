"""Split batches of texts into words."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import unpack_string_array
from wardline.llm.hashing import hash_bytes

# Byte translation tables that normalize text before it is split on ASCII whitespace.
# Only ASCII characters are lowercased or treated as separators.
PRESERVE_CASE = bytes(range(256))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_ALPHANUMERIC = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", LOWER_CASE)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts; text `i` spans `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        data, offsets = unpack_string_array(self.values)
        return hash_bytes(data, offsets[:-1], np.diff(offsets))

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct words and each word's index into that list."""
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return unique_words, encoded.indices.to_numpy()

    def numbers(self, vocabulary: dict[str, int]) -> np.ndarray:
        """Return each word's vocabulary id, or -1 if it is out of vocabulary."""
        unique_words, inverse = self.distinct()
        return np.array([vocabulary.get(word, -1) for word in unique_words], np.int32)[
            inverse
        ]


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Split texts into words after applying a byte translation `table`. Texts must not be null."""
    data, offsets = unpack_string_array(texts)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(table))
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))
