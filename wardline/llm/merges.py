"""Vectorized byte-level BPE merges over batches of words.

Words with the same number of symbols form the rows of a matrix. Each step merges the
highest-priority pair in every row, then stacks the results with the words that are one symbol
shorter. A row is finished when it has no mergeable pair.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from wardline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unpack_string_array,
    concat_ranges,
)

_NO_MERGE = np.iinfo(np.uint32).max


def build_byte_symbols(suffix: str = "") -> list[str]:
    """Return each byte's symbol: its Latin-1 character if visible, otherwise one from U+0100 up."""
    latin1_chars = map(chr, range(256))
    fallback_chars = map(chr, range(256, 512))
    symbols = (
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    )
    return [symbol + suffix for symbol in symbols]


class MergeTable:
    """A vocabulary's BPE `merges` in priority order. `suffix` marks the last symbol of a word."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        def lookup_ids(tokens) -> np.ndarray:
            return np.array([vocabulary[token] for token in tokens], np.int32)

        self.inner_ids = lookup_ids(build_byte_symbols())
        self.last_ids = lookup_ids(build_byte_symbols(suffix))
        self.pairs = pd.Index(
            _pack_pair_keys(
                *(lookup_ids(pair[side] for pair in merges) for side in (0, 1))
            )
        )
        self.merged_ids = lookup_ids(map("".join, merges))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token IDs. Runtime is quadratic in word length."""
        data, offsets = unpack_string_array(words)
        lengths = np.diff(offsets)
        ids = self.inner_ids[data]
        ids[offsets[1:] - 1] = self.last_ids[data[offsets[1:] - 1]]

        max_length = lengths.max(initial=1)
        n_tokens = np.ones_like(lengths)
        word_indices = np.zeros(0, np.intp)
        symbols = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length - 1), np.uint32)
        for width in range(max_length, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = ids[offsets[new_indices, None] + np.arange(width)]
            word_indices = np.append(word_indices, new_indices)
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_positions)), merge_positions] == _NO_MERGE
            ids[offsets[word_indices[done], None] + np.arange(width)] = symbols[done]
            n_tokens[word_indices[done]] = width
            word_indices = word_indices[~done]
            symbols, ranks = self._merge(
                symbols[~done], ranks[~done], merge_positions[~done]
            )
        ids[offsets[word_indices]] = symbols[:, 0]
        return to_list_array(
            ids[concat_ranges(offsets[:-1], n_tokens)], lengths_to_offsets(n_tokens)
        )

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at each row's given position and recompute the two adjacent pair ranks."""
        rows = np.arange(len(positions))
        symbols[rows, positions + 1] = self.merged_ids[ranks[rows, positions]]
        symbols = _delete_per_row(symbols, positions)
        ranks = _delete_per_row(ranks, positions)
        for adjacent_positions in (positions - 1, positions):
            valid_rows = np.flatnonzero(
                (adjacent_positions >= 0) & (adjacent_positions < ranks.shape[1])
            )
            left = adjacent_positions[valid_rows]
            ranks[valid_rows, left] = self._ranks(
                symbols[valid_rows, left], symbols[valid_rows, left + 1]
            )
        return symbols, ranks

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unknown pairs get -1, which wraps around to `_NO_MERGE`."""
        indices = self.pairs.get_indexer(_pack_pair_keys(left_ids, right_ids).ravel())
        return indices.astype(np.uint32).reshape(left_ids.shape)


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _delete_per_row(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a copy of `matrix` with the element at `positions[i]` removed from each row `i`."""
    keep_mask = np.ones(matrix.shape, bool)
    keep_mask[np.arange(len(positions)), positions] = False
    return matrix[keep_mask].reshape(len(matrix), matrix.shape[1] - 1)
