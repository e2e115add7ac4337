"""Byte-level prediction by partial matching (PPM): escape method C, exclusion, static counts.

A gram is a byte and its context (the preceding bytes) packed into one integer, with the predicted
byte least significant. Dropping the most significant byte gives the parent in the context tree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardline.llm.arrays import unpack_string_array, lookup_sorted, find_run_offsets

MAX_ORDER = 6
# Pads the context before the start of a text. This byte never occurs in UTF-8.
START_SYMBOL = 0xFF


def extract_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its `order` preceding bytes, and the text offsets."""
    data, offsets = unpack_string_array(texts)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = data
        data = np.roll(data, 1)
        data[text_starts] = START_SYMBOL
    return packed.view("<i8").ravel(), offsets


def truncate_grams(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (1 << 8 * (order + 1)) - 1


@dataclass(frozen=True)
class _ContextLevel:
    """Context and gram statistics for a single model order."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Escape count per context: the number of distinct bytes seen in it.
    escapes: np.ndarray
    # Total count of those bytes in the parent context, where they are excluded after an escape.
    ruled_out: np.ndarray


class ContextTree:
    """Gram counts for all orders. The input must include every gram's lower-order suffixes."""

    def __init__(self, orders: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            level_idx = np.flatnonzero(orders == order)
            level_idx = level_idx[np.argsort(grams[level_idx])]
            self.levels.append(self._level(order, grams[level_idx], counts[level_idx]))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's predicted byte, including escapes."""
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams), np.int64)
        pending_idx = np.arange(len(grams))
        for order, level in reversed(list(enumerate(self.levels))):
            truncated = truncate_grams(grams[pending_idx], order)
            has_context, context_idx = lookup_sorted(level.contexts, truncated >> 8)
            is_seen, gram_idx = lookup_sorted(level.grams, truncated)
            active_idx = pending_idx[has_context]
            weights = level.escapes[context_idx]
            total_weights = (
                level.totals[context_idx] + weights - excluded_counts[active_idx]
            )
            weights[is_seen[has_context]] = level.counts[gram_idx]
            bits[active_idx] += np.log2(total_weights / weights)
            excluded_counts[active_idx] = level.ruled_out[context_idx]
            pending_idx = pending_idx[~is_seen]
        bits[pending_idx] += np.log2(256 - len(self.levels[0].grams))
        return bits

    def _level(
        self, order: int, grams: np.ndarray, counts: np.ndarray
    ) -> _ContextLevel:
        parent_counts = np.zeros_like(counts)
        if order:
            parent = self.levels[order - 1]
            parent_counts = parent.counts[
                np.searchsorted(parent.grams, truncate_grams(grams, order - 1))
            ]
        offsets = find_run_offsets(grams >> 8)
        totals, excluded_counts = (
            np.add.reduceat(values, offsets[:-1]) for values in (counts, parent_counts)
        )
        return _ContextLevel(
            grams,
            counts,
            grams[offsets[:-1]] >> 8,
            totals,
            np.diff(offsets),
            excluded_counts,
        )
