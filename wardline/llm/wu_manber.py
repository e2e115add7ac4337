"""Wu-Manber multi-pattern search for fixed-length patterns in an integer sequence."""

import numpy as np

from wardline.llm.arrays import concat_ranges
from wardline.llm.hashing import mix_bits

BLOCK_LENGTH = 3
# The text is split into lanes with one cursor each, so the scan can be vectorized across lanes.
LANE_LENGTH = 256


class WuManber:
    """Matcher for the patterns `source[start:start + length]`, indexed by position in `starts`."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int):
        self.source, self.length = source, length
        self.block = min(BLOCK_LENGTH, (length + 1) // 2)
        self.slot_bits = max(12, (8 * len(starts)).bit_length())

        # Shift table: how far a window can advance, given its last block, without missing a match.
        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self.shifts[self._slots(source, starts + offset)] = max_shift - 1 - offset

        # Sort by key to form the buckets, then deduplicate adjacent identical patterns.
        keys = self._bucket_keys(source, starts)
        self.patterns = np.argsort(keys, kind="stable")
        sorted_starts = starts[self.patterns]
        is_first = np.append(
            True, ~self._equal(source, sorted_starts[1:], sorted_starts[:-1])
        )
        self.keys = keys[self.patterns[is_first]]
        self.starts = sorted_starts[is_first]
        self.bounds = np.flatnonzero(np.append(is_first, True))

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and deduplicated pattern ID of every match, including overlaps."""
        candidates = self._stops(text)
        keys = self._bucket_keys(text, candidates)
        first_hit = np.searchsorted(self.keys, keys)
        n_hits = np.searchsorted(self.keys, keys, "right") - first_hit
        positions = np.repeat(candidates, n_hits)
        pattern_ids = concat_ranges(first_hit, n_hits)
        is_match = self._equal(text, positions, self.starts[pattern_ids])
        return positions[is_match], pattern_ids[is_match]

    def patterns_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the original pattern indices for deduplicated IDs, and the count per ID."""
        counts = self.bounds[pattern_ids + 1] - self.bounds[pattern_ids]
        return self.patterns[concat_ranges(self.bounds[pattern_ids], counts)], counts

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, i.e. those with a shift of 0."""
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, LANE_LENGTH)
        ends = np.minimum(cursors + LANE_LENGTH, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(text, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _slots(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash(text, starts, self.block) >> 64 - self.slot_bits

    def _bucket_keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by last-block hash and sort by prefix hash within a bucket."""
        prefix_length = self.length - self.block
        suffix = self._slots(text, starts + prefix_length)
        return (
            suffix << 64 - self.slot_bits
            | _hash(text, starts, prefix_length) >> self.slot_bits
        )

    def _equal(
        self, text: np.ndarray, positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(positions), bool)
        for offset in range(self.length):
            is_equal &= text[positions + offset] == self.source[starts + offset]
        return is_equal


def _hash(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix_bits(hashes ^ text[starts + offset].astype(np.uint64))
    return hashes
