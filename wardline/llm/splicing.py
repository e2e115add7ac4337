"""Merge the tokens of adjacent text segments into the tokenization of the full text.

A split can change tokens on both sides, so a window around the boundary is re-encoded. The
window's own edges have the same problem, so it is spliced in only once it exactly matches a run
of the segment's tokens on each side, and is doubled until it does. This is sufficient because a
sequence is a text's BPE encoding if and only if each adjacent pair is the encoding of its own text.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Code points on each side of a boundary. Must exceed the length of the longest special token.
INITIAL_WINDOW_SIZE = 64
# BPE itself needs only one matching token. The rest cover the pre-tokenizer's lookahead.
MIN_MATCHING_TOKENS = 4

Encode = Callable[[list[str]], list[np.ndarray]]


class EncodedSegment(NamedTuple):
    text: str
    ids: np.ndarray


def merge_segments(
    segments: Sequence[EncodedSegment], encode: Encode
) -> EncodedSegment:
    """Recursively merge one or more independently encoded segments in pairs."""
    if len(segments) == 1:
        return segments[0]
    middle = len(segments) // 2
    left = merge_segments(segments[:middle], encode)
    right = merge_segments(segments[middle:], encode)
    window_size = INITIAL_WINDOW_SIZE
    while (ids := _try_splice(left, right, window_size, encode)) is None:
        window_size *= 2
    return EncodedSegment(left.text + right.text, ids)


def _try_splice(
    left: EncodedSegment, right: EncodedSegment, window_size: int, encode: Encode
) -> np.ndarray | None:
    """Return the merged token ids, or None if the window is too small to splice safely."""
    suffix = left.text[-window_size:]
    prefix = right.text[:window_size]
    suffix_ids, prefix_ids, window_ids = encode([suffix, prefix, suffix + prefix])
    head = tail = 0
    if len(suffix) < len(left.text):
        head = _find_sync_offset(
            left.ids, EncodedSegment(suffix, suffix_ids), window_ids
        )
    if len(prefix) < len(right.text):
        tail = _find_sync_offset(
            right.ids[::-1], EncodedSegment(prefix, prefix_ids[::-1]), window_ids[::-1]
        )
    if head is None or tail is None or head + tail > len(window_ids):
        return None
    left_ids = left.ids[: len(left.ids) - len(suffix_ids) + head]
    right_ids = right.ids[len(prefix_ids) - tail :]
    return np.concatenate(
        [left_ids, window_ids[head : len(window_ids) - tail], right_ids]
    )


def _find_sync_offset(
    segment_ids: np.ndarray, overlap: EncodedSegment, window_ids: np.ndarray
) -> int | None:
    """Return the number of leading window tokens needed to sync with the segment, or None.

    `overlap` is both the end of the segment and the start of the window. Its tokens align with the
    segment from the end and with the window from the start, so no character offsets are needed.
    """
    if all(map(unicodedata.combining, overlap.text)):
        # Normalization could move a combining mark past all of these, to a letter outside the window.
        return None
    sync_offset = (
        len(overlap.ids)
        - _common_prefix_length(overlap.ids[::-1], segment_ids[::-1])
        + MIN_MATCHING_TOKENS
    )
    return (
        sync_offset
        if sync_offset <= _common_prefix_length(overlap.ids, window_ids)
        else None
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
