"""Similarity digests built from a text's statistically improbable features.

Each sliding byte window gets an entropy score, and scores are ranked by their rarity in a corpus.
Each winnowing window (a run of consecutive byte windows) votes for its rarest member. Byte windows
with enough votes become features and are inserted in order into a sequence of small Bloom filters.
Digests are compared by how many bits their filters share beyond the overlap expected by chance.
"""

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.arrays import lengths_to_offsets, unpack_string_array, concat_ranges
from wardline.llm.hashing import hash_bytes, mix_bits
from wardline.llm.tasks import map_chunks, null_to_empty, apply_text_udf

WINDOW_BYTES = 32
# Must be a power of two, and at most `WINDOW_BYTES` so windows from two texts are never compared.
WINNOWING_WINDOW = 32
MIN_VOTES = 8
MAX_SCORE = 1000

ADDRESS_BITS = 11
FILTER_BITS = 1 << ADDRESS_BITS
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Bit overlap counts only when it is at least this many standard deviations above chance.
MIN_DEVIATIONS = 4

# Scoring makes many passes over its arrays, so they should fit in the CPU cache.
_CHUNK_BYTES = 1 << 17

# Decrease in a window's score from adding a byte that already occurs n times in the window.
_N_LOG_N = np.array([n * math.log(max(n, 1)) for n in range(WINDOW_BYTES + 1)])
_ENTROPY_STEPS = np.diff(np.rint(MAX_SCORE * _N_LOG_N / _N_LOG_N[-1])).astype(np.int16)


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy scores by frequency across all windows in the corpus, with 0 for the rarest.

    Ties are broken by ascending score, which also defines the order for an empty corpus.
    Digests are only comparable if built with the same ranks, so store the ranks with the digests.
    """

    def count_scores(batches):
        counts = np.zeros(MAX_SCORE + 2, np.int64)
        for batch in batches:
            counts += np.bincount(
                compute_entropy_scores(*unpack_string_array(batch["text"])),
                minlength=len(counts),
            )
        yield pa.record_batch({"score": np.arange(len(counts)), "n": counts})

    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = map_chunks(texts, count_scores, "score long, n long", _CHUNK_BYTES)
    totals = dict(partial_counts.groupBy("score").agg(F.sum("n")).collect())
    counts = [totals.get(score, 0) for score in range(MAX_SCORE + 1)]
    return np.argsort(np.argsort(counts, kind="stable"))


def fingerprint(text: Column | str, rarity_ranks: np.ndarray) -> Column:
    """Compute a Base64 digest of the full text, determined only by the text and the ranks.

    The digest grows by one filter per roughly 4 KB of text. Text shorter than one window is
    treated as a single feature, and null or empty text produces an empty digest.
    """
    return apply_text_udf(
        text,
        lambda texts: _compute_digests(texts, rarity_ranks),
        "string",
        _CHUNK_BYTES,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of the larger digest's features contained in the other.

    Identical digests score 1, and an empty digest scores 0 against any non-empty digest.
    Null is treated as empty.
    """

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left_digests, right_digests in batches:
            yield pa.array(
                map(
                    _digest_similarity,
                    left_digests.to_pylist(),
                    right_digests.to_pylist(),
                ),
                pa.float64(),
            )

    return arrow_udf(compare, "double")(left, right)


def compute_entropy_scores(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the entropy score of the window starting at each byte.

    Windows that extend past the end of their text score `MAX_SCORE + 1`. The rolling score uses
    integer arithmetic, so identical windows get the same score regardless of position.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    deltas = _ENTROPY_STEPS.take(matches_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_STEPS.take(matches_after[:-WINDOW_BYTES])
    scores = np.roll(MAX_SCORE - np.cumsum(deltas, dtype=np.int16), 1 - WINDOW_BYTES)
    n_incomplete = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    scores[concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = MAX_SCORE + 1
    return scores


def _select_feature_offsets(scores: np.ndarray, rarity_ranks: np.ndarray) -> np.ndarray:
    """Return offsets ranked rarest in at least `MIN_VOTES` winnowing windows (leftmost on ties)."""
    sentinel = len(rarity_ranks) << 32
    sort_keys = np.append(rarity_ranks << 32, sentinel).take(scores) | np.arange(
        len(scores)
    )
    rolling_min = np.pad(sort_keys, WINNOWING_WINDOW - 1, constant_values=sentinel)
    for step in range(WINNOWING_WINDOW.bit_length() - 1):
        rolling_min = np.minimum(rolling_min[: -(1 << step)], rolling_min[1 << step :])
    votes = np.bincount(rolling_min[rolling_min < sentinel] & 0xFFFFFFFF)
    return np.flatnonzero(votes >= MIN_VOTES)


def _compute_digests(texts: pa.Array, rarity_ranks: np.ndarray) -> pa.Array:
    data, offsets = unpack_string_array(texts)
    sizes = np.diff(offsets)
    short_text_starts = offsets[:-1][(sizes > 0) & (sizes < WINDOW_BYTES)]
    starts = np.sort(
        np.append(
            _select_feature_offsets(
                compute_entropy_scores(data, offsets), rarity_ranks
            ),
            short_text_starts,
        )
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    features = hash_bytes(data, starts, np.minimum(sizes[text_indices], WINDOW_BYTES))
    unique_indices = np.sort(
        np.unique(features + mix_bits(text_indices), return_index=True)[1]
    )
    features = features[unique_indices]
    text_indices = text_indices[unique_indices]

    n_features = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices]
        + concat_ranges(0, n_features) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for hash_idx in range(BITS_PER_FEATURE):
        bits[filter_indices, (features >> hash_idx * ADDRESS_BITS) % FILTER_BITS] = True
    digests = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    return pa.array(
        [base64.b64encode(digest.tobytes()) for digest in digests], pa.string()
    )


def _digest_similarity(left: str | None, right: str | None) -> float:
    left_filters = _decode_bloom_filters(left)
    right_filters = _decode_bloom_filters(right)
    if left_filters == right_filters:
        return 1.0
    if not left_filters or not right_filters:
        return 0.0
    return min(
        _weighted_containment(left_filters, right_filters),
        _weighted_containment(right_filters, left_filters),
    )


def _decode_bloom_filters(digest: str | None) -> list[int]:
    decoded = base64.b64decode(digest or "")
    size = FILTER_BITS // 8
    return [
        int.from_bytes(decoded[start : start + size])
        for start in range(0, len(decoded), size)
    ]


def _weighted_containment(
    source_filters: list[int], target_filters: list[int]
) -> float:
    """Average each source filter's overlap with its best target, weighted by set bit count."""
    weighted_sum = sum(
        source.bit_count()
        * max(_filter_overlap(source, target) for target in target_filters)
        for source in source_filters
    )
    return weighted_sum / sum(source.bit_count() for source in source_filters)


def _filter_overlap(source: int, target: int) -> float:
    """Score how many `source` bits are set in `target`, from 0 (chance level) to 1 (all)."""
    n_source_bits = source.bit_count()
    density = target.bit_count() / FILTER_BITS
    expected = n_source_bits * density
    excess = (source & target).bit_count() - expected
    if excess < max(
        BITS_PER_FEATURE / 2, MIN_DEVIATIONS * math.sqrt(expected * (1 - density))
    ):
        return 0.0
    return excess / (n_source_bits - expected)
