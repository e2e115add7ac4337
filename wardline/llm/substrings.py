"""Exact substring deduplication across a corpus, using difference-cover anchors.

A difference cover is a set of residues whose differences yield every residue modulo its period.
For any two copies of a passage, some shift smaller than the period therefore puts both on the
cover. Only short anchors at cover positions need to be hashed and counted, since two identical
windows always share one at the same offset. Shared anchors are then extended in both directions
to the windows that contain them, and only those candidates are compared across the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from wardline.llm.arrays import (
    to_list_array,
    spans_to_mask,
    unpack_list_array,
    list_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from wardline.llm.hashing import hash_sequences, mix_bits
from wardline.llm.shuffles import (
    BUCKETED_SCHEMA,
    DOC_KEY,
    compute_num_buckets,
    group_by_bucket,
    assign_doc_keys,
    match_within_buckets,
    staged,
)
from wardline.llm.tasks import Batches, map_chunks
from wardline.llm.words import PRESERVE_CASE, Words, split_words

WINDOW_WORDS = 20
# Shorter anchors would often match by chance.
MIN_ANCHOR_WORDS = 8

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_BYTES_PER_WORD = 6
# Sentinel key for entries already flagged as duplicates on the map side. All other keys are odd.
_RESOLVED = 0


def remove_duplicate_substrings(
    docs_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed` and `kept`.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it is part of
    `window` consecutive words that also occur earlier: in a document with a smaller id, or earlier
    in the same one. Windows are matched against the original input, so first occurrences are
    retained unless they overlap a duplicate. `kept` joins the remaining words with single spaces.

    Each input row produces one output row. Null or empty text has no words. Rows with a null id
    are excluded from matching. Rows with the same id and text count as one document, and other
    rows that share an id are ordered by a hash of their text. Empty input produces no rows.
    """
    cover = _Cover.for_window(window)
    texts = assign_doc_keys(docs_df)
    distinct_df = texts.distinct
    n_words = (
        distinct_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD

    n_anchors = n_words * len(DIFFERENCE_COVERS[cover.period]) // cover.period
    anchors_df = _find_duplicate_ngrams(
        distinct_df, cover.anchors, cover.anchor_words, n_anchors, with_first=True
    )
    windows_df = _find_duplicate_ngrams(
        distinct_df.join(anchors_df, DOC_KEY), cover.extend, window, n_words
    )
    return map_chunks(
        texts.rows.join(windows_df, DOC_KEY, "left"),
        partial(_remove_spans, window),
        "doc_id long, n_words long, n_removed long, kept string",
    )


@dataclass(frozen=True)
class _Cover:
    window: int
    period: int

    @staticmethod
    def for_window(window: int) -> "_Cover":
        if window < 1:
            raise ValueError("A window needs at least one word")
        max_period = max(1, window - MIN_ANCHOR_WORDS + 1)
        return _Cover(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words, batch: pa.RecordBatch) -> np.ndarray:
        """Return the start positions of all anchors in texts at least one window long."""
        n_starts = np.where(
            words.counts >= self.window, words.counts - self.anchor_words + 1, 0
        )
        cover_mask = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return concat_ranges(words.bounds[:-1], n_starts)[
            cover_mask[concat_ranges(0, n_starts) % self.period]
        ]

    def extend(self, words: Words, batch: pa.RecordBatch) -> np.ndarray:
        """Return the start positions of all windows containing an anchor in the batch's `places`."""
        positions, counts = unpack_list_array(batch["places"])
        text_idx = list_parent_indices(counts)
        text_starts = words.bounds[text_idx]
        text_ends = words.bounds[text_idx + 1]
        min_starts = text_starts + np.maximum(positions - self.period + 1, 0)
        max_starts = np.minimum(text_starts + positions, text_ends - self.window)
        return np.flatnonzero(
            spans_to_mask(min_starts, max_starts + 1, len(words.values))
        )


def _find_duplicate_ngrams(
    texts_df: DataFrame,
    get_starts: Callable[[Words, pa.RecordBatch], np.ndarray],
    ngram_size: int,
    n_entries: int,
    with_first: bool = False,
) -> DataFrame:
    """Return each document's duplicate n-gram positions (`places`) among those from `get_starts`.

    First occurrences are omitted unless `with_first` is set. Each chunk is deduplicated on the map
    side to limit skew, so an n-gram adds at most one entry per chunk to its bucket. The bucket and
    key come from independent hashes, and both must match.
    """
    n_buckets = compute_num_buckets(texts_df.sparkSession, n_entries)

    def bucket_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"], PRESERVE_CASE)
            starts = get_starts(words, batch)
            hashes = words.hashes()
            text_idx = words.text_of(starts)
            entries = {name: batch[name].to_numpy()[text_idx] for name in DOC_KEY}
            entries["place"] = (starts - words.bounds[text_idx]).astype(np.int32)
            key = hash_sequences(hashes, starts, ngram_size).view(np.int64) | 1
            is_shared, is_repeat = _flag_duplicates(key, **entries)

            unique_entries = {
                name: column[~is_repeat] for name, column in entries.items()
            }
            bucket_hashes = hash_sequences(
                hashes, starts[~is_repeat], ngram_size, seed=1
            )
            yield group_by_bucket(
                bucket_hashes, n_buckets, **unique_entries, key=key[~is_repeat]
            )
            is_resolved = is_shared if with_first else is_repeat
            resolved_entries = {
                name: column[is_resolved] for name, column in entries.items()
            }
            sentinel_keys = np.full(is_resolved.sum(), _RESOLVED)
            yield group_by_bucket(
                mix_bits(resolved_entries["doc_id"]),
                n_buckets,
                **resolved_entries,
                key=sentinel_keys,
            )

    def match_duplicates(
        bucket: int, doc_id, variant, place, key
    ) -> tuple[np.ndarray, np.ndarray]:
        is_shared, is_repeat = _flag_duplicates(key, doc_id, variant, place)
        return (key == _RESOLVED) | (is_shared if with_first else is_repeat), place

    bucketed_df = map_chunks(
        texts_df, bucket_ngrams, f"{BUCKETED_SCHEMA}, place array<int>, key array<long>"
    )
    return staged(
        match_within_buckets(
            bucketed_df, n_buckets, match_duplicates
        ).withColumnRenamed("answers", "places")
    )


def _flag_duplicates(key, doc_id, variant, place) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate keys: all occurrences, and all occurrences after the first."""
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    is_shared = (counts[inverse] > 1) & (key != _RESOLVED)
    shared_idx = np.flatnonzero(is_shared)
    shared_idx = shared_idx[
        np.lexsort([column[shared_idx] for column in (place, variant, doc_id, inverse)])
    ]
    is_repeat = is_shared.copy()
    is_repeat[shared_idx[find_run_offsets(inverse[shared_idx])[:-1]]] = False
    return is_shared, is_repeat


def _remove_spans(window: int, batches: Batches) -> Batches:
    for batch in batches:
        words = split_words(batch["text"], PRESERVE_CASE)
        positions, counts = unpack_list_array(batch["places"])
        starts = np.repeat(words.bounds[:-1], counts) + positions
        retained_idx = np.flatnonzero(
            ~spans_to_mask(starts, starts + window, len(words.values))
        )
        offsets = np.searchsorted(retained_idx, words.bounds)
        retained_words = to_list_array(
            words.values.take(retained_idx).cast(pa.string()), offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(offsets),
                "kept": pc.binary_join(retained_words, " "),
            }
        )
