"""Per-document n-gram sets, globally ordered by ascending document frequency.

N-grams are identified by 64-bit hashes until they are counted, and by their global rank after
that. N-grams that occur in only one document cannot contribute to an overlap and are not ranked.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from wardline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lookup_sorted,
    list_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from wardline.llm.hashing import hash_sequences, mix_bits
from wardline.llm.shuffles import (
    BUCKETED_SCHEMA,
    DOC_KEY,
    KeyedTexts,
    compute_num_buckets,
    group_by_bucket,
    match_within_buckets,
    staged,
)
from wardline.llm.tasks import (
    Batches,
    collect_top_by_weight,
    map_chunks,
    broadcast_model,
)
from wardline.llm.words import LOWER_CASE, split_words

# Sampling detects hot n-grams that would skew their bucket. They rank last, skip exact counting and
# are partitioned by document. Any order yields the same pairs, so sampling doesn't affect results.
PROBE_EVERY = 256
HOT_DOCUMENTS = 4096
MAX_HOT_NGRAMS = 2_000_000

# A rank packs the document frequency into the high bits and a serial number into this many low bits.
_SERIAL_BITS = 46
_MAX_COUNT = (1 << 63 - _SERIAL_BITS) - 1


@dataclass(frozen=True)
class NgramSets:
    """The sets of word `n`-grams for a collection of texts."""

    texts: KeyedTexts
    n: int

    def describe(self) -> DataFrame:
        """Return each row's key, its set's `size` and `digest`, and an n-gram sample (`probe`)."""
        n = self.n

        def summarize_batches(batches: Batches) -> Batches:
            for batch in batches:
                ngrams, sizes = compute_ngram_sets(batch["text"], n)
                offsets, doc_ids = (
                    lengths_to_offsets(sizes),
                    batch["doc_id"].fill_null(0).to_numpy(),
                )
                sample_idx = np.flatnonzero(
                    (ngrams ^ np.repeat(mix_bits(doc_ids), sizes)) % PROBE_EVERY == 0
                )
                digests = [
                    xxhash.xxh3_128_digest(ngram_set)
                    for ngram_set in np.split(ngrams, offsets[1:-1])
                ]
                samples = to_list_array(
                    ngrams[sample_idx].view(np.int64),
                    np.searchsorted(sample_idx, offsets),
                )
                columns = [batch["doc_id"], batch["variant"], sizes, digests, samples]
                yield pa.record_batch(
                    columns, ["doc_id", "variant", "size", "digest", "probe"]
                )

        schema = "doc_id long, variant int, size long, digest binary, probe array<long>"
        return staged(map_chunks(self.texts.rows, summarize_batches, schema))

    def shared_ranks(self, summary_df: DataFrame) -> DataFrame:
        """Return the key and shared n-gram `ranks` of each document that overlaps with another."""
        spark, n = summary_df.sparkSession, self.n
        n_buckets = compute_num_buckets(
            spark, summary_df.agg(F.sum("size")).first()[0] or 0
        )
        hot_bc = broadcast_model(spark, _HotNgrams(summary_df))

        def bucket_ngrams(batches: Batches) -> Batches:
            for batch in batches:
                ngrams, sizes = compute_ngram_sets(batch["text"], n)
                keys = {
                    name: np.repeat(batch[name].to_numpy(), sizes) for name in DOC_KEY
                }
                bucket_hashes = np.where(
                    lookup_sorted(hot_bc.value.ngrams, ngrams)[0],
                    mix_bits(keys["doc_id"]),
                    ngrams,
                )
                yield group_by_bucket(
                    bucket_hashes, n_buckets, **keys, ngram=ngrams.view(np.int64)
                )

        def rank_ngrams(
            bucket: int, doc_id, variant, ngram
        ) -> tuple[np.ndarray, np.ndarray]:
            _, inverse, counts = np.unique(
                ngram, return_inverse=True, return_counts=True
            )
            counts = np.minimum(counts, _MAX_COUNT - 1)
            ranks = (
                counts << _SERIAL_BITS | np.cumsum(counts > 1) * n_buckets + bucket
            )[inverse]
            is_hot, hot_idx = lookup_sorted(hot_bc.value.ngrams, ngram.view(np.uint64))
            ranks[is_hot] = hot_bc.value.ranks[hot_idx]
            return ranks >> _SERIAL_BITS > 1, ranks

        bucketed_df = map_chunks(
            self.texts.distinct, bucket_ngrams, f"{BUCKETED_SCHEMA}, ngram array<long>"
        )
        return match_within_buckets(
            bucketed_df, n_buckets, rank_ngrams
        ).withColumnRenamed("answers", "ranks")


def compute_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct n-grams, and the count per text."""
    words = split_words(texts, LOWER_CASE)
    lengths = np.minimum(words.counts, n)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ngrams = hash_sequences(words.hashes(), starts, np.repeat(lengths, counts))
    for text_ngrams in np.split(ngrams, lengths_to_offsets(counts)[1:-1]):
        text_ngrams.sort()
    text_idx = list_parent_indices(counts)
    distinct_idx = find_run_offsets(ngrams, text_idx)[:-1]
    return ngrams[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


class _HotNgrams:
    def __init__(self, summary_df: DataFrame):
        counts_df = (
            summary_df.select(explode("probe").alias("ngram")).groupBy("ngram").count()
        )
        hot_df = counts_df.where(col("count") * PROBE_EVERY >= HOT_DOCUMENTS)
        top_ngrams = collect_top_by_weight(
            hot_df, col("count"), MAX_HOT_NGRAMS
        ).sort_by("count")
        ngrams_by_count = top_ngrams["ngram"].to_numpy().view(np.uint64)
        order = np.argsort(ngrams_by_count)
        self.ngrams = ngrams_by_count[order]
        self.ranks = _MAX_COUNT << _SERIAL_BITS | order
