"""Detect evaluation benchmark contamination in training documents using Wu-Manber search.

The benchmark is compiled into a broadcast search index, so the search never shuffles documents.
A benchmark too large for one index is partitioned, with one document scan per partition. Tasks
build the partition indexes in parallel and write them to shared storage.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardline.llm.arrays import (
    to_list_array,
    to_struct_array,
    spans_to_mask,
    concat_ranges,
)
from wardline.llm.tasks import null_to_empty, apply_text_udf, broadcast_model
from wardline.llm.words import LOWER_ALPHANUMERIC, split_words
from wardline.llm.wu_manber import WuManber
from wardline.sources.tables import materialize, set_apart, union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Limit on benchmark text per broadcast, excluding the longest item. The index is 10x this size.
MAX_PARTITION_BYTES = 8 << 20

_HITS_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"
_HIT_ARRAY_COLUMNS = ("hit_words", "item_ids")
_CHUNK_BYTES = 1 << 14


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Find each document's word n-gram overlap with benchmark items (`item_id`, `text`).

    Text is split on ASCII punctuation and whitespace, and ASCII letters are lowercased. Every
    n-gram of `ngram_size` words in an item is searched for; shorter items must match in full.

    Returns `doc_id`, `n_words`, `hit_words` (zero-based positions of words covered by a match),
    `item_ids` (distinct, sorted as strings) and `contaminated` (at least one word matches, and
    matches cover at least `min_hit_percent` percent of the document's words).

    Each row is evaluated independently and in full, including duplicates and rows with a null ID.
    Null or empty text has no words. Items without words match nothing; items with a null ID can
    match but are omitted from `item_ids`. An empty benchmark produces no hits, and empty `docs`
    returns no rows.
    """
    hits = _with_hits(docs, benchmark, ngram_size, part_bytes)
    contaminated = _is_contaminated(min_hit_percent).alias("contaminated")
    return hits.select("doc.doc_id", "n_words", *_HIT_ARRAY_COLUMNS, contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Drop rows that `find_contamination` flags as contaminated, preserving all columns."""
    hits = _with_hits(docs, benchmark, ngram_size, part_bytes)
    return hits.where(~_is_contaminated(min_hit_percent)).select("doc.*")


class _BenchmarkIndex:
    """N-gram index of benchmark items, with one Wu-Manber table per length to keep shifts long."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        distinct_words, token_ids = words.distinct()
        self.vocabulary = {
            word: token_id for token_id, word in enumerate(distinct_words)
        }
        self.item_ids = items["item_id"].combine_chunks()
        self.tables: list[tuple[WuManber, np.ndarray]] = []
        lengths = np.minimum(words.counts, ngram_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            table = WuManber(
                token_ids,
                concat_ranges(words.bounds[item_indices], ngram_counts),
                length,
            )
            self.tables.append((table, np.repeat(item_indices, ngram_counts)))

    def hits(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        token_ids = words.numbers(self.vocabulary)
        is_hit = np.zeros(len(token_ids), bool)
        text_item_pairs = [np.zeros((2, 0), np.int64)]
        for table, pattern_to_item in self.tables:
            starts, ngram_ids = table.search(token_ids)
            text_indices = words.text_of(starts)
            ends = starts + table.length
            in_bounds = ends <= words.bounds[text_indices + 1]
            is_hit |= spans_to_mask(starts[in_bounds], ends[in_bounds], len(token_ids))
            text_indices, ngram_ids = np.unique(
                [text_indices[in_bounds], ngram_ids[in_bounds]], axis=1
            )
            patterns, counts = table.patterns_of(ngram_ids)
            text_item_pairs.append(
                [np.repeat(text_indices, counts), pattern_to_item[patterns]]
            )

        hit_indices = np.flatnonzero(is_hit)
        text_indices, item_indices = np.unique(np.hstack(text_item_pairs), axis=1)
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        word_positions = hit_indices - words.bounds[words.text_of(hit_indices)]
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                word_positions, np.searchsorted(hit_indices, words.bounds)
            ),
            item_ids=to_list_array(self.item_ids.take(item_indices), item_offsets),
        )


class _PickledPayload:
    """Unpickles to the object in `content`, so it can be broadcast without deserializing first."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self):
        return pickle.loads, (self.content,)


def _is_contaminated(min_hit_percent: int) -> Column:
    n_hits = size("hit_words").cast("long")
    return 100 * n_hits >= greatest(min_hit_percent * col("n_words"), lit(1))


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> DataFrame:
    """Return each row as a `doc` struct, along with its hits across all benchmark partitions."""
    digest = sha2(null_to_empty("text"), 256).alias("digest")
    indexes = _iter_broadcast_indexes(benchmark, ngram_size, part_bytes)

    def scan(index: Broadcast) -> DataFrame:
        matches = apply_text_udf(
            "text", lambda texts: index.value.hits(texts), _HITS_SCHEMA
        )
        # Use a generator instead of a projection so downstream filters don't re-evaluate the UDF.
        scanned_df = docs.select(
            struct("*").alias("doc"), digest, array(matches).alias("found")
        )
        return scanned_df.select("doc", "digest", inline_outer("found"))

    hits, extra_hits = scan(next(indexes)), []
    for index in indexes:
        matched_df = scan(index).where(size("hit_words") > 0)
        extra_hits.append(
            materialize(matched_df.select("digest", *_HIT_ARRAY_COLUMNS).distinct())
        )
        index.destroy()
    if extra_hits:
        agg_exprs = (
            flatten(collect_list(name)).alias(f"more_{name}")
            for name in _HIT_ARRAY_COLUMNS
        )
        hits_by_digest = materialize(
            union_all(extra_hits).groupBy("digest").agg(*agg_exprs)
        )
        hits = hits.join(hits_by_digest, "digest", "left").withColumns(
            {
                name: coalesce(array_union(name, f"more_{name}"), name)
                for name in _HIT_ARRAY_COLUMNS
            }
        )
    item_ids = array_distinct(array_compact("item_ids"))
    return hits.withColumns(
        {"hit_words": sort_array("hit_words"), "item_ids": sort_array(item_ids)}
    )


def _iter_broadcast_indexes(
    benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> Iterator[Broadcast]:
    """Lazily broadcast one index per partition of deduplicated items. Yields at least one."""
    spark = benchmark.sparkSession
    item_id = col("item_id").cast("string")
    items = benchmark.where(col("text").isNotNull()).select(item_id, "text").distinct()
    if (n_partitions := _compute_num_partitions(items, part_bytes)) == 1:
        yield broadcast_model(spark, _BenchmarkIndex(items.toArrow(), ngram_size))
        return

    def build_index(key: tuple[pa.Scalar, ...], partition: pa.Table) -> pa.Table:
        payload = cloudpickle.dumps(_BenchmarkIndex(partition, ngram_size))
        offsets = np.arange(0, len(payload), _CHUNK_BYTES)
        chunks = [payload[offset : offset + _CHUNK_BYTES] for offset in offsets]
        partition_ids = pa.repeat(key[0], len(offsets))
        return pa.table({"place": offsets, "piece": chunks, "part_no": partition_ids})

    partitioned_df = items.withColumn(
        "part_no", _partition_id(n_partitions)
    ).repartitionById(n_partitions, "part_no")
    chunks_df = partitioned_df.groupBy("part_no").applyInArrow(
        build_index, "place long, piece binary, part_no int"
    )
    with set_apart(chunks_df, "part_no") as stored_df:
        for (partition_id,) in stored_df.select("part_no").distinct().collect():
            chunks = (
                stored_df.where(col("part_no") == partition_id)
                .toArrow()
                .sort_by("place")["piece"]
            )
            yield spark.sparkContext.broadcast(
                _PickledPayload(b"".join(chunks.to_pylist()))
            )


def _partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("item_id", "text"), lit(n_partitions)).cast("int")


def _compute_num_partitions(items: DataFrame, part_bytes: int) -> int:
    """Find a partition count where each fits in `part_bytes`, excluding its longest item."""
    item_size = octet_length(concat_ws(" ", "item_id", "text"))
    n_partitions = 1
    while True:
        sizes = items.groupBy(_partition_id(n_partitions)).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= part_bytes:
            return n_partitions
        n_partitions = n_partitions * max_size // part_bytes + 1
