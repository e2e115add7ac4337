"""Bucketed shuffles with one entry per corpus word, and staging to clean up their shuffle files."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardline.llm.arrays import to_list_array, find_run_offsets
from wardline.llm.hashing import mix_bits
from wardline.llm.tasks import Batches, null_to_empty
from wardline.session import shuffle_partitions
from wardline.sources.tables import materialize

# Entries one task holds in memory. A larger corpus gets more buckets rather than larger ones.
ENTRIES_PER_BUCKET = 2_000_000

# Composite document key. `variant` distinguishes texts that share an id in a malformed table.
DOC_KEY = ["doc_id", "variant"]
# Leading columns of every bucketed DataFrame.
BUCKETED_SCHEMA = "bucket int, doc_id array<long>, variant array<int>"

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def staged(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage so Spark can clean up upstream shuffle files.

    If the final stage is known to process about `n_rows` narrow rows, it is coalesced to avoid
    unnecessary tasks and small files.
    """
    if n_rows is not None:
        df = df.coalesce(1 + n_rows // ENTRIES_PER_BUCKET)
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STAGING_CONF}
    try:
        for name, value in _STAGING_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


class KeyedTexts(NamedTuple):
    """`DOC_KEY` and non-null `text` for all `rows`, and for the `distinct` rows that have an id."""

    rows: DataFrame
    distinct: DataFrame
    variant: Column


def assign_doc_keys(docs_df: DataFrame) -> KeyedTexts:
    """Assign each row a document key. If ids are unique, every variant is 0 and compresses well."""
    has_id = col("doc_id").isNotNull()
    has_unique_ids = (
        docs_df.where(has_id).groupBy("doc_id").count().where("count > 1").isEmpty()
    )
    variant = (lit(0) if has_unique_ids else F.hash("text")).alias("variant")
    keyed_df = docs_df.select(
        col("doc_id").cast("long"), variant, null_to_empty("text").alias("text")
    )
    with_id_df = keyed_df.where(has_id)
    return KeyedTexts(
        keyed_df, with_id_df if has_unique_ids else with_id_df.distinct(), variant
    )


def compute_num_buckets(spark: SparkSession, n_entries: int) -> int:
    return max(shuffle_partitions(spark), -(-n_entries // ENTRIES_PER_BUCKET))


def group_by_bucket(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group entries by hash into one row per `bucket`, with an array for each column."""
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    list_columns = {
        name: to_list_array(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def match_within_buckets(
    bucketed_df: DataFrame,
    n_buckets: int,
    match_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Apply `match_fn` to each bucket and regroup the matched values by document as `answers`.

    `match_fn(bucket, **columns)` returns a mask of matching entries and an integer value for every
    entry. The result has one row per document with matches. The order of `answers` is unspecified.
    """

    def match_bucket(bucket: int, **columns: np.ndarray) -> pa.RecordBatch:
        is_match, values = match_fn(bucket, **columns)
        keys = {name: columns[name][is_match] for name in DOC_KEY}
        values = values[is_match].astype(np.int64)
        return group_by_bucket(
            mix_bits(keys["doc_id"]), n_buckets, **keys, answers=values
        )

    def group_by_document(bucket: int, doc_id, variant, answers) -> pa.RecordBatch:
        order = np.lexsort((variant, doc_id))
        offsets = find_run_offsets(doc_id[order], variant[order])
        first_idx = order[offsets[:-1]]
        value_lists = to_list_array(answers[order], offsets)
        return pa.record_batch(
            [doc_id[first_idx], variant[first_idx], value_lists], [*DOC_KEY, "answers"]
        )

    matches_df = _map_buckets(
        bucketed_df, n_buckets, match_bucket, f"{BUCKETED_SCHEMA}, answers array<long>"
    )
    return _map_buckets(
        matches_df,
        n_buckets,
        group_by_document,
        "doc_id long, variant int, answers array<long>",
    )


def _map_buckets(
    bucketed_df: DataFrame,
    n_buckets: int,
    func: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        bucket, column_chunks = None, {}
        for batch in batches:
            bucket = batch["bucket"][0].as_py()
            for name in batch.column_names[1:]:
                column_chunks.setdefault(name, []).append(
                    batch[name].flatten().to_numpy()
                )
        if column_chunks:
            yield func(
                bucket,
                **{
                    name: np.concatenate(column_chunks.pop(name))
                    for name in list(column_chunks)
                },
            )

    return bucketed_df.repartitionById(n_buckets, "bucket").mapInArrow(
        process_partition, schema
    )
