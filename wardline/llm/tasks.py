"""Helpers for running NumPy code over text in Spark tasks with bounded memory."""

import math
import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, floor, lit, log2
from pyspark.sql.types import StructType

from wardline.llm.arrays import slice_by_weight

# Intermediate arrays are tens of times larger than the text, so Arrow batches are split into chunks.
CHUNK_BYTES = 1 << 20
# Each Python operator holds several copies of a batch, and Spark's default batch size is 64 MB.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BINS_PER_DOUBLING = 16

Batches = Iterator[pa.RecordBatch]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts of at most `max_bytes`. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_chunks(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, in Arrow batches chunked by the byte size of `text`."""

    def process_chunks(batches: Batches) -> Batches:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], max_bytes)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_chunks, schema)


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF, passing nulls as empty strings."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, max_bytes):
                yield func(texts[chunk])

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_chunks, return_type)(null_to_empty(text))


def collect_top_by_weight(df: DataFrame, weight: Column, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows, unordered: all at or above a positive weight threshold.

    The threshold is chosen from a histogram, because a sort with a limit would send `max_rows`
    rows from every partition to a single task.
    """
    weight_bin = floor(_BINS_PER_DOUBLING * log2(weight))
    cumulative_rows = 0
    min_bin = math.inf
    for bin_id, n_rows in sorted(
        df.groupBy(weight_bin).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) > max_rows:
            break
        min_bin = bin_id
    return df.where(weight_bin >= min_bin).toArrow()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Results are unaffected."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


class _PickleByValue:
    """Unpickles as the wrapped object. Needed because broadcasts pickle classes by reference."""

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
