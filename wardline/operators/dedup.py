"""Deterministic deduplication to one row per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardline.sources.schemas import Table, quoted


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last."""
    fields = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"struct({fields})")


def keep_min_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the minimum row per key, comparing non-key columns in order with nulls last.

    Null keys are grouped like any other value. Rows are kept intact, never merged. The `min` is
    partially aggregated within each input partition, so even a hot key shuffles at most one row
    per partition.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    min_rows = rows.groupBy(*keys).agg(F.min(sort_key(value_cols)).alias("_row"))
    return min_rows.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one intact row per key, from the first micro-batch containing that key.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each Arrow
    batch. For a hot key, only one row in thousands reaches the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def deduplicate(rows: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a raw table to one row per key, ignoring load time."""
    return keep_min_per_key(rows.select(*table.data_columns), table.keys)
