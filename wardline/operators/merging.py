"""Change detection for merging incoming raw rows into keyed tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_micros, when

from wardline.operators.dedup import keep_min_per_key, sort_key
from wardline.sources.keyed_table import REMOVED
from wardline.sources.schemas import ENCOUNTERS, Table


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id appears in `ids_df`, which may contain duplicates."""
    return df.join(ids_df.select(id_column).distinct(), id_column, "left_semi")


def find_rows_to_upsert(
    existing: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Return incoming rows that have a new key or sort before all existing rows for their key.

    Deduplication keeps the minimum row per key, which is order-independent and idempotent. So
    `existing` only needs the deduplicated rows, and late or resent rows need no special handling.
    """
    incoming = incoming.select(*table.data_columns).dropna(subset=table.keys)
    matched = filter_by_ids(existing, incoming, table.keys[0]).withColumn(
        "_is_new", lit(False)
    )
    candidates = matched.unionByName(incoming.withColumn("_is_new", lit(True)))
    return keep_min_per_key(candidates, table.keys).where("_is_new").drop("_is_new")


def compute_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old` into `new`."""
    values = struct(*(name for name in new.columns if name != key))
    return (
        new.select(key, values.alias("_new"))
        .join(old.select(key, values.alias("_old")), key, "full")
        .where(~col("_new").eqNullSafe(col("_old")))
        .select(key, "_new.*", isnull("_new").alias(REMOVED))
    )


def latest_versions(encounters: DataFrame) -> DataFrame:
    """Return each encounter's most recently loaded row, breaking ties by lowest sort key."""
    columns = ENCOUNTERS.value_columns
    precedence = struct(
        -unix_micros("loaded_at"), sort_key(columns).alias("row"), "loaded_at"
    )
    grouped = encounters.dropna(subset="encounter_id").groupBy("encounter_id")
    return grouped.agg(F.min(precedence).alias("_first")).select(
        "encounter_id", *(f"_first.row.{name}" for name in columns), "_first.loaded_at"
    )


def merge_actions(
    before: DataFrame, after: DataFrame, compare_columns: Iterable[str]
) -> DataFrame:
    """Add an `action` column marking each encounter as 'inserted', 'updated' or 'unchanged'."""
    values = struct(*compare_columns)
    action = (
        when(isnull("_old"), "inserted")
        .when(values.eqNullSafe(col("_old")), "unchanged")
        .otherwise("updated")
    )
    old_values = before.select("encounter_id", values.alias("_old"))
    return (
        after.join(old_values, "encounter_id", "left")
        .withColumn("action", action)
        .drop("_old")
    )
