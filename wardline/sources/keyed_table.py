"""A merge-on-read Parquet table where upserts and deletes by key write only the changed rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from wardline.sources.sieve import bloom_filter_condition
from wardline.sources.storage import Versions
from wardline.sources.tables import read_parquet_paths, write_parquet

# Optional tombstone column in a change set: true if the key is deleted.
REMOVED = "_removed"
_VERSION = "_version"

# Files are sorted by key and written with small pages. Parquet stores min/max statistics per
# page, so a scan for a few keys reads about one page per key in each file.
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": 256}
MAX_LISTED_KEYS = 256


def key_pushdown_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet page skipping that matches every `key` value in `rows`.

    Small key sets use equality checks; larger ones use a range check and a Bloom filter. This
    reduces I/O and shuffling, but allows false positives, so it doesn't replace a join.
    The predicate never evaluates to null.
    """
    key_col = col(key)
    keys_df = rows.select(key).dropna()
    predicates = [
        key_col == value for (value,) in keys_df.distinct().take(MAX_LISTED_KEYS + 1)
    ]
    if len(predicates) > MAX_LISTED_KEYS:
        in_range = key_col.between(*keys_df.agg(F.min(key), F.max(key)).first())
        predicates = [in_range & bloom_filter_condition(keys_df, key)]
    return _balanced_or([key_col.isNull(), *predicates])


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Build a balanced OR tree. A long IN list would be pushed down only as a min/max range."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus a change set per later version.

    Commits are append-only, so an interrupted merge leaves the previous version readable and
    readers never see a partial commit. Every `snapshot_every` versions, the changes are compacted
    into a new snapshot so that reads don't slow down over time.
    Null is a valid key value. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 24,
    ):
        self.keys = list(keys)
        self.columns = schema.names
        self._spark = spark
        self._stored = (
            StructType([*schema]).add(REMOVED, "boolean").add(_VERSION, "long")
        )
        self._changes = Versions(spark, folder, "changes")
        self._snapshots = Versions(spark, folder, "snapshot")
        self._snapshot_every = snapshot_every

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._changes.finished()

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Commit the upserts and deletes in `changes_df`, which must have unique keys."""
        if version <= max(self.versions(), default=-1):
            raise ValueError(
                f"Version {version} is not newer than {self._changes.folder}"
            )
        is_deleted = col(REMOVED) if REMOVED in changes_df.columns else lit(False)
        version_col = lit(version).cast("bigint")
        versioned_df = changes_df.select(
            *self.columns, is_deleted.alias(REMOVED), version_col.alias(_VERSION)
        )
        self._write(versioned_df, self._changes.path(version))
        self._changes.finish(version)
        if len(self._live_paths()) > self._snapshot_every:
            self._write(self._fold(self._live_paths()), self._snapshots.path(version))
            self._snapshots.finish(version)

    def read(self, as_of: float = math.inf) -> DataFrame:
        """Read the table as of a version (default: latest), unaffected by later commits."""
        return self._fold(self._live_paths(as_of)).select(*self.columns)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct keys."""
        candidates_df = self._scan(self._live_paths()).where(
            key_pushdown_filter(keys, self.keys[0])
        )
        return self._newest(self._match(candidates_df, keys, "left_semi")).select(
            *self.columns
        )

    def changes_after(self, version: int) -> DataFrame:
        """Return all changes committed after `version`."""
        return self._scan(self._change_paths(version, math.inf)).select(*self.columns)

    def history(self) -> DataFrame:
        """Return current rows and some superseded ones. Unlike `read`, this is a plain scan."""
        return self._scan(self._live_paths()).select(*self.columns)

    def _write(self, rows: DataFrame, path: str) -> None:
        write_parquet(rows.sortWithinPartitions(*self.keys), path, _PARQUET_OPTIONS)

    def _change_paths(self, after: int, until: float) -> list[str]:
        return [self._changes.path(v) for v in self.versions() if after < v <= until]

    def _live_paths(self, as_of: float = math.inf) -> list[str]:
        """Return the snapshot and change set paths for version `as_of`, oldest first."""
        snapshot_version = max(
            (v for v in self._snapshots.finished() if v <= as_of), default=-1
        )
        change_paths = self._change_paths(snapshot_version, as_of)
        return (
            change_paths
            if snapshot_version < 0
            else [self._snapshots.path(snapshot_version), *change_paths]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet_paths(self._spark, paths, self._stored)

    def _fold(self, paths: Sequence[str]) -> DataFrame:
        """Return the latest row per key. The first (largest) path is filtered, not aggregated."""
        base_df = self._scan(paths[:1]).where(~col(REMOVED))
        if len(paths) <= 1:
            return base_df
        changes_df = self._scan(paths[1:])
        maybe_changed = key_pushdown_filter(changes_df, self.keys[0])
        unmatched_df = self._match(
            base_df.where(maybe_changed), changes_df, "left_anti"
        )
        return (
            base_df.where(~maybe_changed)
            .unionByName(unmatched_df)
            .unionByName(self._newest(changes_df))
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in history_df.columns if name not in self.keys)
        )
        latest_df = history_df.groupBy(*self.keys).agg(
            max_by(value_struct, _VERSION).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").where(~col(REMOVED))

    def _match(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys_df = keys.select(
            *(col(key).alias(f"_wanted_{key}") for key in self.keys)
        )
        join_conditions = [
            col(key).eqNullSafe(col(f"_wanted_{key}")) for key in self.keys
        ]
        return rows.join(join_keys_df, join_conditions, how)
