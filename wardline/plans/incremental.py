"""Update tables incrementally by merging each load instead of rebuilding them."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from wardline.operators import merging
from wardline.operators.cleaning import filter_top_diagnoses
from wardline.operators.features import FEATURE_TYPES, feature_table
from wardline.operators.joins import find_hot_keys, join_lookup
from wardline.session import run_concurrently
from wardline.sources.keyed_table import KeyedTable, key_pushdown_filter
from wardline.sources.schemas import BIGINT, ENCOUNTERS, INT, RAW_TABLES, Table
from wardline.sources.storage import Versions, output_folder, scratch_folder, subpath
from wardline.sources.tables import (
    RawTables,
    read_raw_tables,
    read_table,
    union_all,
    write_table,
)

# UTC timestamps that separate consecutive loads of the raw tables.
LOAD_BOUNDARIES = ("2024-10-01", "2025-01-01")

_FEATURES = Table(
    "features",
    {"encounter_id": BIGINT, **FEATURE_TYPES, "changed_in_load": INT},
    keys=("encounter_id",),
)

# Index of all current and historical patient-encounter pairs, ordered by patient.
_STAYS = Table(
    "stays_by_patient",
    {"patient_nbr": BIGINT, "encounter_id": BIGINT},
    keys=("patient_nbr", "encounter_id"),
)


def refresh_features_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: tuple[str, ...] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Merge raw rows, one load at a time, into a feature table keyed by encounter.

    Loads are numbered from 1 and split on `loaded_at` at `boundaries`. A rerun resumes from the
    last merged load, which may have new rows. `changed_in_load` records when a row last changed.
    """
    raw = read_raw_tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    store = FeatureStore(spark, folder)
    merged_loads = Versions(spark, folder, "load")
    for load_no, in_load in enumerate(load_windows(boundaries), start=1):
        if load_no + 1 not in merged_loads.finished():
            store.merge({name: df.where(in_load) for name, df in raw.items()}, load_no)
            merged_loads.finish(load_no)
    return store.features.read()


def upsert_latest_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = LOAD_BOUNDARIES[0],
) -> DataFrame:
    """Upsert each encounter's latest version to apply late-arriving outcomes and corrections.

    A new table is initialized with the rows loaded before `since`; the rest are merged into it. A
    rerun resumes from the last load that changed the table. Returns the table with each row's
    merge `action` relative to the table's first version.
    """
    encounters = read_table(spark, data_dir, ENCOUNTERS)
    initial, updates = (encounters.where(window) for window in load_windows([since]))
    initial_snapshot = merging.latest_versions(initial)
    folder = subpath(output_folder(spark, output_dir), "latest_encounters")
    table = KeyedTable(spark, folder, initial_snapshot.schema, ENCOUNTERS.keys)
    if not table.versions():
        table.commit(1, initial_snapshot)
    version = table.versions()[-1]
    if (
        watermark := table.changes_after(version - 1)
        .agg(F.max(unix_micros("loaded_at")))
        .first()[0]
    ):
        updates = updates.where(col("loaded_at") >= timestamp_micros(lit(watermark)))
    with scratch_folder(spark) as temp_dir:
        incoming = write_table(merging.latest_versions(updates), temp_dir, "arrived")
        existing = table.look_up(incoming)
        latest = merging.latest_versions(existing.unionByName(incoming))
        changes = write_table(
            merging.compute_changes(existing, latest, "encounter_id"), temp_dir, "new"
        )
        if not changes.isEmpty():
            table.commit(version + 1, changes)
    return merging.merge_actions(
        table.read(as_of=1), table.read(), ENCOUNTERS.value_columns
    )


def load_windows(boundaries: Sequence[str]) -> list[Column]:
    """Build `loaded_at` filters for the time before, between and after ascending UTC boundaries."""
    timestamps = [
        datetime.fromisoformat(text).replace(tzinfo=UTC) for text in boundaries
    ]
    at_or_after = [
        lit(True),
        *(col("loaded_at") >= ts for ts in timestamps),
        lit(False),
    ]
    return [start & ~end for start, end in pairwise(at_or_after)]


class FeatureStore:
    """The feature table keyed by encounter_id, plus the deduplicated raw rows it is derived from.

    After each merge, `features` equals a full rebuild over all rows so far. A merge limits its
    reads, computation and writes based on the keys in its load. Features are committed last, so
    an interrupted merge leaves them unchanged and the next merge catches up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(table: Table, prefix: str) -> KeyedTable:
            schema = StructType([table.schema[name] for name in table.data_columns])
            return KeyedTable(
                spark, subpath(folder, prefix + table.name), schema, table.keys
            )

        self._spark = spark
        self._survivors = {
            table.name: open_table(table, "surviving_") for table in RAW_TABLES
        }
        self._stays = open_table(_STAYS, "surviving_")
        self.features = open_table(_FEATURES, "")

    def merge(self, batch: RawTables, load_no: int) -> None:
        """Merge raw rows idempotently and tag the changed feature rows with `load_no`."""
        tables = (self.features, self._stays, *self._survivors.values())
        version = 1 + max(map(_latest_version, tables))
        incoming = {**batch, "diagnoses": filter_top_diagnoses(batch["diagnoses"])}
        upserts = (
            partial(self._add, table, incoming[table.name], version)
            for table in RAW_TABLES
        )
        run_concurrently(self._spark, upserts)

        def commit(changes: DataFrame) -> None:
            self.features.commit(
                version, changes.withColumn("changed_in_load", lit(load_no))
            )

        if not self.features.versions():
            raw = {name: table.history() for name, table in self._survivors.items()}
            commit(feature_table(raw, with_id=True))
            return
        with scratch_folder(self._spark) as temp_dir:
            ids = write_table(self._affected_ids(), temp_dir, "affected")
            recomputed = feature_table(self._rows_of(ids, temp_dir), with_id=True)
            commit(
                merging.compute_changes(
                    self.features.look_up(ids), recomputed, "encounter_id"
                )
            )

    def _add(self, table: Table, rows: DataFrame, version: int) -> None:
        """Upsert a feed's deduplicated rows and add any missing encounters to the patient index."""
        target = self._survivors[table.name]
        if not rows.isEmpty():
            existing = target.history()
            if target.versions():
                existing = existing.where(key_pushdown_filter(rows, table.keys[0]))
            target.commit(version, merging.find_rows_to_upsert(existing, rows, table))
        if table is ENCOUNTERS and _latest_version(target) > (
            index_version := _latest_version(self._stays)
        ):
            entries = (
                target.changes_after(index_version)
                .select(*_STAYS.keys)
                .dropna()
                .distinct()
            )
            self._stays.commit(version, entries)

    def _affected_ids(self) -> DataFrame:
        """Return ids of encounters whose rows or patient changed since the last feature commit."""
        feature_version = _latest_version(self.features)
        changes = {
            name: table.changes_after(feature_version)
            for name, table in self._survivors.items()
        }
        patients = changes.pop("patients")
        index_df = self._stays.history().where(
            key_pushdown_filter(patients, "patient_nbr")
        )
        hot_keys = find_hot_keys(index_df, "patient_nbr")
        encounters = join_lookup(
            index_df, patients, "patient_nbr", hot_keys, how="left_semi"
        )
        id_dfs = (df.select("encounter_id") for df in (encounters, *changes.values()))
        return union_all(id_dfs).distinct()

    def _rows_of(self, ids: DataFrame, temp_dir: str) -> RawTables:
        """Return the stored raw rows needed to compute features for the given encounters."""
        raw = {name: table.history() for name, table in self._survivors.items()}
        patients = raw.pop("patients")
        id_filter = key_pushdown_filter(ids, "encounter_id")
        filtered_tables = {
            name: df.where(id_filter).join(ids, "encounter_id", "left_semi")
            for name, df in raw.items()
        }
        encounters = write_table(filtered_tables["encounters"], temp_dir, "stays")
        candidate_patients = patients.where(
            key_pushdown_filter(encounters, "patient_nbr")
        )
        matched_patients = merging.filter_by_ids(
            candidate_patients, encounters, "patient_nbr"
        )
        return {
            **filtered_tables,
            "encounters": encounters,
            "patients": matched_patients,
        }


def _latest_version(table: KeyedTable) -> int:
    return max(table.versions(), default=0)
