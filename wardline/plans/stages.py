"""Build the ten stage tables from raw data to features, individually or as a full refresh."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardline.operators import cleaning
from wardline.operators.checks import control_totals
from wardline.operators.dedup import deduplicate
from wardline.operators.encounters import join_clean_tables
from wardline.operators.features import derive_features, feature_table
from wardline.session import run_concurrently
from wardline.sources import storage
from wardline.sources.schemas import (
    DIAGNOSES,
    ENCOUNTERS,
    PATIENTS,
    RAW_TABLES,
    TREATMENTS,
    Table,
)
from wardline.sources.tables import (
    RawTables,
    cast_to_schema,
    read_raw_tables,
    read_table,
    table_path,
    union_all,
    write_table,
)


class Stage(NamedTuple):
    """A pipeline stage: `build` produces table `name` from the raw or stage tables in `inputs`."""

    name: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]

    def rows(self, tables: RawTables) -> DataFrame:
        return self.build(*(tables[name] for name in self.inputs))


ENCOUNTER_TABLE = "preprocess_encounters"
FEATURE_TABLE = "build_feature_table"

# Each table is named after the job that produces it.
_DEDUP_STAGES = [
    Stage(f"dedup_{table.name}", [table.name], partial(deduplicate, table=table))
    for table in RAW_TABLES
]
_CLEANING_STAGES = [
    Stage("clean_patients", ["dedup_patients"], cleaning.clean_patients),
    Stage("clean_encounters", ["dedup_encounters"], cleaning.clean_encounters),
    Stage("clean_treatments", ["dedup_treatments"], cleaning.clean_treatments),
    Stage("pivot_diagnoses", ["dedup_diagnoses"], cleaning.pivot_diagnoses),
]
_JOIN_STAGE = Stage(
    ENCOUNTER_TABLE, [stage.name for stage in _CLEANING_STAGES], join_clean_tables
)
PREPROCESSING_STAGES = (*_DEDUP_STAGES, *_CLEANING_STAGES, _JOIN_STAGE)
STAGES = (
    *PREPROCESSING_STAGES,
    Stage(FEATURE_TABLE, [ENCOUNTER_TABLE], derive_features),
)


def dedup_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate patients, keeping the row that sorts first so the result is deterministic."""
    return write_table(
        _survivors(spark, data_dir, PATIENTS), output_dir, "dedup_patients"
    )


def dedup_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate encounters, keeping the row that sorts first."""
    return write_table(
        _survivors(spark, data_dir, ENCOUNTERS), output_dir, "dedup_encounters"
    )


def dedup_treatments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate treatments by encounter, keeping the row that sorts first."""
    return write_table(
        _survivors(spark, data_dir, TREATMENTS), output_dir, "dedup_treatments"
    )


def dedup_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate diagnoses by encounter and rank, keeping the code that sorts first."""
    return write_table(
        _survivors(spark, data_dir, DIAGNOSES), output_dir, "dedup_diagnoses"
    )


def clean_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate patients, trim age, gender and race, and fill missing values with 'Unknown'."""
    cleaned_df = cleaning.clean_patients(_survivors(spark, data_dir, PATIENTS))
    return write_table(cleaned_df, output_dir, "clean_patients")


def clean_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate encounters and fill missing counts and labels with 0."""
    cleaned_df = cleaning.clean_encounters(_survivors(spark, data_dir, ENCOUNTERS))
    return write_table(cleaned_df, output_dir, "clean_encounters")


def clean_treatments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one standardized treatment row per encounter; diabetesmed may be string or boolean."""
    cleaned_df = cleaning.clean_treatments(_survivors(spark, data_dir, TREATMENTS))
    return write_table(cleaned_df, output_dir, "clean_treatments")


def pivot_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the first three diagnosis codes into columns, with one row per encounter."""
    pivoted_df = cleaning.pivot_diagnoses(read_table(spark, data_dir, DIAGNOSES))
    return write_table(pivoted_df, output_dir, "pivot_diagnoses")


def preprocess_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, clean and join the raw tables, writing every intermediate table."""
    folder = storage.output_folder(spark, output_dir)
    raw_tables = read_raw_tables(spark, data_dir)
    return write_stages(spark, raw_tables, folder, PREPROCESSING_STAGES)[
        ENCOUNTER_TABLE
    ]


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 24-column feature table from the raw tables without writing intermediate tables."""
    return write_table(
        feature_table(read_raw_tables(spark, data_dir)), output_dir, FEATURE_TABLE
    )


def refresh_stage_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all ten stage tables, skipping those already completed by an interrupted run."""
    return refresh_stale_stages(
        spark, data_dir, storage.output_folder(spark, output_dir), STAGES
    )


def refresh_database(spark: SparkSession, database: str) -> DataFrame:
    """Read the four raw tables of a catalog database by name, and overwrite its ten stage tables.

    Other tables are unaffected. Returns the columns and control totals of each stage table.
    """

    def overwrite_table(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    def summarize_table(name: str) -> DataFrame:
        column_names = lit(",".join(tables[name].columns)).alias("column_names")
        totals_df = control_totals(name, tables[name])
        return totals_df.select(
            "table_name", column_names, "n_rows", "n_nulls", "n_chars"
        )

    raw_tables = {
        table.name: cast_to_schema(
            spark.table(f"{database}.{table.name}"), table, database
        )
        for table in RAW_TABLES
    }
    tables = _store_stages(spark, raw_tables, overwrite_table, STAGES)
    return union_all(summarize_table(stage.name) for stage in STAGES)


def write_stages(
    spark: SparkSession, raw: RawTables, folder: str, stages: Sequence[Stage] = STAGES
) -> dict[str, DataFrame]:
    """Write stage tables, concurrently where independent. Returns raw tables, then stage tables."""
    return _store_stages(
        spark, raw, lambda df, name: write_table(df, folder, name), stages
    )


def _store_stages(
    spark: SparkSession,
    raw: RawTables,
    store: Callable[[DataFrame, str], DataFrame],
    stages: Sequence[Stage],
) -> dict[str, DataFrame]:
    tables = dict(raw)

    def write_stage(stage: Stage) -> tuple[str, DataFrame]:
        return stage.name, store(stage.rows(tables), stage.name)

    def is_ready(stage: Stage) -> bool:
        return stage.name not in tables and all(name in tables for name in stage.inputs)

    while ready_stages := list(filter(is_ready, stages)):
        tables.update(
            run_concurrently(
                spark, (partial(write_stage, stage) for stage in ready_stages)
            )
        )
    return tables


def refresh_stale_stages(
    spark: SparkSession, data_dir: str, folder: str, stages: Sequence[Stage]
) -> DataFrame:
    """Rebuild, in order, the stage tables that are incomplete or stale for the current raw tables.

    A table is complete only if it has a valid completion marker, which is invalidated before the
    table is written and rewritten afterwards. The marker stores a fingerprint of the raw tables,
    so new input also invalidates it.
    Returns each table's row count and the run that wrote it, numbered from 1 for this input.
    """
    tables = read_raw_tables(spark, data_dir)
    fingerprint = repr(
        [storage.describe(spark, table_path(data_dir, name)) for name in tables]
    )
    markers = _CompletionMarkers(
        spark, storage.subpath(folder, "_receipts"), fingerprint
    )
    completed_runs = {stage.name: markers.run_of(stage.name) for stage in stages}
    current_run = max(completed_runs.values()) + 1

    for stage in stages:
        if completed_runs[stage.name]:
            tables[stage.name] = spark.read.parquet(table_path(folder, stage.name))
            continue
        markers.void(stage.name)
        tables[stage.name] = write_table(stage.rows(tables), folder, stage.name)
        markers.issue(stage.name, current_run)

    return union_all(
        tables[stage.name].agg(
            lit(stage_no).alias("stage_no"),
            lit(stage.name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(completed_runs[stage.name] or current_run).alias("written_in_run"),
        )
        for stage_no, stage in enumerate(stages, start=1)
    )


class _CompletionMarkers(NamedTuple):
    spark: SparkSession
    folder: str
    source: str

    def run_of(self, name: str) -> int:
        """Return the run that completed the table for this source fingerprint, or 0 if none did."""
        if not storage.is_file(self.spark, self._path(name)):
            return 0
        try:
            marker = json.loads(storage.read_bytes(self.spark, self._path(name)))
        except json.JSONDecodeError:
            return 0
        return marker["run"] if marker["source"] == self.source else 0

    def issue(self, name: str, run: int) -> None:
        marker = json.dumps({"run": run, "source": self.source})
        storage.write_bytes(self.spark, self._path(name), marker.encode())

    def void(self, name: str) -> None:
        storage.write_bytes(self.spark, self._path(name))

    def _path(self, name: str) -> str:
        return storage.subpath(self.folder, f"{name}.json")


def _survivors(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return deduplicate(read_table(spark, data_dir, table), table)
