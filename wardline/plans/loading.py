"""Ingest landed CSV files into the raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardline.operators import lines
from wardline.operators.features import FEATURE_TYPES, feature_table
from wardline.operators.merging import merge_actions, filter_by_ids
from wardline.plans.checks import write_checks
from wardline.plans.stages import FEATURE_TABLE
from wardline.session import run_concurrently
from wardline.sources.exports import write_csv
from wardline.sources.schemas import BIGINT, LANDED_LINES, RAW_TABLES, STRING, Table
from wardline.sources.sieve import bloom_filter_condition
from wardline.sources.storage import Versions, output_folder, scratch_folder, subpath
from wardline.sources.tables import (
    LEDGER_TABLE,
    RawTables,
    get_load_versions,
    read_parquet_paths,
    read_raw_tables,
    read_table,
    set_apart,
    union_all,
    write_parquet,
    write_table,
)

_QUARANTINE = "quarantine"
_LEDGER_SCHEMA = "file_id long, feed string, n_loaded long, n_rejected long, first_bad_line long, load_no int"

# Union schema for all stored lines; columns missing from a table are read as null.
_PARSED_LINES = Table(
    "lines",
    {"file_id": BIGINT, "line_no": BIGINT, "feed": STRING, "status": STRING}
    | {name: table.types[name] for table in RAW_TABLES for name in table.data_columns},
)


def load_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid lines from landed files to the four raw tables and quarantine invalid ones.

    Lines loaded by a previous run are skipped. Returns all stored lines with their status.
    """
    landed = read_table(spark, data_dir, LANDED_LINES)
    store = RawStore(spark, output_folder(spark, output_dir))
    store.load(landed)
    return store.stored_lines(store.loads.finished())


def deliveries_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed files, then build, validate and export features for existing and new rows.

    The input raw tables are not modified; loaded and rejected lines go to the `delivered`
    subdirectory. Returns the features by encounter, with the resulting merge `action` for each.
    """
    folder = output_folder(spark, output_dir)
    store = RawStore(spark, subpath(folder, "delivered"))
    store.load(read_table(spark, data_dir, LANDED_LINES))
    existing, incoming = (
        read_raw_tables(spark, path) for path in (data_dir, store.folder)
    )
    combined = {name: df.unionByName(incoming[name]) for name, df in existing.items()}

    with scratch_folder(spark) as temp_dir:
        after = write_table(feature_table(combined, with_id=True), temp_dir, "after")
        result = write_table(
            _with_merge_actions(after, existing, incoming), folder, "features"
        )
    features = result.select(*FEATURE_TYPES)
    write_checks(features, subpath(folder, "checks"))
    write_csv(features, folder, FEATURE_TABLE)
    return result


def detect_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift in the feeds."""
    return lines.detect_column_types(read_table(spark, data_dir, LANDED_LINES))


@dataclass(frozen=True)
class RawStore:
    """A directory holding the raw tables, a quarantine table and a ledger of loaded files.

    Each numbered load is a partition of all six tables and is committed after the last write.
    Readers see only committed loads, and an interrupted load is overwritten by the next. Lines
    are keyed by file and line number, so batch and streaming jobs can run in any order, but not
    concurrently. The directory can be used as `data_dir` for jobs that read raw tables.
    """

    spark: SparkSession
    folder: str

    @property
    def loads(self) -> Versions:
        return self._partitions(LEDGER_TABLE)

    def ledger(self) -> DataFrame:
        """Return per-file line counts for each committed load."""
        paths = [self.loads.path(load_no) for load_no in self.loads.finished()]
        return read_parquet_paths(self.spark, paths, _LEDGER_SCHEMA)

    def stored_lines(self, load_numbers: Sequence[int]) -> DataFrame:
        """Read the given loads: valid lines with typed values, rejected lines with the reason."""

        def read(name: str) -> DataFrame:
            paths = [self._partitions(name).path(load_no) for load_no in load_numbers]
            return read_parquet_paths(self.spark, paths, _PARSED_LINES.schema)

        valid_dfs = (
            read(feed).withColumns({"feed": lit(feed), "status": lit(lines.LOADED)})
            for feed in lines.FEED_COLUMNS
        )
        return union_all([*valid_dfs, read(_QUARANTINE)])

    def not_yet_loaded(self, landed: DataFrame) -> DataFrame:
        """Return lines not in any committed load, reading only loads with a matching file."""
        known_files = filter_by_ids(self.ledger(), landed, "file_id")
        load_numbers = [
            load_no for (load_no,) in known_files.select("load_no").distinct().collect()
        ]
        if not load_numbers:
            return landed
        return landed.join(
            self.stored_lines(load_numbers), list(LANDED_LINES.keys), "left_anti"
        )

    def load(self, landed: DataFrame) -> None:
        """Write the lines not yet loaded as the next load. Each line is parsed once."""
        load_no = max(self.loads.finished(), default=0) + 1
        destination = when(col("status") == lines.LOADED, col("feed")).otherwise(
            _QUARANTINE
        )
        validated = lines.validate_lines(self.not_yet_loaded(landed)).withColumn(
            "to", destination
        )
        with set_apart(validated, "to") as staged:
            outputs = {
                table.name: lines.parse_valid_lines(
                    staged.where(col("to") == table.name), table
                )
                for table in RAW_TABLES
            }
            rejected = staged.where((col("to") == _QUARANTINE) & lines.is_rejected())
            outputs[_QUARANTINE] = rejected.drop("fields", "to")
            outputs[LEDGER_TABLE] = lines.count_lines_per_file(staged).withColumn(
                "load_no", lit(load_no)
            )
            writes = (
                partial(write_parquet, df, self._partitions(name).path(load_no))
                for name, df in outputs.items()
            )
            run_concurrently(self.spark, writes)
        self.loads.finish(load_no)

    def _partitions(self, table_name: str) -> Versions:
        return get_load_versions(self.spark, self.folder, table_name)


def _with_merge_actions(
    after: DataFrame, existing: RawTables, incoming: RawTables
) -> DataFrame:
    """Add a merge `action` by comparing `after` with features built from `existing` alone.

    An encounter can change only if there is an incoming row for it or its patient. So previous
    features are built and compared only for those encounters and any Bloom filter false positives.
    """
    encounter_tables = [name for name in existing if name != "patients"]
    encounters = existing["encounters"].where(
        bloom_filter_condition(incoming["patients"], "patient_nbr")
    )
    affected_dfs = (encounters, *(incoming[name] for name in encounter_tables))
    ids = union_all(df.select("encounter_id") for df in affected_dfs)
    may_differ = bloom_filter_condition(ids, "encounter_id")

    raw = {name: existing[name].where(may_differ) for name in encounter_tables}
    raw["patients"] = existing["patients"].where(
        bloom_filter_condition(raw["encounters"], "patient_nbr")
    )
    before = feature_table(raw, with_id=True)
    compared = merge_actions(before, after.where(may_differ), FEATURE_TYPES)
    return compared.unionByName(
        after.where(~may_differ).withColumn("action", lit("unchanged"))
    )
