"""Parquet table I/O. Each table is stored as the file or directory `<folder>/<name>.parquet`."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.session import run_concurrently
from wardline.sources.schemas import RAW_TABLES, Table, require_columns
from wardline.sources.storage import (
    Versions,
    output_folder,
    scratch_folder,
    session_folder,
    shared_folder,
    subpath,
)

# Raw table DataFrames, keyed by table name.
RawTables = Mapping[str, DataFrame]

# The table that tracks which files have been loaded into a directory.
LEDGER_TABLE = "loaded_files"


def table_path(folder: str, name: str) -> str:
    return subpath(folder, f"{name}.parquet")


def get_load_versions(
    spark: SparkSession, folder: str, name: str = LEDGER_TABLE
) -> Versions:
    """Return a table's load partitions. The ledger's commit markers apply to all tables."""
    return Versions(spark, table_path(folder, name), "load")


def list_table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List a table's committed load paths, or its root path if it isn't partitioned by load."""
    loads = get_load_versions(spark, folder, name)
    if loads.any_begun():
        return [
            loads.path(version)
            for version in get_load_versions(spark, folder).finished()
        ]
    return [table_path(folder, name)]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, skipping uncommitted loads."""
    if not (paths := list_table_paths(spark, folder, table.name)):
        return small_table(spark, [], table.schema)
    return cast_to_schema(spark.read.parquet(*paths), table, folder)


def cast_to_schema(df: DataFrame, table: Table, location: str) -> DataFrame:
    """Cast a DataFrame to the table's declared schema.

    This corrects types inferred differently upstream, such as codes read as numbers or yes/no
    strings read as booleans. Missing columns raise an error because Spark would fill them with
    nulls, which cleaning would then mask with defaults.
    """
    require_columns(df.columns, table.types, f"Table {table.name} in {location}")
    return df.to(table.schema)


def read_raw_tables(
    spark: SparkSession, folder: str, tables: Sequence[Table] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read the given raw tables (all by default) into a dict keyed by table name."""
    dfs = run_concurrently(
        spark, (partial(read_table, spark, folder, table) for table in tables)
    )
    return {table.name: df for table, df in zip(tables, dfs)}


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet paths into a single DataFrame."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else small_table(spark, [], schema)
    )


def write_parquet(
    rows: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    """Overwrite `path` with `rows` and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Overwrite the table `name` in `folder` and read it back.

    The rest of the directory is left untouched. If `folder` is None, a new directory is used.
    """
    return write_parquet(
        rows, table_path(output_folder(rows.sparkSession, folder), name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage so they are computed once and survive executor loss."""
    return write_table(rows, session_folder(rows.sparkSession), "rows")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint rows. Unlike `materialize`, this preserves partitioning and isn't columnar."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def set_apart(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of `rows`, partitioned by `column` to allow partition pruning."""
    with scratch_folder(rows.sparkSession) as folder:
        rows.write.partitionBy(column).parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_small(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver. If they exceed `limit`, raise without fetching the rest."""
    collected = rows.coalesce(1).take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return collected


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as fitted statistics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
