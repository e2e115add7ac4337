"""Streaming file sources with the same schema validation and casts as batch reads."""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardline.sources.schemas import Table
from wardline.sources.storage import is_file, subpath
from wardline.sources.tables import (
    cast_to_schema,
    small_table,
    list_table_paths,
    table_path,
)
from wardline.streaming.sinks import TRIGGER_INTERVAL_CONF

# Process a backlog in batches of about this size to limit the work lost on interruption.
BYTES_PER_BATCH = 16 << 30


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema. New files must match the existing files' types.

    For a table partitioned by load, a run reads only the loads committed before it starts. With a
    trigger interval set, the stream instead picks up every file as it appears.
    """
    reader = spark.readStream.schema(_read_stored_rows(spark, folder, table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return cast_to_schema(
        reader.parquet(_source_glob(spark, folder, table.name)), table, folder
    )


def read_snapshot(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a streamed table's current contents as a static DataFrame, which may be empty."""
    return cast_to_schema(_read_stored_rows(spark, folder, table), table, folder)


def _read_stored_rows(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    try:
        return spark.read.parquet(*list_table_paths(spark, folder, table.name))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return small_table(spark, [], table.schema)


def _source_glob(spark: SparkSession, folder: str, name: str) -> str:
    """Return the directory or glob pattern to stream a table from.

    A file source accepts one directory or glob, so a single file or multiple loads need a glob.
    """
    path = table_path(folder, name)
    source_paths = list_table_paths(spark, folder, name)
    if is_file(spark, path):
        return table_path(folder, f"{{{name}}}")
    if source_paths == [path] or spark.conf.get(TRIGGER_INTERVAL_CONF, None):
        return path
    return subpath(path, f"{{{','.join(map(posixpath.basename, source_paths))}}}")
