"""Lossless CSV exports for consumers outside Spark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.checks import control_totals
from wardline.operators.features import feature_table
from wardline.plans.stages import FEATURE_TABLE, write_stages
from wardline.session import run_concurrently
from wardline.sources.exports import export_csv
from wardline.sources.storage import output_folder, scratch_folder
from wardline.sources.tables import read_raw_tables, union_all


def export_feature_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table as CSV and return the rows read back from the files."""
    features = feature_table(read_raw_tables(spark, data_dir))
    return export_csv(features, output_folder(spark, output_dir), FEATURE_TABLE)


def export_stage_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write the four raw and ten stage tables as CSV and return control totals from the files.

    Uncompressed CSV is many times larger than the raw tables, so the files are compressed
    unless `compression` is 'none'.
    """
    folder = output_folder(spark, output_dir)
    with scratch_folder(spark) as temp_dir:
        tables = write_stages(spark, read_raw_tables(spark, data_dir), temp_dir)
        exports = (
            partial(export_csv, df, folder, name, compression)
            for name, df in tables.items()
        )
        exported_dfs = run_concurrently(spark, exports)
    return union_all(map(control_totals, tables, exported_dfs))
