"""Streaming ingestion, from landed files and raw rows to an up-to-date feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardline.operators import cleaning
from wardline.operators.dedup import deduplicate_stream
from wardline.plans.incremental import FeatureStore
from wardline.plans.loading import RawStore
from wardline.sources.schemas import DIAGNOSES, ENCOUNTERS, LANDED_LINES, RAW_TABLES
from wardline.sources.storage import output_folder
from wardline.sources.tables import set_apart, union_all
from wardline.streaming.sinks import append_to_table, for_each_batch, upsert_into_table
from wardline.streaming.sources import stream_table


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream landed lines into the raw tables and return loaded and rejected counts per file.

    Lines already in the output directory are skipped, regardless of which job or run loaded them.
    """
    store = RawStore(spark, output_folder(spark, output_dir))
    landed_lines = stream_table(spark, data_dir, LANDED_LINES, files_per_batch)
    for_each_batch(
        landed_lines, lambda batch, _: store.load(batch), store.folder, "loaded_files"
    )
    # A file's lines may span multiple micro-batches.
    by_file = store.ledger().groupBy("file_id", "feed")
    return by_file.agg(
        F.sum("n_loaded").alias("n_loaded"),
        F.sum("n_rejected").alias("n_rejected"),
        F.min("first_bad_line").alias("first_bad_line"),
    )


def stream_dedup_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the stream by `encounter_id`, keeping the first row to arrive."""
    encounters = stream_table(spark, data_dir, ENCOUNTERS, files_per_batch)
    deduplicated = deduplicate_stream(
        encounters.select(*ENCOUNTERS.data_columns), "encounter_id"
    )
    return append_to_table(deduplicated, output_dir, "first_seen_encounters")


def stream_pivot_diagnoses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pivot diagnoses and upsert each encounter's first three codes and diagnosis row count."""
    diagnoses = stream_table(spark, data_dir, DIAGNOSES, files_per_batch)
    pivoted = cleaning.pivot_diagnoses(diagnoses, count_rows=True)
    return upsert_into_table(pivoted, ["encounter_id"], output_dir, "wide_diagnoses")


def stream_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the feature table from four feeds whose rows may arrive out of order.

    A late row can update or delete features that were already emitted, which a stream-stream join
    can't do. Instead, the feeds are unioned and each micro-batch is merged as an incremental load.
    """
    folder = output_folder(spark, output_dir)
    store = FeatureStore(spark, folder)
    feeds = union_all(
        stream_table(spark, data_dir, table, files_per_batch).withColumn(
            "feed", lit(table.name)
        )
        for table in RAW_TABLES
    )

    def merge_batch(batch: DataFrame, batch_no: int) -> None:
        with set_apart(batch, "feed") as df:
            raw_tables = {
                table.name: df.where(df.feed == table.name) for table in RAW_TABLES
            }
            store.merge(raw_tables, batch_no)

    for_each_batch(
        feeds.drop("loaded_at", "discharged_at"), merge_batch, folder, "features"
    )
    return store.features.read().drop("changed_in_load")
