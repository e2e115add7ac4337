"""Streaming sinks and query execution with exactly-once output per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardline.sources.keyed_table import KeyedTable
from wardline.sources.storage import output_folder, subpath
from wardline.sources.tables import table_path

# Session config key. If set (e.g. "1 minute"), streams poll for new files that often until stopped.
TRIGGER_INTERVAL_CONF = "spark.wardline.streaming.interval"


def append_to_table(stream: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Append the stream's rows to a Parquet table and return the full table."""
    spark = stream.sparkSession
    folder = output_folder(spark, output_dir)
    path = table_path(folder, name)
    _run_query(
        spark, stream.writeStream.format("parquet").option("path", path), folder, name
    )
    return spark.read.schema(stream.schema).parquet(path)


def upsert_into_table(
    aggregate: DataFrame, keys: Sequence[str], output_dir: str | None, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into a `KeyedTable` and return the full table."""
    folder = output_folder(aggregate.sparkSession, output_dir)
    table = KeyedTable(
        aggregate.sparkSession, subpath(folder, name), aggregate.schema, keys
    )

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        if batch_no in table.versions():
            # A replayed batch is already committed, but must be consumed to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            table.commit(batch_no, batch)

    for_each_batch(aggregate, upsert_batch, folder, name)
    return table.read()


def for_each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], folder: str, name: str
) -> None:
    """Call `handle` with each micro-batch and its ID. The last batch may be replayed on restart."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handle)
    _run_query(stream.sparkSession, writer, folder, name)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, name: str
) -> None:
    interval = spark.conf.get(TRIGGER_INTERVAL_CONF, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpointed = writer.option(
        "checkpointLocation", subpath(folder, "_checkpoints", name)
    )
    query = checkpointed.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
