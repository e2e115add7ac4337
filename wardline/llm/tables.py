"""Corpus table schemas, and a reader that rebalances partitions for CPU-heavy text processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wardline.llm.shuffles import staged
from wardline.sources.schemas import BIGINT, STRING, Table
from wardline.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": BIGINT,
        "text": STRING,
        "lang": STRING,
        "source": STRING,
        "n_chars": BIGINT,
    },
    keys=("doc_id",),
)

PAGES = Table(
    "pages", {"page_id": BIGINT, "url": STRING, "html": STRING}, keys=("page_id",)
)

BENCHMARK = Table("benchmark", {"item_id": STRING, "text": STRING}, keys=("item_id",))


def read_and_rebalance(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, repartitioning it if its file layout would leave at least half the cores idle.

    Each Parquet row group is read by a single task, however expensive its texts are to process.
    A table with enough files or row groups for the cluster is returned without repartitioning.
    """
    df = read_table(spark, data_dir, table)
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    n_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df if 2 * n_nonempty_partitions > n_cores else staged(df.repartition(n_cores))
    )
