from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, write_rows
from wardline.llm.tables import DOCUMENTS, read_and_rebalance

ROWS = [
    (*row, None, None, None)
    for row in (*EDGE_CASE_ROWS, *((n, generate_text(20, n)) for n in range(50)))
]


def test_single_row_group_is_repartitioned_across_all_cores(spark, data_dir):
    write_rows(data_dir, DOCUMENTS, ROWS)
    docs_df = read_and_rebalance(spark, data_dir, DOCUMENTS)
    assert_same_rows(docs_df, ROWS)
    n_nonempty_partitions = docs_df.select(spark_partition_id()).distinct().count()
    assert n_nonempty_partitions == spark.sparkContext.defaultParallelism


def test_multi_file_table_is_read_directly_from_source_files(spark, data_dir):
    for offset in range(4):
        write_rows(data_dir, DOCUMENTS, ROWS[offset::4])
    docs_df = read_and_rebalance(spark, data_dir, DOCUMENTS)
    assert_same_rows(docs_df, ROWS)
    assert [data_dir in path for path in docs_df.inputFiles()] == [True] * 4


def test_empty_table_preserves_columns(spark, data_dir):
    write_rows(data_dir, DOCUMENTS, [])
    docs_df = read_and_rebalance(spark, data_dir, DOCUMENTS)
    assert (docs_df.columns, docs_df.collect()) == (list(DOCUMENTS.types), [])
