import pytest

from tests.odd_rows import SPRING_TS
from tests.support import (
    assert_every_line_is_stored_once,
    assert_same_rows,
    read_rows,
    run_sql,
    run_reference_query,
    stopped_at,
    write_rows,
)
from wardline.plans import loading
from wardline.sources.schemas import DIAGNOSES, LANDED_LINES
from wardline.sources.tables import read_raw_tables, read_table
from wardline.streaming import ingest


def test_load_is_idempotent_across_failures_and_reruns(
    spark, odd_dir, data_dir, output_dir
):
    write_rows(data_dir, LANDED_LINES, read_rows(odd_dir, LANDED_LINES))
    with stopped_at(loading, "write_parquet", call_no=3):
        loading.load_raw_files(spark, data_dir, output_dir)
    loading.load_raw_files(spark, data_dir, output_dir)
    loading.load_raw_files(spark, data_dir, output_dir)
    assert_every_line_is_stored_once(spark, data_dir, output_dir)

    # Only the header of file 3 has been loaded so far.
    lines = enumerate(["1,1,V58", "1,1,V58", "broken"], start=2)
    write_rows(
        data_dir,
        LANDED_LINES,
        [(3, line_no, "diagnoses", line, SPRING_TS) for line_no, line in lines],
    )
    loading.load_raw_files(spark, data_dir, output_dir)
    assert_every_line_is_stored_once(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "loaders",
    [
        (loading.load_raw_files, ingest.stream_load_files, ingest.stream_load_files),
        (ingest.stream_load_files, loading.load_raw_files, ingest.stream_load_files),
    ],
)
def test_batch_and_streaming_loads_can_be_interleaved(
    spark, odd_dir, data_dir, output_dir, loaders
):
    lines = read_rows(odd_dir, LANDED_LINES)
    for i, load in enumerate(loaders):
        write_rows(data_dir, LANDED_LINES, lines[i :: len(loaders)])
        file_counts_df = load(spark, data_dir, output_dir)
    assert_every_line_is_stored_once(spark, data_dir, output_dir)
    assert_same_rows(file_counts_df, run_reference_query(data_dir, "file_tallies"))


def test_new_checkpoint_does_not_duplicate_or_drop_rows(
    spark, odd_dir, data_dir, output_dir, monkeypatch
):
    lines = read_rows(odd_dir, LANDED_LINES)
    original_for_each_batch = ingest.for_each_batch
    write_rows(data_dir, LANDED_LINES, lines[::2])
    ingest.stream_load_files(spark, data_dir, output_dir)
    write_rows(data_dir, LANDED_LINES, lines[1::2])
    monkeypatch.setattr(
        ingest,
        "for_each_batch",
        lambda *args: original_for_each_batch(*args[:-1], "elsewhere"),
    )
    ingest.stream_load_files(spark, data_dir, output_dir)
    assert_every_line_is_stored_once(spark, data_dir, output_dir)


def test_uncommitted_load_is_not_visible_to_readers(
    spark, odd_dir, data_dir, output_dir
):
    def get_row_counts() -> list[int]:
        return [df.count() for df in read_raw_tables(spark, output_dir).values()]

    lines = read_rows(odd_dir, LANDED_LINES)
    committed_counts = [0, 0, 0, 0]
    for batch in (lines[::2], lines[1::2]):
        write_rows(data_dir, LANDED_LINES, batch)
        with stopped_at(loading, "write_parquet", call_no=6):
            loading.load_raw_files(spark, data_dir, output_dir)
        assert get_row_counts() == committed_counts
        streamed_count = ingest.stream_pivot_diagnoses(spark, output_dir).count()
        stored_df = read_table(spark, output_dir, DIAGNOSES)
        assert streamed_count == stored_df.select("encounter_id").distinct().count()
        loading.load_raw_files(spark, data_dir, output_dir)
        committed_counts = get_row_counts()


def test_reprocessing_deliveries_is_idempotent(spark, odd_dir, output_dir):
    loading.deliveries_to_features(spark, odd_dir, output_dir)
    features_df = loading.deliveries_to_features(spark, odd_dir, output_dir)
    assert_same_rows(
        features_df, run_reference_query(odd_dir, "deliveries_to_features")
    )
    assert_every_line_is_stored_once(spark, odd_dir, f"{output_dir}/delivered")
    row_count_report = run_sql(
        output_dir, f"FROM '{output_dir}/checks/row_count.csv/*.csv'"
    )
    assert_same_rows(row_count_report, [(features_df.count(),)])
