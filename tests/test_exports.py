import csv
import gzip
from pathlib import Path

from tests.traffic import write_synthetic_tables
from wardline.plans.exports import export_stage_tables
from wardline.sources.schemas import RAW_TABLES


def test_stage_tables_are_exported_as_standard_gzip_csv(spark, data_dir, output_dir):
    write_synthetic_tables(spark, data_dir, RAW_TABLES, 500)
    totals = export_stage_tables(spark, data_dir, output_dir).collect()
    assert len(totals) == 14
    for name, n_rows, n_columns, *_ in totals:
        compressed_parts = [
            file.read_bytes() for file in Path(output_dir, f"{name}.csv").glob("part-*")
        ]
        csv_texts = [gzip.decompress(part).decode() for part in compressed_parts]
        rows = [row for text in csv_texts for row in csv.DictReader(text.splitlines())]
        assert len(rows) == n_rows == 500 and len(rows[0]) == n_columns
        assert sum(map(len, compressed_parts)) < sum(map(len, csv_texts)) / 2
