"""Test interoperability of training CSV input and published results with external tools."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from tests.support import as_tuples, assert_same_rows, run_sql
from wardline.model.settings import Settings
from wardline.plans import training


def write_quoted_csv(path: Path, rows) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows)
    return str(path)


def test_profiles_types_nulls_and_values_of_quoted_csv(spark, tmp_path):
    columns = {
        "encounter_id": ["1", "2", "3", "4", "5"],
        "target": ["0", "1", "NA", "1", ""],
        "dose.mg": [" 7 ", "7.0", "NA", "+.1e1", ""],
        "zeros": ["-0.0", "0", "#N/A N/A", "null", "0."],
        "serial": [str(2**62), str(2**62 + 1), "", "", ""],
        "code": ["007", "7", " NA", 'a "b",\nc', "None"],
        "wide": ["１", "1", "1", "1", "1"],
        "nothing": ["", "NaN", "n/a", "<NA>", ""],
    }
    path = write_quoted_csv(tmp_path / "set.csv", [columns, *zip(*columns.values())])
    expected = [
        ("dose.mg", "numeric", 5, 2, 2, 5.0),
        ("zeros", "numeric", 5, 2, 1, 0.0),
        ("serial", "numeric", 5, 3, 2, 2.0**62),
        ("code", "text", 5, 1, 4, None),
        ("wide", "text", 5, 0, 2, None),
        ("nothing", "numeric", 5, 5, 0, None),
    ]
    assert_same_rows(training.profile_training_csv(spark, path), expected)
    custom_nulls_profile_df = training.profile_training_csv(
        spark, path, missing_values=("１",)
    )
    numeric_columns = custom_nulls_profile_df.where("kind = 'numeric'").collect()
    assert {row.column_name for row in numeric_columns} == {"serial", "wide"}
    with pytest.raises(ValueError, match="lacks the column.* label"):
        training.profile_training_csv(spark, path, target="label")


def test_training_on_quoted_csv_with_nulls_preserves_numeric_types(
    spark, tmp_path, output_dir
):
    doses = ["NA", "", *range(198)]
    rows = [
        (dose, "north" if n % 3 else "", int(n > 100)) for n, dose in enumerate(doses)
    ]
    path = write_quoted_csv(tmp_path / "set.csv", [("dose", "ward", "target"), *rows])
    report = training.train_from_csv(
        spark, path, output_dir, settings=Settings(epochs=2)
    ).first()
    assert report.n_train + report.n_test == 200
    fill_values = run_sql(output_dir, "SELECT column_name, fill FROM saved_scaling")
    assert as_tuples(fill_values) == [("dose", 98.5)]
