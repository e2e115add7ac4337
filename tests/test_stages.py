from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import BooleanType

from tests import odd_rows
from tests.odd_rows import SPRING_TS
from tests.support import (
    as_tuples,
    assert_same_rows,
    run_sql,
    run_reference_query,
    stopped_at,
    write_rows,
)
from wardline.plans import checks, stages
from wardline.sources.schemas import PATIENTS, RAW_TABLES, TREATMENTS


def stored(directory: str, table_name: str):
    return run_sql(directory, f"FROM {table_name}")


def test_preprocessing_overwrites_only_its_nine_tables(
    spark, sample_dir, odd_dir, output_dir
):
    stages.preprocess_encounters(spark, odd_dir, output_dir)
    Path(output_dir, "notes.txt").write_text("keep me")
    stages.preprocess_encounters(spark, sample_dir, output_dir)
    assert len(list(Path(output_dir).iterdir())) == 10
    for stage in stages.PREPROCESSING_STAGES:
        assert_same_rows(
            stored(output_dir, stage.name), run_reference_query(sample_dir, stage.name)
        )


def test_resumed_refresh_reuses_only_completed_tables(spark, data_dir, output_dir):
    for table in RAW_TABLES:
        write_rows(data_dir, table, odd_rows.ROWS_BY_TABLE[table])
    with stopped_at(stages, "write_table", call_no=6):
        stages.refresh_stage_tables(spark, data_dir, output_dir)
    completed_files = set(Path(output_dir, "clean_patients.parquet").iterdir())

    report = sorted(as_tuples(stages.refresh_stage_tables(spark, data_dir, output_dir)))
    assert [run for *_, run in report] == [1] * 5 + [2] * 5
    assert set(Path(output_dir, "clean_patients.parquet").iterdir()) == completed_files
    for _, name, n_rows, _ in report:
        assert_same_rows(stored(output_dir, name), run_reference_query(data_dir, name))
        assert n_rows == stored(output_dir, name).num_rows

    write_rows(data_dir, PATIENTS, [(0, "[20-30)", "Male", "Other", SPRING_TS)])
    report = stages.refresh_stage_tables(spark, data_dir, output_dir)
    assert {row.written_in_run for row in report.collect()} == {1}
    table_name = stages.FEATURE_TABLE
    assert_same_rows(
        stored(output_dir, table_name), run_reference_query(data_dir, table_name)
    )


def test_clean_treatments_accepts_boolean_diabetesmed(spark, data_dir):
    table = replace(TREATMENTS, types=TREATMENTS.types | {"diabetesmed": BooleanType()})
    flags = [(1, True), (2, True), (2, False), (3, None), (4, None), (4, True)]
    write_rows(
        data_dir,
        table,
        [(key, 1, 1, 1, "Up", "Ch", flag, SPRING_TS) for key, flag in flags],
    )
    cleaned_df = stages.clean_treatments(spark, data_dir).select(
        "encounter_id", "diabetesmed"
    )
    assert_same_rows(cleaned_df, [(1, "Yes"), (2, "No"), (3, "No"), (4, "Yes")])


def test_missing_column_raises_instead_of_using_defaults(spark, data_dir):
    types = {
        name: data_type for name, data_type in PATIENTS.types.items() if name != "race"
    }
    write_rows(
        data_dir, replace(PATIENTS, types=types), [(1, "[0-10)", "Male", SPRING_TS)]
    )
    with pytest.raises(ValueError, match="lacks the column.* race"):
        stages.clean_patients(spark, data_dir)


def test_checks_write_six_results_in_class_order(spark, odd_dir, output_dir):
    checks.run_analysis_checks(spark, odd_dir, output_dir)
    assert len(list(Path(output_dir).glob("*.csv"))) == 6
    for name, query_name in {
        "duplicate_counts": "check_duplicates",
        "class_balance": "check_class_balance",
        "rule_confusion": "rule_confusion",
        "rule_metrics": "rule_metrics",
    }.items():
        actual = run_sql(output_dir, f"FROM '{output_dir}/{name}.csv/*.csv'")
        assert as_tuples(actual) == as_tuples(run_reference_query(odd_dir, query_name))


def test_refresh_database_overwrites_only_stage_tables(spark, odd_dir):
    spark.sql("CREATE DATABASE ward")
    for table in ("patients", "encounters", "treatments", "diagnoses"):
        spark.catalog.createTable(f"ward.{table}", f"{odd_dir}/{table}.parquet")
    for existing_table in ("build_feature_table", "other"):
        spark.range(1).toDF("target").write.saveAsTable(f"ward.{existing_table}")

    report = stages.refresh_database(spark, "ward").collect()
    all_totals = run_reference_query(odd_dir, "stage_table_totals").to_pylist()
    totals_by_table = {row["table_name"]: row for row in all_totals}
    assert [row.table_name for row in report] == [stage.name for stage in stages.STAGES]
    for name, column_names, *counts in report:
        expected = run_reference_query(odd_dir, name)
        assert column_names.split(",") == expected.column_names
        assert counts == [
            totals_by_table[name][metric] for metric in ("n_rows", "n_nulls", "n_chars")
        ]
        assert_same_rows(spark.sql(f"SELECT * FROM ward.{name}"), expected)
    assert spark.table("ward.other").count() == 1
