import random
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from tests.odd_rows import SPRING_TS
from tests.support import (
    as_tuples,
    assert_same_rows,
    run_reference_query,
    stopped_at,
    write_rows,
)
from wardline.plans import incremental
from wardline.sources import keyed_table
from wardline.sources.schemas import BIGINT, DIAGNOSES, PATIENTS, RAW_TABLES, STRING
from wardline.sources.tables import read_raw_tables, small_table


def generate_random_load(spark, rng: random.Random, data_dir: str) -> dict:
    """Generate a load with few distinct keys, to force updates, and append it to `data_dir`."""
    values_by_type = {
        BIGINT: [None, 1, 2, 3],
        STRING: [None, "", "[0-10)", " Up", "Ch", "Yes"],
    }
    key_values = {"encounter_id": [None, *range(25)], "patient_nbr": [None, *range(20)]}
    # Each load assigns encounter 99 a lower patient_nbr; only the first has a matching patient row.
    n_prior_loads = len(list(Path(data_dir, "encounters.parquet").glob("*")))
    fixed_rows = {
        "patients": [(99, "[0-10)", "Male", "Other", SPRING_TS)],
        "encounters": [(99, 99 - n_prior_loads, 1, 1, 1, 1, 1, SPRING_TS, SPRING_TS)],
        "treatments": [(99, 1, 1, 1, "No", "No", "No", SPRING_TS)],
    }
    load = {}
    for table in RAW_TABLES:
        column_choices = [
            key_values.get(name, values_by_type.get(data_type, [SPRING_TS]))
            for name, data_type in table.types.items()
        ]
        rows = [
            tuple(map(rng.choice, column_choices)) for _ in range(20)
        ] + fixed_rows.get(table.name, [])
        write_rows(data_dir, table, rows)
        load[table.name] = small_table(spark, rows, table.schema)
    return load


def test_incremental_merge_matches_full_rebuild(spark, data_dir, output_dir):
    rng = random.Random(3)
    store = incremental.FeatureStore(spark, output_dir)
    load_no_by_row, n_removed = {}, 0
    for load_no in (1, 2, 3):
        load = generate_random_load(spark, rng, data_dir)
        store.merge(load, load_no)
        expected = as_tuples(run_reference_query(data_dir, "features_by_encounter"))
        n_removed += len(
            {row[0] for row in load_no_by_row} - {row[0] for row in expected}
        )
        load_no_by_row = {row: load_no_by_row.get(row, load_no) for row in expected}
        assert_same_rows(
            store.features.read(),
            [
                (*row, changed_in_load)
                for row, changed_in_load in load_no_by_row.items()
            ],
        )
    assert n_removed > 0

    store.merge(load, 4)
    assert store.features.changes_after(3).isEmpty()


def test_next_merge_recovers_from_interrupted_merge(spark, data_dir, output_dir):
    rng = random.Random(4)
    store = incremental.FeatureStore(spark, output_dir)
    store.merge(generate_random_load(spark, rng, data_dir), 1)
    snapshot = as_tuples(store.features.read())
    with stopped_at(
        keyed_table, "write_parquet", when=lambda _, path, *__: "/features/" in path
    ):
        store.merge(generate_random_load(spark, rng, data_dir), 2)
    assert_same_rows(store.features.read(), snapshot)

    store.merge(generate_random_load(spark, rng, data_dir), 3)
    features_df = store.features.read().drop("changed_in_load")
    assert_same_rows(
        features_df, run_reference_query(data_dir, "features_by_encounter")
    )


def test_rerun_ingests_rows_appended_to_last_load(spark, data_dir, output_dir):
    rng = random.Random(5)
    for _ in range(2):
        generate_random_load(spark, rng, data_dir)
        features_df = incremental.refresh_features_incrementally(
            spark, data_dir, output_dir, ()
        )
    assert_same_rows(
        features_df.drop("changed_in_load"),
        run_reference_query(data_dir, "features_by_encounter"),
    )


def count_rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def test_single_row_merge_reads_under_ten_percent_of_stored_rows(
    spark, larger_dir, output_dir
):
    store = incremental.FeatureStore(spark, output_dir)
    raw_tables = read_raw_tables(spark, larger_dir)
    store.merge(raw_tables, 1)
    n_stored = sum(
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("*.parquet")
    )
    encounters = run_reference_query(larger_dir, "preprocess_encounters").to_pandas()
    encounter_id, patient_nbr = (
        encounters.drop_duplicates("patient_nbr", keep=False).iloc[0, :2].map(int)
    )

    loads = {
        DIAGNOSES: (encounter_id, 1, "!", SPRING_TS),
        PATIENTS: (patient_nbr, "", "", "!", SPRING_TS),
    }
    for load_no, (table, row) in enumerate(loads.items(), start=2):
        load = {
            raw_table.name: small_table(spark, [], raw_table.schema)
            for raw_table in RAW_TABLES
        }
        load[table.name] = small_table(spark, [row], table.schema)
        n_read = count_rows_read(spark, partial(store.merge, load, load_no))
        assert 0 < n_read < n_stored / 10
        changed_df = store.features.read().where(f"changed_in_load = {load_no}")
        assert as_tuples(changed_df.select("encounter_id")) == [(encounter_id,)]


def test_upsert_is_idempotent(spark, odd_dir, output_dir):
    first_result = as_tuples(
        incremental.upsert_latest_encounters(spark, odd_dir, output_dir)
    )
    assert_same_rows(
        incremental.upsert_latest_encounters(spark, odd_dir, output_dir), first_result
    )
