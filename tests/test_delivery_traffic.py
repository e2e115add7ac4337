from tests.odd_rows import SPRING_TS
from tests.support import assert_same_rows, write_rows
from tests.traffic import write_synthetic_tables
from wardline.operators.merging import merge_actions
from wardline.plans import loading
from wardline.sources.schemas import LANDED_LINES, RAW_TABLES


def test_merge_compares_only_potentially_affected_encounters(
    spark, data_dir, monkeypatch
):
    compared_counts = []

    def merge_actions_spy(before, after, columns):
        compared_counts.extend([before.count(), after.count()])
        return merge_actions(before, after, columns)

    monkeypatch.setattr(loading, "merge_actions", merge_actions_spy)
    write_synthetic_tables(spark, data_dir, RAW_TABLES, 1_000, patient_nbr="id div 2")
    # Synthetic data: a lower-sorting row for a patient with two encounters, and a second diagnosis.
    landed_lines = [
        (1, 2, "patients", "4,0,Male,Other", SPRING_TS),
        (2, 2, "diagnoses", "5,2,9", SPRING_TS),
    ]
    write_rows(data_dir, LANDED_LINES, landed_lines)

    actions_df = loading.deliveries_to_features(spark, data_dir).select(
        "encounter_id", "action"
    )
    expected = [(n, "updated" if n in (5, 8, 9) else "unchanged") for n in range(1_000)]
    assert_same_rows(actions_df, expected)
    assert max(compared_counts) < 100
