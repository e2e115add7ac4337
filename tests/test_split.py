from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tests.support import as_tuples, assert_same_rows, read_rows
from wardline.operators import split
from wardline.plans.preparation import check_patient_overlap, stratified_split
from wardline.sources.schemas import COHORT
from wardline.sources.tables import small_table


def create_labelled_df(spark, n_rows: int):
    return spark.range(n_rows).withColumn("target", (col("id") % 7 < 2).cast("long"))


@pytest.mark.parametrize(
    ("sizes", "share", "wanted"),
    [
        ((1151, 3849), 0.2, (230, 770)),
        ((912, 520), 0.2, (183, 104)),
        ((1, 1), 0.2, (1, 0)),
        ((0, 15), 0.2, (0, 3)),
        ((50, 50), 0.07, (4, 3)),
        ((0, 0), 0.2, (0, 0)),
    ],
)
def test_allocate_class_counts(sizes, share, wanted):
    assert split.allocate_class_counts(dict(enumerate(sizes)), share) == dict(
        enumerate(wanted)
    )


def test_split_covers_all_labelled_rows_with_exact_class_counts(spark, odd_dir):
    rows = as_tuples(stratified_split(spark, odd_dir, test_size=0.3))
    labelled_rows = [
        (row[0], row[2]) for row in read_rows(odd_dir, COHORT) if row[2] in (0, 1)
    ]
    assert_same_rows([row[:2] for row in rows], labelled_rows)
    test_counts = Counter(
        target for _, target, split_name in rows if split_name == "test"
    )
    assert test_counts == split.allocate_class_counts(
        Counter(target for _, target in labelled_rows), 0.3
    )


def test_split_depends_only_on_seed(spark, monkeypatch):
    def get_test_ids(df, seed: int) -> set[int]:
        splits = split.hold_out(df, "id", "target", {"test": 0.2}, seed)
        return {row.id for row in df.where(splits.column == "test").collect()}

    df = create_labelled_df(spark, 20_000)
    holdout_ids = get_test_ids(df, 42)
    assert len(holdout_ids) == 4_000
    assert all(
        330 < n < 470
        for n in Counter(row_id // 2_000 for row_id in holdout_ids).values()
    )
    assert 700 < len(holdout_ids & get_test_ids(df, 43)) < 900
    # Use fewer bits per pass so the boundary search takes as many passes as on a very large table.
    monkeypatch.setattr(split, "BITS_PER_PASS", 3)
    assert get_test_ids(df.orderBy(desc("id")).repartition(7), 42) == holdout_ids


def test_counts_patient_overlap_between_train_and_test(spark, odd_dir):
    patient_by_encounter = {row[0]: row[1] for row in read_rows(odd_dir, COHORT)}
    encounter_counts = {"train": Counter(), "test": Counter()}
    for encounter_id, _, split_name in stratified_split(spark, odd_dir).collect():
        encounter_counts[split_name][patient_by_encounter[encounter_id]] += 1
    overlap = (encounter_counts["train"].keys() & encounter_counts["test"].keys()) - {
        None
    }
    expected = [
        (
            split_name,
            counts.total(),
            len(counts.keys() - {None}),
            sum(map(counts.get, overlap)),
            len(overlap),
        )
        for split_name, counts in encounter_counts.items()
    ]
    assert overlap
    assert_same_rows(check_patient_overlap(spark, odd_dir), expected)


def test_remainder_rows_are_assigned_to_first_folds(spark):
    df = create_labelled_df(spark, 23)
    folds = split.stratified_folds(df, "id", "target", 5, seed=42)
    fold_sizes = Counter(as_tuples(df.select("target", folds.column)))
    assert [fold_sizes[0, fold] for fold in range(1, 6)] == [3, 3, 3, 3, 3]
    assert [fold_sizes[1, fold] for fold in range(1, 6)] == [2, 2, 2, 1, 1]


def test_duplicate_rows_get_unique_ids(spark, monkeypatch):
    monkeypatch.setattr(split, "COPIES_PER_TASK", 4)
    rows = [("a", None)] * 10 + [(None, "a"), ("", "a"), (None, None), (None, None)]
    df = small_table(spark, rows, "x string, y string")
    rows_with_ids = as_tuples(split.with_row_ids(df, "id"))
    assert_same_rows([row[:2] for row in rows_with_ids], rows)
    assert len({row[2] for row in rows_with_ids}) == len(rows)
    assert_same_rows(split.with_row_ids(df.repartition(5), "id"), rows_with_ids)
