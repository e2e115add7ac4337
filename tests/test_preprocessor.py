from datetime import date

import numpy as np
import pytest

from tests.support import as_tuples, assert_same_rows, run_reference_query, write_rows
from wardline.model import preprocessor as preprocessing
from wardline.model.dataset import read_cohort
from wardline.model.preprocessor import Preprocessor
from wardline.model.statistics import numeric_statistics
from wardline.plans import preparation, scoring
from wardline.sources.schemas import COHORT, SAVED_CATEGORIES
from wardline.sources.tables import small_table


def test_statistics_are_exact_and_numerically_stable(spark):
    rng = np.random.default_rng(0)
    columns = {
        "spread_out": rng.normal(size=1_000),
        "far_from_zero": 1e12 + rng.integers(0, 10, 1_000),
        "with_gaps": np.where(
            rng.random(1_000) < 0.3, np.nan, rng.integers(0, 500, 1_000)
        ),
        "constant": np.full(1_000, 0.1),
    }
    df = small_table(
        spark,
        zip(*columns.values()),
        ", ".join(f"{column} double" for column in columns),
    )
    for name, n_missing, median, mean, std in numeric_statistics(
        df, [*columns]
    ).collect():
        values = columns[name]
        imputed = np.nan_to_num(values, nan=np.nanmedian(values))
        assert (n_missing, median) == (np.isnan(values).sum(), np.nanmedian(values))
        assert mean == pytest.approx(imputed.mean(), rel=1e-12)
        assert std == pytest.approx((imputed - median).std(), rel=1e-9, abs=0)


@pytest.mark.parametrize(
    "job",
    [
        preparation.impute_missing,
        preparation.standardize_counts,
        preparation.one_hot_encode,
        preparation.build_design_matrix,
    ],
)
def test_handles_constant_tied_and_all_null_columns(spark, data_dir, job):
    rows = [
        (
            n,
            None,
            n % 2,
            None,
            5,
            count,
            *[n] * 4,
            text,
            "" if n % 2 else None,
            *[text] * 7,
        )
        for n, (count, text) in enumerate(
            [(1, "b"), (2, "a"), (3, "b"), (10, "a"), (None, "")]
        )
    ]
    write_rows(data_dir, COHORT, rows)
    assert_same_rows(job(spark, data_dir), run_reference_query(data_dir, job.__name__))


def test_handles_vocabularies_too_large_to_broadcast(
    spark, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(preprocessing, "MAX_BROADCAST_BYTES", 250_000)
    monkeypatch.setattr(preprocessing, "CATEGORIES_PER_SAVED_ROW", 7)
    expected = run_reference_query(odd_dir, "build_design_matrix")
    assert_same_rows(
        preparation.build_design_matrix(spark, odd_dir, output_dir), expected
    )
    assert_same_rows(
        scoring.apply_saved_preprocessor(spark, odd_dir, model_dir=output_dir), expected
    )
    preprocessor = Preprocessor.load(spark, output_dir)
    assert (
        sum(column.n_bytes for column in preprocessor.text)
        > preprocessing.MAX_BROADCAST_BYTES
    )


def test_encodes_known_categories_as_slots_and_unseen_as_null(spark):
    schema = "code string, flag boolean"
    train_df = small_table(
        spark, [("b", True), ("b", False), ("a", True), (None, False)], schema
    )
    preprocessor = Preprocessor.fit(train_df, train_df.columns)
    test_df = small_table(
        spark, [("a", True), ("b", False), ("", True), ("B", True)], schema
    )
    assert preprocessor.width == 3
    assert as_tuples(preprocessor.encode(test_df)) == [
        (1, 1.0),
        (2, -1.0),
        (2, 1.0),
        (None, 1.0),
    ]


def test_missing_column_error_includes_column_name(spark, sample_dir):
    cohort_df = read_cohort(spark, sample_dir).rows
    with pytest.raises(ValueError, match="lacks the column.* race"):
        Preprocessor.load(spark, sample_dir).encode(cohort_df.drop("race"))


def test_rejects_duplicate_categories(spark, data_dir):
    write_rows(data_dir, SAVED_CATEGORIES, [("race", 0, "a", ["a", "b", "a"])])
    with pytest.raises(Exception, match="categories of race are not distinct"):
        preprocessing.load_text(spark, data_dir)


def test_encodes_dates_as_categories(spark):
    dates_df = small_table(
        spark, [(date(2024, 5, 2),), (date(2024, 5, 1),), (None,)], "day date"
    )
    assert as_tuples(Preprocessor.fit(dates_df, ["day"]).encode(dates_df)) == [
        (1,),
        (0,),
        (0,),
    ]


def test_categorical_columns_reuse_one_broadcast(spark):
    df = spark.createDataFrame(
        [("x", "x", "y"), ("y", "z", "y")], "a string, b string, c string"
    )
    encoded_df = Preprocessor.fit(df, df.columns).encode(df.toDF("b", "a", "c"))
    assert encoded_df.collect() == [(2, 0, 4), (None, None, 4)]
    plan = (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2
