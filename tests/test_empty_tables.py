"""Tests for job behavior on empty input tables."""

import pytest

from tests.support import as_tuples
from wardline.model.statistics import input_drift
from wardline.plans import (
    audits,
    checks,
    exports,
    incremental,
    insights,
    loading,
    monitoring,
    preparation,
    scoring,
    training,
)
from wardline.sources.schemas import COHORT
from wardline.sources.tables import read_table
from wardline.streaming import ingest, models, watching


@pytest.mark.parametrize(
    "job",
    [
        loading.load_raw_files,
        incremental.upsert_latest_encounters,
        checks.check_class_balance,
        audits.approx_frequent_diagnoses,
        insights.list_duplicate_features,
        preparation.fit_category_vocabulary,
        preparation.build_design_matrix,
        preparation.one_hot_encode,
        preparation.stratified_split,
        scoring.report_unseen_categories,
        training.refine_saved_model,
        training.fit_linear_baseline,
        monitoring.confusion_matrix,
        monitoring.approx_ranking_metrics,
        monitoring.bootstrap_auc_interval,
        ingest.stream_feature_table,
        watching.stream_daily_checks,
        models.stream_score_encounters,
        models.stream_update_network,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "n_rows", "figures"),
    [
        (checks.run_analysis_checks, 1, (0, 0, *[None] * 15)),
        (checks.check_nulls, 1, (0, *[None] * 5)),
        (checks.check_duplicates, 1, (0, 0)),
        (checks.rule_metrics, 1, (None,) * 7),
        (audits.audit_raw_nulls, 21, (0, 0, 0)),
        (audits.audit_orphan_rows, 6, (0, 0, 0, 0)),
        (audits.approx_distinct_keys, 4, (0, 0)),
        (insights.feature_target_correlation, 15, (0, None)),
        (insights.approx_feature_quantiles, 75, (0, None)),
        (preparation.fit_count_statistics, 7, (0, None, None, None)),
        (scoring.evaluate_saved_model, 1, (*[0] * 9, None, 0, None)),
        (scoring.check_input_drift, 16, (0, 0, 0, None)),
        (training.backtest_by_quarter, 3, (0, 0, 0, *[None] * 4)),
        (scoring.permutation_importance, 16, (None, None)),
    ],
)
def test_reports_return_fixed_rows_with_zero_or_null_metrics(
    spark, empty_dir, job, n_rows, figures
):
    rows = as_tuples(job(spark, empty_dir))
    assert [row[-len(figures) :] for row in rows] == [figures] * n_rows


def test_exports_preserve_columns(spark, empty_dir):
    totals = exports.export_stage_tables(spark, empty_dir).collect()
    assert [row.n_columns for row in totals] == [
        5,
        9,
        8,
        4,
        4,
        7,
        7,
        3,
        4,
        7,
        7,
        4,
        19,
        24,
    ]
    assert {(row.n_rows, row.n_nulls, row.n_empty, row.n_chars) for row in totals} == {
        (0, 0, 0, 0)
    }


def test_tuning_defaults_to_lowest_cutoffs(spark, empty_dir):
    rules = as_tuples(checks.tune_rule_cutoffs(spark, empty_dir))
    assert len(rules) == 840
    assert [rule for rule in rules if rule[-1]] == [(1, 1, 1, 0, 0, 0, 0, None, True)]


def test_training_raises_descriptive_error(spark, empty_dir):
    with pytest.raises(ValueError, match="no input column with a value"):
        training.train_loss_by_epoch(spark, empty_dir)


def test_drift_is_undefined_against_an_empty_cohort(spark, sample_dir):
    cohort_df = read_table(spark, sample_dir, COHORT)
    (drift,) = input_drift(cohort_df.limit(0), cohort_df, ["gender"]).collect()
    assert drift.n_cohort == 0 < drift.n_current and drift.psi is None
