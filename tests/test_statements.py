"""Jobs with a reference SQL query must match its result exactly, including on edge-case rows."""

import pytest

from tests.support import assert_same_rows, run_sql, run_reference_query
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
    stages,
)
from wardline.statements import load_statement

JOBS = [
    loading.load_raw_files,
    loading.deliveries_to_features,
    loading.detect_column_types,
    stages.dedup_patients,
    stages.dedup_encounters,
    stages.dedup_treatments,
    stages.dedup_diagnoses,
    stages.clean_patients,
    stages.clean_encounters,
    stages.clean_treatments,
    stages.pivot_diagnoses,
    stages.preprocess_encounters,
    stages.build_feature_table,
    exports.export_feature_csv,
    exports.export_stage_tables,
    incremental.refresh_features_incrementally,
    incremental.upsert_latest_encounters,
    checks.run_analysis_checks,
    checks.check_nulls,
    checks.check_duplicates,
    checks.check_class_balance,
    checks.rule_predictions,
    checks.rule_confusion,
    checks.rule_metrics,
    checks.tune_rule_cutoffs,
    audits.audit_raw_nulls,
    audits.audit_repeated_keys,
    audits.audit_dropped_encounters,
    audits.audit_orphan_rows,
    audits.audit_unmapped_values,
    audits.audit_label_changes,
    insights.list_duplicate_features,
    insights.readmission_by_category,
    insights.feature_target_correlation,
    preparation.fit_count_statistics,
    preparation.fit_category_vocabulary,
    preparation.impute_missing,
    preparation.standardize_counts,
    preparation.one_hot_encode,
    preparation.build_design_matrix,
    scoring.apply_saved_preprocessor,
    scoring.report_unseen_categories,
    scoring.check_input_drift,
    scoring.score_with_saved_model,
    scoring.score_raw_encounters,
    scoring.evaluate_saved_model,
    monitoring.confusion_matrix,
    monitoring.threshold_metrics,
    monitoring.roc_auc,
    monitoring.average_precision,
    monitoring.roc_pr_curve,
    monitoring.best_f1_threshold,
    monitoring.calibration_table,
    monitoring.compare_model_with_rule,
    monitoring.metrics_by_patient_group,
]

# Every other job shares its name with its reference query.
QUERY_NAME_OVERRIDES = {
    exports.export_feature_csv: "build_feature_table",
    exports.export_stage_tables: "stage_table_totals",
}


def test_custom_threshold_changes_predictions(spark, odd_dir):
    expected = run_sql(
        odd_dir, load_statement("threshold_metrics").replace("0.5", "0.3")
    )
    default_metrics = run_reference_query(odd_dir, "threshold_metrics")
    assert sum(expected["tp"].to_pylist()) > sum(default_metrics["tp"].to_pylist())
    assert_same_rows(
        monitoring.threshold_metrics(spark, odd_dir, threshold=0.3), expected
    )
