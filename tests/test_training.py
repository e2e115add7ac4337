import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests import brute_force
from tests.support import (
    as_tuples,
    assert_same_rows,
    read_rows,
    run_sql,
    run_reference_query,
    write_rows,
)
from wardline.model.settings import Settings
from wardline.operators.split import allocate_class_counts
from wardline.plans import preparation, training
from wardline.sources.schemas import COHORT
from wardline.sources.tables import write_table

FAST_SETTINGS = Settings(epochs=3)


def test_default_network_generalizes_to_holdout_set(spark, larger_dir, output_dir):
    (report,) = training.train_and_evaluate(spark, larger_dir, output_dir).collect()
    class_counts = dict(
        as_tuples(run_sql(larger_dir, "SELECT target, count(*) FROM cohort GROUP BY 1"))
    )
    assert {
        0: report.tn + report.fp,
        1: report.fn + report.tp,
    } == allocate_class_counts(class_counts, 0.2)
    assert report.n_train + report.n_test == sum(class_counts.values())
    assert 0.73 < report.roc_auc < 0.93

    losses = run_sql(
        output_dir, f"FROM '{output_dir}/model/losses.csv/*.csv'"
    ).to_pylist()
    assert [row["n_rows"] for row in losses] == [report.n_train] * 25
    assert 0 < losses[-1]["loss"] < losses[0]["loss"]
    confusion_matrix = run_sql(
        output_dir, f"FROM '{output_dir}/model/confusion_matrix.csv'"
    )
    assert confusion_matrix["pred_1"].to_pylist() == [report.fp, report.tp]
    metrics_path = Path(output_dir, "model", "metrics.json")
    assert json.loads(metrics_path.read_text())["roc_auc"] == report.roc_auc

    weights = brute_force.load_saved_weights(f"{output_dir}/model")
    x, y = brute_force.design_matrix(larger_dir, "build_design_matrix", len(weights[0]))
    assert brute_force.roc_auc(brute_force.logits(weights, x), y) > 0.78


def test_trains_model_end_to_end_from_raw_tables(spark, odd_dir, output_dir):
    (report,) = training.raw_to_model(
        spark, odd_dir, output_dir, Settings(epochs=8)
    ).collect()
    (expected,) = run_reference_query(odd_dir, "run_analysis_checks").to_pylist()
    n_labelled = expected["n_class_0"] + expected["n_class_1"]
    assert (report.n_rows, report.rule_f1) == (expected["total_rows"], expected["f1"])
    assert (report.n_train + report.n_test, report.n_test) == (
        n_labelled,
        math.ceil(n_labelled / 5),
    )
    assert report.tn + report.fp + report.fn + report.tp == report.n_test
    assert 0.65 < report.roc_auc < 0.93
    assert len(list(Path(output_dir).iterdir())) == 5


def test_predictions_are_reproducible_from_saved_weights(spark, sample_dir, output_dir):
    scores_df = training.fit_and_predict(spark, sample_dir, output_dir, FAST_SETTINGS)
    split_df = preparation.stratified_split(spark, sample_dir)
    assert_same_rows(scores_df.select(*split_df.columns), split_df)
    weights = brute_force.load_saved_weights(output_dir)
    x, _ = brute_force.design_matrix(sample_dir, "build_design_matrix", len(weights[0]))
    probabilities = 1 / (1 + np.exp(-brute_force.logits(weights, x)))
    assert_same_rows(scores_df.select("probability"), zip(probabilities.tolist()))

    units_df = training.fit_network_weights(
        spark, sample_dir, output_dir, FAST_SETTINGS
    )
    shapes_df = units_df.groupBy("layer", "n_weights").count()
    assert_same_rows(shapes_df, [(1, x.shape[1], 128), (2, 128, 64), (3, 64, 1)])
    assert all(map(np.array_equal, brute_force.load_saved_weights(output_dir), weights))


def test_fine_tuning_matches_single_node_adam_reference(spark, odd_dir, output_dir):
    x, y = brute_force.design_matrix(odd_dir, "apply_saved_preprocessor", 334)
    losses = brute_force.full_batch_losses(
        brute_force.load_saved_weights(odd_dir), x, y, n_steps=10
    )
    assert_same_rows(
        training.refine_saved_model(spark, odd_dir, output_dir),
        enumerate(map(float, losses)),
    )
    refined_weights = brute_force.load_saved_weights(f"{output_dir}/refined_model")
    assert brute_force.mean_loss(refined_weights, x, y) == pytest.approx(
        losses[-1], rel=1e-5
    )


def test_cross_validation_rejects_too_few_rows(spark, sample_dir, data_dir):
    rows = [
        (n, n, n % 2, *row[3:])
        for n, row in enumerate(read_rows(sample_dir, COHORT)[:8])
    ]
    write_rows(data_dir, COHORT, rows)
    with pytest.raises(ValueError, match="5 folds need at least 5"):
        training.cross_validate_network(spark, data_dir)


def test_linear_baseline_minimizes_regularized_loss(spark, odd_dir):
    coefficients = np.log(
        [odds for _, odds in training.fit_linear_baseline(spark, odd_dir).collect()]
    )
    x, y = brute_force.design_matrix(odd_dir, "build_design_matrix", 2_000)
    design = np.column_stack([np.ones(len(y)), x[:, :7]])
    gradient = design.T @ (1 / (1 + np.exp(-design @ coefficients)) - y) / len(y)
    assert gradient + 0.001 * np.r_[0, coefficients[1:]] == pytest.approx(
        np.zeros(8), abs=1e-10
    )


def test_tuning_tests_and_saves_only_best_model(spark, sample_dir, output_dir):
    trials_df = training.tune_training_settings(
        spark, sample_dir, output_dir, (1e-6, 0.01), (1, 4)
    )
    best, *other_trials = trials_df.orderBy(desc("is_best")).collect()
    assert (best.learning_rate, best.n_fit, best.n_valid, len(other_trials)) == (
        0.01,
        384,
        96,
        3,
    )
    assert best.test_roc_auc > 0.65
    for trial in other_trials:
        assert trial.valid_roc_auc < best.valid_roc_auc
        assert not trial.is_best and trial.test_roc_auc is None
    saved_settings = json.loads(Path(output_dir, "settings.json").read_text())
    assert (saved_settings["learning_rate"], saved_settings["epochs"]) == (
        best.learning_rate,
        best.epochs,
    )


@pytest.mark.parametrize(
    "wrong", [{"epochs": 0}, {"dropout": (0.5,)}, {"dropout": (0.5, 1)}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
