"""Tests for the volume of data that training jobs collect to the driver."""

from dataclasses import replace

import numpy as np

from tests.traffic import sum_stage_metric, write_synthetic_tables
from wardline.model.settings import Settings
from wardline.plans import training
from wardline.sources.schemas import COHORT, RAW_TABLES
from wardline.sources.storage import list_names, shared_folder

# The network is wide enough that its state dominates the task result size.
WIDE_NETWORK_SETTINGS = Settings(
    epochs=1, hidden_units=(600, 600), dropout=(0, 0), n_shards=4
)
STATE_BYTES = 12 * 600 * 600


def measure_result_size_ratio(
    spark, data_dir: str, job, tables=(COHORT,), **options
) -> float:
    """Return a job's total task result size as a multiple of the model state size."""
    write_synthetic_tables(spark, data_dir, tables, 120)
    n_bytes = sum_stage_metric(
        spark,
        "resultSize",
        lambda: job(spark, data_dir, settings=WIDE_NETWORK_SETTINGS, **options),
    )
    return n_bytes / STATE_BYTES


def test_cross_validation_collects_one_state_per_fold_and_epoch(spark, data_dir):
    assert (
        2
        < measure_result_size_ratio(
            spark, data_dir, training.cross_validate_network, n_folds=2
        )
        < 3
    )


def test_raw_to_model_collects_one_state_per_epoch(spark, data_dir):
    assert (
        1
        < measure_result_size_ratio(spark, data_dir, training.raw_to_model, RAW_TABLES)
        < 2
    )


def test_tuning_collects_one_state_per_learning_rate_and_epoch(spark, data_dir):
    grid = {"learning_rates": (0.001, 0.01), "epoch_counts": (1,)}
    assert (
        2
        < measure_result_size_ratio(
            spark, data_dir, training.tune_training_settings, **grid
        )
        < 3
    )


def test_train_and_evaluate_collects_one_state_per_epoch(spark, data_dir):
    assert (
        1 < measure_result_size_ratio(spark, data_dir, training.train_and_evaluate) < 2
    )


def test_fit_and_predict_collects_one_state_per_epoch(spark, data_dir):
    assert 1 < measure_result_size_ratio(spark, data_dir, training.fit_and_predict) < 2


def test_continue_training_collects_one_state_per_epoch(spark, data_dir):
    assert (
        1 < measure_result_size_ratio(spark, data_dir, training.continue_training) < 2
    )


def test_fit_network_weights_collects_one_state_per_epoch(spark, data_dir):
    assert (
        1 < measure_result_size_ratio(spark, data_dir, training.fit_network_weights) < 2
    )


def test_train_loss_by_epoch_collects_one_state_per_epoch(spark, data_dir):
    assert (
        1 < measure_result_size_ratio(spark, data_dir, training.train_loss_by_epoch) < 2
    )


def measure_three_epoch_result_size_ratio(
    spark, data_dir: str, job, tables=(COHORT,), **options
) -> float:
    def run_three_epochs(spark, data_dir, settings):
        return job(spark, data_dir, settings=replace(settings, epochs=3), **options)

    return measure_result_size_ratio(spark, data_dir, run_three_epochs, tables)


def test_raw_to_model_collects_only_final_state(spark, data_dir):
    size_ratio = measure_three_epoch_result_size_ratio(
        spark, data_dir, training.raw_to_model, RAW_TABLES
    )
    assert 1 < size_ratio < 2


def test_tuning_collects_only_candidate_states(spark, data_dir):
    grid = {"learning_rates": (0.001, 0.01), "epoch_counts": (2, 4)}
    assert (
        4
        < measure_result_size_ratio(
            spark, data_dir, training.tune_training_settings, **grid
        )
        < 5
    )


def test_train_and_evaluate_collects_only_final_state(spark, data_dir):
    assert (
        1
        < measure_three_epoch_result_size_ratio(
            spark, data_dir, training.train_and_evaluate
        )
        < 2
    )


def test_fit_and_predict_collects_only_final_state(spark, data_dir):
    assert (
        1
        < measure_three_epoch_result_size_ratio(
            spark, data_dir, training.fit_and_predict
        )
        < 2
    )


def test_continue_training_collects_only_final_state_per_run(
    spark, data_dir, output_dir
):
    def stop_and_resume(spark, data_dir, settings):
        training.continue_training(
            spark, data_dir, output_dir, stop_after=1, settings=settings
        )
        training.continue_training(spark, data_dir, output_dir, settings=settings)

    assert (
        2 < measure_three_epoch_result_size_ratio(spark, data_dir, stop_and_resume) < 3
    )


def test_fit_network_weights_collects_only_final_state(spark, data_dir):
    assert (
        1
        < measure_three_epoch_result_size_ratio(
            spark, data_dir, training.fit_network_weights
        )
        < 2
    )


def test_train_loss_by_epoch_collects_only_final_state(spark, data_dir):
    assert (
        1
        < measure_three_epoch_result_size_ratio(
            spark, data_dir, training.train_loss_by_epoch
        )
        < 2
    )
