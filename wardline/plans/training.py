"""Jobs for training, tuning and validating the readmission network."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, size
from pyspark.sql.types import StructType

from wardline.model import selection
from wardline.model.backtest import backtest
from wardline.model.classifier import Model
from wardline.model.dataset import DataSet, input_columns, read_cohort
from wardline.model.evaluation import (
    REPORTED_CELLS,
    REPORTED_METRICS,
    model_destination,
    publish_evaluation,
)
from wardline.model.experiment import Experiment, train_resumably
from wardline.model.linear import fit_logistic
from wardline.model.preprocessor import Preprocessor
from wardline.model.settings import DEFAULT_SETTINGS, SETTINGS_FILE, Settings
from wardline.model.shards import Shards, small_shard_count
from wardline.model.statistics import input_profile
from wardline.model.training import Epoch, refine
from wardline.operators.encounters import build_encounter_table
from wardline.operators.features import derive_features
from wardline.plans.checks import write_checks
from wardline.plans.stages import ENCOUNTER_TABLE, FEATURE_TABLE
from wardline.session import run_concurrently
from wardline.sources.exports import NA_VALUES, read_data_set, write_csv
from wardline.sources.schemas import COHORT, COUNT_COLUMNS, SAVED_WEIGHTS
from wardline.sources.storage import output_folder, subpath, write_bytes
from wardline.sources.tables import (
    read_raw_tables,
    read_table,
    small_table,
    write_table,
)


def profile_training_csv(
    spark: SparkSession,
    data_path: str,
    target: str = "target",
    line_breaks: bool = True,
    missing_values: tuple[str, ...] = NA_VALUES,
) -> DataFrame:
    """Profile each feature as `train_from_csv` reads it: type, missing count, values and mean."""
    df = read_data_set(spark, data_path, None, line_breaks, missing_values)
    return input_profile(df, input_columns(df, target))


def train_from_csv(
    spark: SparkSession,
    data_path: str,
    model_dir: str | None = None,
    target: str = "target",
    key: str | None = None,
    schema: str | StructType | None = None,
    line_breaks: bool = True,
    missing_values: tuple[str, ...] = NA_VALUES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on any CSV with a header, evaluate on held-out rows, and save the model and metrics.

    Every column is a feature except the target, the key and the encounter and patient ids. Types
    come from `schema`, or are inferred. Empty fields and `missing_values` are null, quoted or not.
    `key` may name a column of unique integers, which avoids a shuffle. If no value contains a
    newline, set `line_breaks=False` so that large files can be split across tasks.

    The model's three tables, settings.json, losses.csv, metrics.json and confusion_matrix.csv
    are written to the model folder, which WARDLINE_MODEL_DIR overrides.
    """
    folder = model_destination(spark, model_dir)
    df = read_data_set(spark, data_path, schema, line_breaks, missing_values)
    dataset = DataSet.of(df, target, key).stored()
    experiment = Experiment.prepare(dataset, settings)
    model, epochs = experiment.train()
    metrics_df, *_ = run_concurrently(
        spark,
        [
            partial(
                publish_evaluation,
                model,
                experiment.part("test"),
                settings.threshold,
                folder,
            ),
            partial(_save_model_and_settings, spark, model, settings, folder),
            partial(
                write_csv, _epoch_table(spark, epochs).drop("run_no"), folder, "losses"
            ),
        ],
    )
    size_cols = (
        _count_literal(experiment.parts.size(split), f"n_{split}")
        for split in ("train", "test")
    )
    return metrics_df.select(*size_cols, *REPORTED_CELLS, *REPORTED_METRICS)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Snapshot the cohort as CSV, then train, evaluate and save a model from that snapshot."""
    folder = output_folder(spark, output_dir)
    cohort_df = read_table(spark, data_dir, COHORT)
    return train_from_csv(
        spark,
        write_csv(cohort_df, folder, COHORT.name),
        subpath(folder, "model"),
        key="encounter_id",
        schema=cohort_df.schema,
        missing_values=(),
        settings=settings,
    )


def raw_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join the raw tables, derive, validate and export the features, then train on the export."""
    folder = output_folder(spark, output_dir)
    joined_df = write_table(
        build_encounter_table(read_raw_tables(spark, data_dir)), folder, ENCOUNTER_TABLE
    )
    features_df = write_table(derive_features(joined_df), folder, FEATURE_TABLE)
    check_summary = write_checks(features_df, subpath(folder, "checks")).first()
    metrics_df = train_from_csv(
        spark,
        write_csv(features_df, folder, FEATURE_TABLE),
        subpath(folder, "model"),
        schema=features_df.schema,
        missing_values=(),
        settings=settings,
    )
    return metrics_df.select(
        _count_literal(check_summary.total_rows, "n_rows"),
        "n_train",
        "n_test",
        lit(check_summary.f1).cast("double").alias("rule_f1"),
        *REPORTED_CELLS,
        *REPORTED_METRICS,
    )


def train_loss_by_epoch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the cohort and report the mean loss of every epoch."""
    _, epochs = Experiment.prepare(read_cohort(spark, data_dir), settings).train()
    return _epoch_table(spark, epochs).drop("run_no")


def fit_network_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the cohort, save the model, and return its weights as read back from storage."""
    folder = output_folder(spark, output_dir)
    model, _ = Experiment.prepare(read_cohort(spark, data_dir), settings).train()
    _save_model_and_settings(spark, model, settings, folder)
    weights_df = read_table(spark, folder, SAVED_WEIGHTS)
    return weights_df.select(
        "layer", "unit_no", size("weights").alias("n_weights"), "bias", "weights"
    )


def fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model, then score the labelled cohort, tagging each row with its split."""
    folder = output_folder(spark, output_dir)
    dataset = read_cohort(spark, data_dir)
    experiment = Experiment.prepare(dataset, settings)
    model, _ = experiment.train()
    _save_model_and_settings(spark, model, settings, folder)
    scored_df = Model.load(spark, folder).score(
        dataset.labelled().rows, settings.threshold
    )
    split_col = experiment.parts.column.alias("split")
    return scored_df.select(
        dataset.row_id, dataset.target, split_col, "probability", "predicted"
    )


def continue_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Start a checkpointed training run, or resume one from its last completed epoch.

    The model is saved once all epochs are done. Returns the completed epochs and their run numbers.
    """
    folder = output_folder(spark, output_dir)
    dataset = read_cohort(spark, data_dir)
    model, epochs = train_resumably(
        dataset, settings, subpath(folder, "progress"), stop_after
    )
    if len(epochs) >= settings.epochs:
        _save_model_and_settings(spark, model, settings, folder)
    return _epoch_table(spark, epochs)


def refine_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_steps: int = 10,
    learning_rate: float = Settings.learning_rate,
) -> DataFrame:
    """Fine-tune a saved model on the cohort for `n_steps` steps, and save it as `refined_model`.

    Fine-tuning is deterministic. Returns the loss at each step, where step 0 is the initial loss.
    """
    model = Model.load(spark, model_dir or data_dir)
    dataset = read_cohort(spark, data_dir)
    network, losses = model.network, []
    if n_rows := dataset.labelled().rows.count():
        n_shards = small_shard_count(n_rows, len(model.preprocessor.columns))
        shards = Shards.of(dataset, model.preprocessor, n_rows, n_shards)
        network, losses = refine(shards, network, n_steps, learning_rate)
    folder = subpath(output_folder(spark, output_dir), "refined_model")
    Model(model.preprocessor, network).save(folder)
    return small_table(spark, enumerate(losses), "step int, loss double")


def cross_validate_network(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate the network, computing per-fold metrics on rows held out from all fitting."""
    folds_df = selection.cross_validate(read_cohort(spark, data_dir), settings, n_folds)
    return folds_df.select(
        "fold", "n_train", "n_test", "n_positive", "roc_auc", "pr_auc", "f1"
    )


def tune_training_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning_rates: tuple[float, ...] = (0.0001, 0.001, 0.01),
    epoch_counts: tuple[int, ...] = (5, 25),
    valid_size: float = 0.2,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the learning rate and number of epochs on a validation set, and save the best model.

    Only the best model is evaluated on the test set, so test data doesn't affect model selection.
    """
    experiment = Experiment.prepare(
        read_cohort(spark, data_dir), settings, {"valid": valid_size}
    )
    best, *others = selection.search_settings(experiment, learning_rates, epoch_counts)
    (test_roc_auc,), _ = run_concurrently(
        spark,
        [
            partial(selection.roc_areas, [best.model], experiment.part("test")),
            partial(
                _save_model_and_settings,
                spark,
                best.model,
                best.settings,
                output_folder(spark, output_dir),
            ),
        ],
    )
    split_sizes = experiment.parts.size("train"), experiment.parts.size("valid")

    def to_row(candidate: selection.Candidate) -> tuple:
        hyperparams = candidate.settings
        return (
            hyperparams.learning_rate,
            hyperparams.epochs,
            *split_sizes,
            candidate.valid_roc_auc,
        )

    return small_table(
        spark,
        [
            (*to_row(best), True, test_roc_auc),
            *((*to_row(other), False, None) for other in others),
        ],
        "learning_rate double, epochs int, n_fit bigint, n_valid bigint, "
        "valid_roc_auc double, is_best boolean, test_roc_auc double",
    )


def backtest_by_quarter(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2024-04-01", "2024-07-01", "2024-10-01"),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest by training on the data loaded up to each cutoff and testing on the next quarter.

    Unlike a random split, this shows how the model and the rule-based baseline would have
    performed in production.
    """
    return backtest(
        read_raw_tables(spark, data_dir), map(date.fromisoformat, cutoffs), settings
    )


def fit_linear_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on scaled counts and return odds ratios per standard deviation."""
    dataset = read_cohort(spark, data_dir)
    odds_ratios = {}
    preprocessor, class_counts = run_concurrently(
        spark,
        [
            partial(Preprocessor.fit, dataset.rows, COUNT_COLUMNS),
            dataset.labelled().rows.groupBy(dataset.target).count().collect,
        ],
    )
    if len(class_counts) == 2:
        shards = Shards.of(dataset, preprocessor, sum(n for _, n in class_counts))
        fitted_ratios = np.exp(fit_logistic(shards, preprocessor.width, penalty))
        odds_ratios = dict.fromkeys(["intercept", *COUNT_COLUMNS], 1.0)
        odds_ratios.update(zip(["intercept", *preprocessor.columns], fitted_ratios))
    return small_table(spark, odds_ratios.items(), "term string, odds_ratio double")


def _save_model_and_settings(
    spark: SparkSession, model: Model, settings: Settings, folder: str
) -> None:
    model.save(folder)
    settings_json = json.dumps(asdict(settings), indent=2)
    write_bytes(spark, subpath(folder, SETTINGS_FILE), settings_json.encode())


def _epoch_table(spark: SparkSession, epochs: Sequence[Epoch]) -> DataFrame:
    return small_table(
        spark, epochs, "epoch int, run_no int, n_rows bigint, loss double"
    )


def _count_literal(count: int, name: str) -> Column:
    return lit(count).cast("bigint").alias(name)
