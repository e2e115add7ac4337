"""Evaluate deployed models from the score log, per model version.

Only rows with a known outcome and a probability in [0, 1] are included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.functions.confusion import DEFAULT_THRESHOLD, classification_metrics
from wardline.operators import decisions, ranking
from wardline.operators.bootstrap import roc_auc_interval
from wardline.sources.exports import export_csv, export_json
from wardline.sources.schemas import ENCOUNTERS, PATIENTS, SCORE_LOG
from wardline.sources.storage import output_folder
from wardline.sources.tables import read_raw_tables, read_table

BY_MODEL = ("model_version",)


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each model's 2x2 confusion matrix and export it as CSV."""
    counts = decisions.count_cells(_scores(spark, data_dir), BY_MODEL, threshold)
    matrices = decisions.confusion_matrix(counts, BY_MODEL)
    return export_csv(matrices, output_folder(spark, output_dir), "confusion_matrices")


def threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each model's confusion counts and metrics at `threshold` and export them as JSON."""
    counts = decisions.count_cells(_scores(spark, data_dir), BY_MODEL, threshold)
    metrics = counts.withColumns(classification_metrics(*decisions.THRESHOLD_RATES))
    return export_json(metrics, output_folder(spark, output_dir), "threshold_metrics")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return ranking.areas(_scores(spark, data_dir), BY_MODEL).drop("pr_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve, without interpolation."""
    return ranking.areas(_scores(spark, data_dir), BY_MODEL).drop(
        "n_negative", "roc_auc"
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return ranking.curve_points(_scores(spark, data_dir), BY_MODEL)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each model."""
    return ranking.best_f1_threshold(_scores(spark, data_dir), BY_MODEL)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC without sorting the score log."""
    return ranking.estimated_areas(_scores(spark, data_dir), BY_MODEL).select(
        *BY_MODEL,
        (col("n_positive") + col("n_negative")).alias("n"),
        col("roc_auc").alias("approx_roc_auc"),
        col("pr_auc").alias("approx_pr_auc"),
    )


def bootstrap_auc_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 200,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap each model's ROC AUC confidence interval to tell real differences from noise."""
    return roc_auc_interval(_scores(spark, data_dir), *BY_MODEL, resamples, level, seed)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed readmission rates in ten bins."""
    return decisions.calibration(_scores(spark, data_dir), BY_MODEL)


def compare_model_with_rule(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count how often each model, the baseline rule, both or neither predicted correctly."""
    encounters = read_table(spark, data_dir, ENCOUNTERS)
    return decisions.compare_with_rule(_scores(spark, data_dir), encounters, threshold)


def metrics_by_patient_group(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's metrics by age bracket, gender and race to assess fairness."""
    raw = read_raw_tables(spark, data_dir, (ENCOUNTERS, PATIENTS))
    return decisions.rates_by_patient_group(
        _scores(spark, data_dir), **raw, threshold=threshold
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.filter_valid_scores(read_table(spark, data_dir, SCORE_LOG))
