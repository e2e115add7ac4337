"""Validate the feature table and evaluate the rule-based baseline that models must outperform."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import checks
from wardline.operators.encounters import REQUIRED_TABLES, matched_encounters
from wardline.operators.features import feature_table
from wardline.session import run_concurrently
from wardline.sources.exports import write_csv
from wardline.sources.storage import output_folder
from wardline.sources.tables import materialize, read_raw_tables


def run_analysis_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all checks in one pass over the features, write six CSV results and return a summary."""
    features = feature_table(read_raw_tables(spark, data_dir))
    return write_checks(features, output_folder(spark, output_dir))


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows and nulls in the label, age and diagnosis group columns."""
    return checks.null_counts(feature_table(read_raw_tables(spark, data_dir)))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct feature rows."""
    return checks.duplicate_counts(feature_table(read_raw_tables(spark, data_dir)))


def check_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of each label class."""
    return checks.class_balance(_rule_outcome_counts(spark, data_dir))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the baseline rule's prediction for each encounter."""
    return checks.rule_predictions(_read_matched_encounters(spark, data_dir))


def rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by actual label and baseline rule prediction."""
    return _rule_outcome_counts(spark, data_dir).orderBy("actual", "predicted")


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline rule's confusion matrix counts, precision, recall and F1."""
    return checks.rule_metrics(_rule_outcome_counts(spark, data_dir))


def tune_rule_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 840 combinations of the rule's three cutoffs and flag the best by F1."""
    return checks.search_cutoffs(_read_matched_encounters(spark, data_dir))


def write_checks(features: DataFrame, folder: str) -> DataFrame:
    """Write each check's result to a CSV directory and return the one-row summary."""
    # The profile has two rows per class; a single partition avoids further shuffles.
    profile = materialize(checks.feature_profile(features)).coalesce(1)
    summary = checks.check_summary(profile)
    results = {
        "row_count": summary.select("total_rows"),
        "null_counts": summary.select(*checks.NULL_CHECKS),
        "duplicate_counts": summary.select("total_rows", "distinct_rows"),
        "class_balance": checks.class_balance(profile),
        "rule_confusion": profile.select("actual", "predicted", "n").orderBy(
            "actual", "predicted"
        ),
        "rule_metrics": checks.rule_metrics(profile),
    }
    writes = (partial(write_csv, df, folder, name) for name, df in results.items())
    run_concurrently(features.sparkSession, writes)
    return summary


def _read_matched_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_encounters(read_raw_tables(spark, data_dir, REQUIRED_TABLES))


def _rule_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.outcome_counts(rule_predictions(spark, data_dir))
