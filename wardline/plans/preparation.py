"""Preprocessing steps that turn the cohort into model features, each as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from wardline.model import statistics
from wardline.model.dataset import read_cohort
from wardline.model.experiment import split_rows
from wardline.model.preprocessor import Preprocessor
from wardline.model.settings import Settings
from wardline.operators.split import patient_overlap
from wardline.sources.schemas import COHORT, COUNT_COLUMNS, TEXT_COLUMNS
from wardline.sources.storage import output_folder
from wardline.sources.tables import read_table


def fit_count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each count column's median for imputation, and its mean and stddev for scaling."""
    return statistics.numeric_statistics(
        read_table(spark, data_dir, COHORT), COUNT_COLUMNS
    )


def fit_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical column's sorted vocabulary and imputation value."""
    return statistics.category_vocabulary(
        read_table(spark, data_dir, COHORT), TEXT_COLUMNS
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts with the median and missing categorical values with the mode."""
    dataset = read_cohort(spark, data_dir)
    imputed_df = Preprocessor.fit(dataset.rows, dataset.inputs).fill(dataset.rows)
    # An entirely missing column can't be imputed: nulls remain and empty strings become null.
    count_cols = (col(name).cast("double") for name in COUNT_COLUMNS)
    return imputed_df.select(dataset.row_id, *count_cols, *TEXT_COLUMNS).replace(
        "", None
    )


def standardize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the count columns and standardize them to zero mean and unit variance."""
    cohort_df = read_table(spark, data_dir, COHORT)
    scaled_df = Preprocessor.fit(cohort_df, COUNT_COLUMNS).encode(cohort_df)
    return scaled_df.select(
        "encounter_id", *(col(name).cast("double") for name in COUNT_COLUMNS)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns, returning the vector size and active indices."""
    cohort_df = read_table(spark, data_dir, COHORT)
    encoder = Preprocessor.fit(cohort_df, TEXT_COLUMNS)
    return encoder.encode(cohort_df).select(
        "encounter_id",
        lit(encoder.width).alias("width"),
        array(*encoder.columns).cast("array<int>").alias("hot_slots"),
    )


def build_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the full preprocessor, and return the features as a sparse matrix."""
    dataset = read_cohort(spark, data_dir)
    preprocessor = Preprocessor.fit(dataset.rows, dataset.inputs)
    preprocessor.save(output_folder(spark, output_dir))
    return preprocessor.entries(dataset.rows, dataset.row_id)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = Settings.test_size,
    seed: int = Settings.seed,
) -> DataFrame:
    """Randomly assign labelled rows to 'train' or 'test', preserving exact class proportions."""
    dataset = read_cohort(spark, data_dir)
    splits = split_rows(dataset, Settings(test_size=test_size, seed=seed))
    return dataset.labelled().rows.select(
        dataset.row_id, dataset.target, splits.column.alias("split")
    )


def check_patient_overlap(
    spark: SparkSession,
    data_dir: str,
    test_size: float = Settings.test_size,
    seed: int = Settings.seed,
) -> DataFrame:
    """Count patients in both the train and test sets, as this leakage can inflate test metrics."""
    dataset = read_cohort(spark, data_dir)
    splits = split_rows(dataset, Settings(test_size=test_size, seed=seed))
    return patient_overlap(dataset.labelled().rows.withColumn("split", splits.column))
