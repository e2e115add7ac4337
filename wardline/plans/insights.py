"""Exploratory analysis of the feature table before model training."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import insights
from wardline.operators.features import feature_table
from wardline.sources.tables import read_raw_tables


def list_duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List encounters with identical features and flag conflicting labels."""
    features = feature_table(read_raw_tables(spark, data_dir), with_id=True)
    return insights.find_duplicate_features(features)


def readmission_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate for every value of each categorical feature."""
    return insights.rate_by_category(feature_table(read_raw_tables(spark, data_dir)))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each numeric feature and the label."""
    return insights.target_correlations(feature_table(read_raw_tables(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each numeric feature."""
    return insights.feature_quantiles(feature_table(read_raw_tables(spark, data_dir)))
