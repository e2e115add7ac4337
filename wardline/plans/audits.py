"""Data quality audits and approximate statistics for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import audits, estimates
from wardline.operators.encounters import REQUIRED_TABLES
from wardline.sources.schemas import DIAGNOSES, ENCOUNTERS, PATIENTS, TREATMENTS
from wardline.sources.tables import read_raw_tables, read_table


def audit_raw_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and blanks in every raw column, before cleaning fills them."""
    return audits.count_missing_values(read_raw_tables(spark, data_dir))


def audit_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_keys(read_raw_tables(spark, data_dir))


def audit_dropped_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounters excluded from the feature table, with the reason."""
    return audits.find_dropped_encounters(
        read_raw_tables(spark, data_dir, REQUIRED_TABLES)
    )


def audit_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each relationship between the raw tables."""
    return audits.count_orphan_rows(read_raw_tables(spark, data_dir))


def audit_unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped values that feature engineering silently treats as no or unknown."""
    return audits.find_unmapped_values(
        **read_raw_tables(spark, data_dir, (PATIENTS, TREATMENTS))
    )


def audit_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training labels that are stale or were never reported."""
    return audits.count_label_changes(read_table(spark, data_dir, ENCOUNTERS))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw table's row count after deduplication."""
    return estimates.estimate_distinct_keys(read_raw_tables(spark, data_dir))


def approx_patients_per_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients in each diagnosis group."""
    raw = read_raw_tables(spark, data_dir, (DIAGNOSES, ENCOUNTERS))
    return estimates.estimate_patients_per_diagnosis(**raw)


def approx_frequent_diagnoses(
    spark: SparkSession, data_dir: str, min_share: float = estimates.FREQUENT_SHARE
) -> DataFrame:
    """Find frequent diagnosis groups in the raw feed, using `min_share` as the threshold."""
    return estimates.frequent_diagnoses(
        read_table(spark, data_dir, DIAGNOSES), min_share
    )
