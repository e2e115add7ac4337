"""Low-cost cardinality and frequency estimates for the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    xxhash64,
)

from wardline.functions.clinical import diagnosis_group
from wardline.sources.schemas import RAW_TABLES, Table
from wardline.sources.tables import RawTables, materialize, union_all

# A HyperLogLog sketch of 2^bits registers has a standard error of 1.04 / sqrt(2^bits).
KEY_SKETCH_BITS = 17
PATIENT_SKETCH_BITS = 14

# Minimum rows for an encounter ID to be a catch-all (hot key). Affects the plan, not the count.
CATCH_ALL_ROWS = 16

FREQUENT_SHARE = 0.005


def estimate_distinct_keys(raw_tables: RawTables) -> DataFrame:
    """Count each raw table's rows and estimate its distinct keys (~0.3%) without shuffling rows."""
    return union_all(
        _estimate_table_distinct_keys(raw_tables[table.name], table)
        for table in RAW_TABLES
    )


def _estimate_table_distinct_keys(df: DataFrame, table: Table) -> DataFrame:
    # xxhash64 skips nulls, so add a null flag to distinguish which part of the key is missing.
    sketch = hll_sketch_agg(
        xxhash64(*table.keys, isnull(table.keys[0])), KEY_SKETCH_BITS
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("n_rows"),
        least(hll_sketch_estimate(sketch), count("*")).alias("approx_keys"),
    )


def estimate_patients_per_diagnosis(
    diagnoses: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Estimate the distinct patients in each diagnosis group, with about 0.8% error.

    Diagnoses are shuffled once to join to encounters, and patients are aggregated into one sketch
    per group. A catch-all encounter ID (hot key) may have many patients and many groups, so it is
    joined as a single row and its patients are merged in later from a separate sketch. This avoids
    a many-to-many join between its patients and diagnoses.
    """
    sketch = hll_sketch_agg("patient_nbr", PATIENT_SKETCH_BITS)
    encounter_patients = encounters.select("encounter_id", "patient_nbr").dropna()
    hot_key_counts = (
        encounter_patients.groupBy("encounter_id")
        .count()
        .where(col("count") >= CATCH_ALL_ROWS)
    )
    # Materialize so that Spark has size statistics and can split the joins if the table is large.
    hot_keys = materialize(
        hot_key_counts.select("encounter_id", col("encounter_id").alias("catch_all"))
    )
    hot_key_sketches = (
        encounter_patients.join(hot_keys, "encounter_id")
        .groupBy("catch_all")
        .agg(sketch.alias("crowd"))
    )
    patient_lookup = union_all(
        [encounter_patients.join(hot_keys, "encounter_id", "left_anti"), hot_keys]
    )

    merged_sketch = hll_union_agg(coalesce("crowd", "patients"))
    return (
        diagnoses.select("encounter_id", _diag_group_column())
        .dropna()
        .join(patient_lookup, "encounter_id")
        .groupBy("diag_group", "catch_all")
        .agg(sketch.alias("patients"))
        .join(hot_key_sketches, "catch_all", "left")
        .groupBy("diag_group")
        .agg(hll_sketch_estimate(merged_sketch).alias("approx_patients"))
    )


def frequent_diagnoses(
    diagnoses: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return the diagnosis groups that account for at least `min_share` of the coded rows.

    Each task shuffles one partial count per group. With three-character groups this costs no more
    than a sketch would, so exact counts are used.
    """
    grouped = diagnoses.select(_diag_group_column()).dropna().groupBy("diag_group")
    counts = grouped.agg(count("*").alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.withColumn("total_rows", total).where(
        col("approx_rows") / col("total_rows") >= min_share
    )


def _diag_group_column() -> Column:
    return diagnosis_group(col("diag_code")).alias("diag_group")
