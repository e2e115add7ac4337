"""Raw table audits for data quality issues that cleaning, deduplication and joins would hide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardline.functions.clinical import (
    AGE_MIDPOINTS,
    INSULIN_IN_USE,
    MEDICATION_CHANGED,
)
from wardline.functions.numbers import fill_zero, sum_where
from wardline.functions.text import NO_SPELLINGS, YES_SPELLINGS, strip_white_space
from wardline.operators.dedup import deduplicate, sort_key
from wardline.operators.joins import find_hot_keys, join_lookup
from wardline.sources.schemas import ENCOUNTERS, RAW_TABLES, STRING, Table
from wardline.sources.tables import RawTables, union_all

# Values recognised by feature engineering, keyed by raw column.
RECOGNISED_VALUES = {
    "age": tuple(AGE_MIDPOINTS),
    "insulin": (*INSULIN_IN_USE, "No"),
    "change": (MEDICATION_CHANGED, "No"),
    "diabetesmed": (*YES_SPELLINGS, *NO_SPELLINGS),
}

# Maps each join key in the encounters table to the tables joined on it.
TABLES_BY_JOIN_KEY = {
    "patient_nbr": ("patients",),
    "encounter_id": ("treatments", "diagnoses"),
}


def count_missing_values(raw_tables: RawTables) -> DataFrame:
    """Count the nulls and blank strings in each raw column."""
    return union_all(
        _count_table_missing_values(raw_tables[table.name], table)
        for table in RAW_TABLES
    )


def _count_table_missing_values(df: DataFrame, table: Table) -> DataFrame:
    def build_column_stats(name: str) -> Column:
        is_blank = lit(False)
        if table.types[name] == STRING:
            is_blank = strip_white_space(col(name).cast("string")) == ""
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(is_blank).alias("n_blank"),
        )

    column_stats = array(*map(build_column_stats, table.data_columns))
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def find_duplicate_keys(raw_tables: RawTables) -> DataFrame:
    """Return each duplicated key with its total and distinct row counts."""
    duplicates = union_all(
        _find_table_duplicate_keys(raw_tables[table.name], table)
        for table in RAW_TABLES
    )
    return duplicates.select("table_name", "key_id", "diag_seq", "n_rows", "n_versions")


def _find_table_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    version_counts = df.groupBy(*table.data_columns).count()
    return (
        version_counts.groupBy(*table.keys)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .where(col("n_rows") > 1)
        .withColumnRenamed(table.keys[0], "key_id")
        .withColumn("table_name", lit(table.name))
    )


def find_dropped_encounters(raw_tables: RawTables) -> DataFrame:
    """Return deduplicated encounters that the joins drop due to a missing patient or treatment."""
    treatment_keys = raw_tables["treatments"].select("encounter_id").distinct()
    patient_keys = raw_tables["patients"].select("patient_nbr").distinct()
    encounters = deduplicate(raw_tables["encounters"], ENCOUNTERS).select(
        "encounter_id", "patient_nbr"
    )
    joined = join_lookup(
        encounters.join(
            treatment_keys.withColumn("_treated", lit(True)), "encounter_id", "left"
        ),
        patient_keys.withColumn("_known", lit(True)),
        "patient_nbr",
        find_hot_keys(raw_tables["encounters"], "patient_nbr"),
        how="left",
    )
    return joined.select(
        "encounter_id",
        "patient_nbr",
        isnull("_known").alias("no_patient"),
        isnull("_treated").alias("no_treatment"),
    ).where(col("no_patient") | col("no_treatment"))


def count_orphan_rows(raw_tables: RawTables) -> DataFrame:
    """Count unmatched rows in both directions for each relationship between raw tables."""
    return union_all(
        _count_orphans_for_key(raw_tables, key, related_tables)
        for key, related_tables in TABLES_BY_JOIN_KEY.items()
    )


def _count_orphans_for_key(
    raw_tables: RawTables, key: str, related_tables: Sequence[str]
) -> DataFrame:
    """Count orphans for every relationship on `key` from one per-key aggregate, avoiding joins."""
    table_names = ("encounters", *related_tables)
    tagged_keys = union_all(
        raw_tables[name].select(key, lit(name).alias("source")) for name in table_names
    )
    key_counts = tagged_keys.groupBy(key).agg(
        *(count_if(col("source") == name).alias(name) for name in table_names)
    )

    def build_orphan_stats(source: str, target: str) -> Column:
        source_count = col(source)
        is_unmatched = isnotnull(key) & (source_count > 0) & (col(target) == 0)
        return struct(
            lit(source).alias("from_table"),
            lit(target).alias("to_table"),
            fill_zero(F.sum(source_count)).alias("n_rows"),
            fill_zero(sum_where(isnull(key), source_count)).alias("n_null_keys"),
            fill_zero(sum_where(is_unmatched, source_count)).alias("n_unmatched_rows"),
            count_if(is_unmatched).alias("n_unmatched_keys"),
        )

    orphan_stats = [build_orphan_stats("encounters", name) for name in related_tables]
    orphan_stats += [build_orphan_stats(name, "encounters") for name in related_tables]
    return key_counts.agg(array(*orphan_stats).alias("links")).select(inline("links"))


def find_unmapped_values(patients: DataFrame, treatments: DataFrame) -> DataFrame:
    """Count rows per unmapped value that feature engineering silently treats as no or unknown."""

    def normalize_column(name: str) -> Column:
        text = col(name).cast("string")
        return (text if name == "diabetesmed" else strip_white_space(text)).alias(name)

    def unpivot_values(df: DataFrame) -> DataFrame:
        normalized = (
            normalize_column(name) for name in RECOGNISED_VALUES if name in df.columns
        )
        return df.select(*normalized).unpivot([], None, "column_name", "value")

    values = (
        unpivot_values(patients)
        .unionByName(unpivot_values(treatments))
        .where(col("value") != "")
    )
    for name, recognised in RECOGNISED_VALUES.items():
        values = values.where(
            (col("column_name") != name) | ~col("value").isin(*recognised)
        )
    return values.groupBy("column_name", "value").agg(count("*").alias("n"))


def count_label_changes(encounters: DataFrame) -> DataFrame:
    """Count encounters by their cleaned label and their latest reported label.

    Ties on load time go to the higher label. The reported label is null if none was ever loaded.
    """
    timestamped_label = when(
        isnotnull("readmitted_label"), struct("loaded_at", "readmitted_label")
    )
    deduplicated_row = F.min(sort_key(ENCOUNTERS.value_columns))
    return (
        encounters.dropna(subset="encounter_id")
        .groupBy("encounter_id")
        .agg(
            fill_zero(deduplicated_row["readmitted_label"]).alias("used_label"),
            F.max(timestamped_label)["readmitted_label"].alias("reported_label"),
        )
        .groupBy("used_label", "reported_label")
        .agg(count("*").alias("n"))
    )
