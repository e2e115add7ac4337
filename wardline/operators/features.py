"""Build the feature table: a label, 15 numeric and 8 categorical features per encounter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline.functions import clinical
from wardline.functions.numbers import to_indicator, ratio
from wardline.operators.encounters import build_encounter_table
from wardline.sources.schemas import (
    BIGINT,
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    DOUBLE,
    INT,
    STRING,
)
from wardline.sources.tables import RawTables

DIAGNOSIS_GROUPS = ("diag1_grp", "diag2_grp", "diag3_grp")
CATEGORY_FEATURES = (
    "gender",
    "race",
    "insulin",
    "change_flag",
    "diabetesmed",
    *DIAGNOSIS_GROUPS,
)
NUMERIC_FEATURES = {
    **dict.fromkeys(COUNT_COLUMNS, BIGINT),
    "utilization_total": BIGINT,
    "meds_per_day": DOUBLE,
    "procedures_per_day": DOUBLE,
    "diabetesmed_flag": INT,
    "insulin_used_flag": INT,
    "med_changed_flag": INT,
    "high_inpatient_flag": INT,
    "age_mid": INT,
}
FEATURE_TYPES = {
    "target": BIGINT,
    **NUMERIC_FEATURES,
    **dict.fromkeys(CATEGORY_FEATURES, STRING),
}


def derive_features(encounters: DataFrame, with_id: bool = False) -> DataFrame:
    """Derive feature columns from the joined encounters, optionally preceded by `encounter_id`."""
    length_of_stay = col("time_in_hospital")
    derived_cols = {
        "target": col("readmitted_label"),
        "utilization_total": clinical.utilization_total(),
        "meds_per_day": ratio(col("num_medications"), length_of_stay, undefined=0.0),
        "procedures_per_day": ratio(
            col("num_procedures"), length_of_stay, undefined=0.0
        ),
        "diabetesmed_flag": to_indicator(col("diabetesmed") == "Yes"),
        "insulin_used_flag": to_indicator(
            col("insulin").isin(*clinical.INSULIN_IN_USE)
        ),
        "med_changed_flag": to_indicator(
            col("change_flag") == clinical.MEDICATION_CHANGED
        ),
        "high_inpatient_flag": to_indicator(
            col("number_inpatient") >= clinical.FREQUENT_INPATIENT_VISITS
        ),
        "age_mid": clinical.age_midpoint(col("age")),
    }
    for group_col, code_col in zip(DIAGNOSIS_GROUPS, DIAGNOSIS_COLUMNS):
        derived_cols[group_col] = clinical.diagnosis_group(col(code_col))
    id_cols = ["encounter_id"] if with_id else []
    return encounters.withColumns(derived_cols).select(*id_cols, *FEATURE_TYPES)


def feature_table(raw_tables: RawTables, with_id: bool = False) -> DataFrame:
    """Build the feature table from the raw tables in one query plan."""
    return derive_features(build_encounter_table(raw_tables), with_id)
