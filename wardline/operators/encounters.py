"""Join the four source tables into one row per encounter."""

from pyspark.sql import DataFrame

from wardline.operators import cleaning
from wardline.operators.dedup import deduplicate
from wardline.operators.joins import HotKeys, find_hot_keys, join_lookup
from wardline.sources.schemas import (
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    ENCOUNTERS,
    ID_COLUMNS,
    PATIENTS,
    TREATMENTS,
)
from wardline.sources.tables import RawTables

ENCOUNTER_COLUMNS = (
    *ID_COLUMNS,
    *PATIENTS.value_columns,
    *COUNT_COLUMNS,
    "readmitted_label",
    "insulin",
    "change_flag",
    "diabetesmed",
    *DIAGNOSIS_COLUMNS,
)

# The raw tables that determine which encounters are kept; diagnoses are optional.
REQUIRED_TABLES = (PATIENTS, ENCOUNTERS, TREATMENTS)


def join_clean_tables(
    patients: DataFrame,
    encounters: DataFrame,
    treatments: DataFrame,
    wide_diagnoses: DataFrame,
    hot_patients: HotKeys | None = None,
) -> DataFrame:
    """Return one row per encounter with a patient and a treatment; missing diagnoses are 'UNK'.

    Patients are joined last so that the first two joins share the same partitioning by encounter.
    That join is salted because a placeholder patient may account for a large share of encounters.
    """
    if hot_patients is None:
        hot_patients = find_hot_keys(encounters, "patient_nbr")
    enriched = encounters.join(treatments, "encounter_id").join(
        wide_diagnoses, "encounter_id", "left"
    )
    joined = join_lookup(enriched, patients, "patient_nbr", hot_patients)
    return cleaning.fill_diagnoses(joined).select(*ENCOUNTER_COLUMNS)


def build_encounter_table(raw_tables: RawTables) -> DataFrame:
    """Deduplicate, clean and join the raw tables in one query plan, with no intermediate tables."""
    return join_clean_tables(
        cleaning.clean_patients(deduplicate(raw_tables["patients"], PATIENTS)),
        cleaning.clean_encounters(deduplicate(raw_tables["encounters"], ENCOUNTERS)),
        cleaning.clean_treatments(deduplicate(raw_tables["treatments"], TREATMENTS)),
        cleaning.pivot_diagnoses(
            cleaning.filter_top_diagnoses(raw_tables["diagnoses"])
        ),
        find_hot_keys(raw_tables["encounters"], "patient_nbr"),
    )


def matched_encounters(raw_tables: RawTables) -> DataFrame:
    """Return the cleaned encounters that `build_encounter_table` keeps, without joined columns.

    Reads only the join keys from patients and treatments, and skips diagnoses.
    """
    encounters = cleaning.clean_encounters(
        deduplicate(raw_tables["encounters"], ENCOUNTERS)
    )
    treatment_keys = raw_tables["treatments"].select("encounter_id").distinct()
    return join_lookup(
        encounters.join(treatment_keys, "encounter_id"),
        raw_tables["patients"].select("patient_nbr").distinct(),
        "patient_nbr",
        find_hot_keys(raw_tables["encounters"], "patient_nbr"),
    )
