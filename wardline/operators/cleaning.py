"""Fill nulls and standardize values in deduplicated rows, and pivot diagnoses to columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wardline.functions.clinical import UNKNOWN_CATEGORY, UNKNOWN_DIAGNOSIS
from wardline.functions.numbers import fill_zero
from wardline.functions.text import clean_category, yes_no
from wardline.sources.schemas import DIAGNOSIS_COLUMNS, ENCOUNTERS, ID_COLUMNS, PATIENTS


def clean_patients(patients: DataFrame) -> DataFrame:
    """Trim age, gender and race, replacing null or blank values with 'Unknown'."""
    return patients.withColumns(
        {
            name: clean_category(col(name), UNKNOWN_CATEGORY)
            for name in PATIENTS.value_columns
        }
    )


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Fill null counts and labels with 0; a null label means no readmission was recorded."""
    return encounters.withColumns(
        {
            name: fill_zero(name)
            for name in ENCOUNTERS.data_columns
            if name not in ID_COLUMNS
        }
    )


def clean_treatments(treatments: DataFrame) -> DataFrame:
    """Fill null counts and standardize categories; `diabetesmed` may be a string or boolean."""
    count_cols = ("num_medications", "num_lab_procedures", "num_procedures")
    cleaned_cols = {
        **{name: fill_zero(name) for name in count_cols},
        "insulin": clean_category(col("insulin"), UNKNOWN_CATEGORY),
        "change": clean_category(col("change"), "No"),
        "diabetesmed": yes_no(col("diabetesmed")),
    }
    return treatments.withColumns(cleaned_cols).withColumnRenamed(
        "change", "change_flag"
    )


def fill_diagnoses(encounters: DataFrame) -> DataFrame:
    """Fill null diagnosis codes with 'UNK', leaving empty strings unchanged."""
    return encounters.fillna(UNKNOWN_DIAGNOSIS, DIAGNOSIS_COLUMNS)


def codes_by_rank() -> dict[str, Column]:
    """Map each diagnosis column to an expression selecting the code when the rank matches."""
    return {
        name: when(col("diag_seq") == rank, col("diag_code"))
        for rank, name in enumerate(DIAGNOSIS_COLUMNS, start=1)
    }


def filter_top_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Keep only the diagnosis ranks that are pivoted to columns."""
    return diagnoses.where(col("diag_seq").between(1, len(DIAGNOSIS_COLUMNS)))


def pivot_diagnoses(diagnoses: DataFrame, count_rows: bool = False) -> DataFrame:
    """Pivot the codes ranked 1 to 3 into one row per encounter, optionally adding `n_rows`.

    Duplicate ranks resolve to the lowest code, as in deduplication. Raw rows therefore give the
    same result as deduplicated ones, in one shuffle instead of two.
    """
    aggregates = [F.min(code).alias(name) for name, code in codes_by_rank().items()]
    if count_rows:
        aggregates.append(count("*").alias("n_rows"))
    return diagnoses.groupBy("encounter_id").agg(*aggregates)
