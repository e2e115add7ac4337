"""Schema definitions for all input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLOAT = FloatType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and expected unique key."""

    name: str
    types: dict[str, DataType]
    keys: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    @property
    def data_columns(self) -> list[str]:
        """The source system's payload columns, i.e. all non-timestamp columns."""
        return [name for name, dtype in self.types.items() if dtype != TIMESTAMP]

    @property
    def value_columns(self) -> list[str]:
        """The non-key data columns."""
        return [name for name in self.data_columns if name not in self.keys]


PATIENTS = Table(
    "patients",
    {
        "patient_nbr": BIGINT,
        "age": STRING,
        "gender": STRING,
        "race": STRING,
        "loaded_at": TIMESTAMP,
    },
    keys=("patient_nbr",),
)
ENCOUNTERS = Table(
    "encounters",
    {
        "encounter_id": BIGINT,
        "patient_nbr": BIGINT,
        "time_in_hospital": BIGINT,
        "number_outpatient": BIGINT,
        "number_emergency": BIGINT,
        "number_inpatient": BIGINT,
        "readmitted_label": BIGINT,
        "discharged_at": TIMESTAMP,
        "loaded_at": TIMESTAMP,
    },
    keys=("encounter_id",),
)
TREATMENTS = Table(
    "treatments",
    {
        "encounter_id": BIGINT,
        "num_medications": BIGINT,
        "num_lab_procedures": BIGINT,
        "num_procedures": BIGINT,
        "insulin": STRING,
        "change": STRING,
        "diabetesmed": STRING,
        "loaded_at": TIMESTAMP,
    },
    keys=("encounter_id",),
)
DIAGNOSES = Table(
    "diagnoses",
    {
        "encounter_id": BIGINT,
        "diag_seq": BIGINT,
        "diag_code": STRING,
        "loaded_at": TIMESTAMP,
    },
    keys=("encounter_id", "diag_seq"),
)
RAW_TABLES = (PATIENTS, ENCOUNTERS, TREATMENTS, DIAGNOSES)

LANDED_LINES = Table(
    "landed_lines",
    {
        "file_id": BIGINT,
        "line_no": BIGINT,
        "feed": STRING,
        "line": STRING,
        "landed_at": TIMESTAMP,
    },
    keys=("file_id", "line_no"),
)

# Columns of a modelling dataset: IDs, which are never model inputs, and features.
ID_COLUMNS = ("encounter_id", "patient_nbr")
COUNT_COLUMNS = (
    "time_in_hospital",
    "num_medications",
    "num_lab_procedures",
    "num_procedures",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
)
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")
TEXT_COLUMNS = (
    "age",
    "gender",
    "race",
    "insulin",
    "change_flag",
    "diabetesmed",
    *DIAGNOSIS_COLUMNS,
)

COHORT = Table(
    "cohort",
    dict.fromkeys((*ID_COLUMNS, "target", *COUNT_COLUMNS), BIGINT)
    | dict.fromkeys(TEXT_COLUMNS, STRING),
    keys=("encounter_id",),
)

SCORE_LOG = Table(
    "score_log",
    {
        "encounter_id": BIGINT,
        "model_version": STRING,
        "probability": DOUBLE,
        "actual": BIGINT,
        "scored_at": TIMESTAMP,
        "logged_at": TIMESTAMP,
    },
)

# The three tables of a saved model.
SAVED_SCALING = Table(
    "saved_scaling",
    {
        "column_name": STRING,
        "slot": INT,
        "fill": DOUBLE,
        "center": DOUBLE,
        "spread": DOUBLE,
    },
    keys=("column_name",),
)
SAVED_CATEGORIES = Table(
    "saved_categories",
    {
        "column_name": STRING,
        "first_slot": INT,
        "fill": STRING,
        "categories": ArrayType(STRING),
    },
    keys=("column_name", "first_slot"),
)
SAVED_WEIGHTS = Table(
    "saved_weights",
    {"layer": INT, "unit_no": INT, "bias": FLOAT, "weights": ArrayType(FLOAT)},
    keys=("layer", "unit_no"),
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark doesn't parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    available: Iterable[str], required: Iterable[str], description: str
) -> None:
    """Raise a ValueError, prefixed with `description`, if any required columns are missing.

    Names are compared case-insensitively to match Spark's column resolution.
    """
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"{description} lacks the column(s) {', '.join(missing)}")
