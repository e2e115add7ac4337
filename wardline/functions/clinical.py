"""Clinical code mappings, derived features and the baseline readmission rule."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import substring

from wardline.functions.numbers import fill_zero, to_indicator
from wardline.functions.text import translate

# Midpoints of the ten age brackets, '[0-10)' to '[90-100)'.
AGE_MIDPOINTS = {f"[{start}-{start + 10})": start + 5 for start in range(0, 100, 10)}

# Treatment values that indicate insulin use and a medication change.
INSULIN_IN_USE = ("Up", "Down", "Steady")
MEDICATION_CHANGED = "Ch"

# Placeholders for missing categories and diagnoses.
UNKNOWN_CATEGORY = "Unknown"
UNKNOWN_DIAGNOSIS = "UNK"

DIAGNOSIS_GROUP_LENGTH = 3
FREQUENT_INPATIENT_VISITS = 2


def age_midpoint(bracket: Column) -> Column:
    """Return the midpoint of an age bracket, or null for an unrecognized value."""
    return translate(bracket, AGE_MIDPOINTS)


def diagnosis_group(code: Column) -> Column:
    """Return the diagnosis group: the first three characters of the code."""
    return substring(code, 1, DIAGNOSIS_GROUP_LENGTH)


def utilization_total() -> Column:
    """Sum an encounter's prior outpatient, emergency and inpatient visits, treating null as 0."""
    return (
        fill_zero("number_outpatient")
        + fill_zero("number_emergency")
        + fill_zero("number_inpatient")
    )


@dataclass(frozen=True)
class ReadmissionRule:
    """Rule that predicts readmission when an encounter meets any of three thresholds."""

    min_utilization: int
    min_inpatient: int
    min_stay: int

    def predict(self) -> Column:
        """Return a 0/1 prediction for a raw or cleaned encounter, treating null counts as 0."""
        return to_indicator(
            (utilization_total() >= self.min_utilization)
            | (fill_zero("number_inpatient") >= self.min_inpatient)
            | (fill_zero("time_in_hospital") >= self.min_stay)
        )


# The baseline that a model must outperform.
BASELINE_RULE = ReadmissionRule(min_utilization=6, min_inpatient=2, min_stay=8)
