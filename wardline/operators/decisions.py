"""Classification metrics for logged model scores at a decision threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from wardline.functions.clinical import BASELINE_RULE, ReadmissionRule
from wardline.functions.confusion import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    confusion_counts,
    f1_score,
    predict_label,
    classification_metrics,
)
from wardline.functions.numbers import sum_where
from wardline.operators.cleaning import clean_patients
from wardline.operators.dedup import deduplicate
from wardline.sources.schemas import ENCOUNTERS, PATIENTS

THRESHOLD_RATES = ("precision", "recall", "f1", "specificity", "balanced_accuracy")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a probability in [0, 1]; Spark treats NaN as above 1."""
    return score_log.where(
        col("actual").isin(0, 1) & col("probability").between(0.0, 1.0)
    )


def count_cells(
    scores: DataFrame,
    group_cols: Sequence[Column | str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count tp, tn, fp and fn per group from `actual` and `probability`."""
    predicted = predict_label(col("probability"), threshold)
    return scores.groupBy(*group_cols).agg(*confusion_counts(col("actual"), predicted))


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Reshape each row of confusion counts into a 2x2 matrix (rows actual, columns predicted)."""

    def build_matrix_row(actual: int, pred_0: str, pred_1: str) -> Column:
        return struct(
            lit(f"actual_{actual}").alias("actual_class"),
            col(pred_0).alias("pred_0"),
            col(pred_1).alias("pred_1"),
        )

    return counts.select(
        *group_cols,
        inline(array(build_matrix_row(0, "tn", "fp"), build_matrix_row(1, "fn", "tp"))),
    )


def calibration(
    scores: DataFrame, group_cols: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compute the mean probability and observed rate in equal-width probability bands."""
    band = least(floor(col("probability") * n_bands), lit(n_bands - 1)).cast("int")
    return scores.groupBy(*group_cols, band.alias("band")).agg(
        count("*").alias("n"),
        avg("probability").alias("mean_probability"),
        avg("actual").alias("observed_rate"),
    )


def compare_with_rule(
    scores: DataFrame,
    encounters: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rule: ReadmissionRule = BASELINE_RULE,
) -> DataFrame:
    """Compare each model version's correctness and F1 with the rule's on matched encounters."""
    rule_predictions = deduplicate(encounters, ENCOUNTERS).select(
        "encounter_id", (rule.predict() == 1).alias("flagged")
    )
    is_flagged = col("flagged")
    tp, tn, fp, fn = map(col, CONFUSION_CELLS)

    def sum_by_flag(if_flagged: Column, if_unflagged: Column) -> Column:
        return F.sum(when(is_flagged, if_flagged).otherwise(if_unflagged))

    return (
        _confusion_counts_per_encounter(scores, threshold)
        .join(rule_predictions, "encounter_id")
        .groupBy("model_version")
        .agg(
            sum_by_flag(tp, tn).alias("both_right"),
            sum_by_flag(tn, tp).alias("only_model_right"),
            sum_by_flag(fn, fp).alias("only_rule_right"),
            sum_by_flag(fp, fn).alias("both_wrong"),
            f1_score(F.sum(tp), F.sum(fp + fn)).alias("model_f1"),
            f1_score(
                sum_where(is_flagged, tp + fn), sum_by_flag(tn + fp, tp + fn)
            ).alias("rule_f1"),
        )
    )


def rates_by_patient_group(
    scores: DataFrame,
    encounters: DataFrame,
    patients: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each model version's precision, recall and specificity by age, gender and race."""
    confusion_sums = [F.sum(name).alias(name) for name in CONFUSION_CELLS]
    encounter_patients = deduplicate(encounters, ENCOUNTERS).select(
        "encounter_id", "patient_nbr"
    )
    counts_per_patient = (
        _confusion_counts_per_encounter(scores, threshold)
        .join(encounter_patients, "encounter_id")
        .groupBy("patient_nbr", "model_version")
        .agg(*confusion_sums)
    )
    return (
        counts_per_patient.join(
            clean_patients(deduplicate(patients, PATIENTS)), "patient_nbr"
        )
        .unpivot(
            ["model_version", *CONFUSION_CELLS],
            PATIENTS.value_columns,
            "attribute",
            "value",
        )
        .groupBy("model_version", "attribute", "value")
        .agg(*confusion_sums)
        .withColumns(
            {
                "n": sum(map(col, CONFUSION_CELLS)),
                **classification_metrics("precision", "recall", "specificity"),
            }
        )
        .drop(*CONFUSION_CELLS)
    )


def _confusion_counts_per_encounter(scores: DataFrame, threshold: float) -> DataFrame:
    """Pre-aggregate to one row per encounter and model version so hot keys don't skew joins."""
    return count_cells(scores, ["encounter_id", "model_version"], threshold)
