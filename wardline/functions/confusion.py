"""Binary confusion matrix counts and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from wardline.functions.numbers import to_indicator, ratio, sum_where

DEFAULT_THRESHOLD = 0.5

# Maps each cell to its (actual, predicted) labels; 1 is the positive class.
CONFUSION_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}


def predict_label(probability: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return to_indicator(probability >= threshold)


def confusion_counts(
    actual: Column, predicted: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregates for tp, tn, fp and fn. Labels other than 0 and 1 are ignored."""
    return [
        sum_where(
            (actual == actual_label) & (predicted == predicted_label), weight
        ).alias(cell)
        for cell, (actual_label, predicted_label) in CONFUSION_CELLS.items()
    ]


def f1_score(tp: Column, errors: Column, undefined: float | None = 0.0) -> Column:
    """Compute F1 from the true positive count and the error count (fp + fn)."""
    return ratio(2 * tp, 2 * tp + errors, undefined)


def rate(name: str, undefined: float | None = 0.0) -> Column:
    """Return a metric from the tp, tn, fp and fn columns, or `undefined` if its denominator is 0.

    `name` is precision, recall, specificity, f1 or balanced_accuracy. Balanced accuracy is the
    mean recall over the classes present in the data.
    """
    tp, tn, fp, fn = map(col, CONFUSION_CELLS)
    match name:
        case "precision":
            return ratio(tp, tp + fp, undefined)
        case "recall":
            return ratio(tp, tp + fn, undefined)
        case "specificity":
            return ratio(tn, tn + fp, undefined)
        case "f1":
            return f1_score(tp, fp + fn, undefined)
        case "balanced_accuracy":
            recall = rate("recall", None)
            specificity = rate("specificity", None)
            return coalesce(
                (recall + specificity) / 2, recall, specificity, lit(undefined)
            )
    raise ValueError(f"Unknown rate: {name}")


def classification_metrics(
    *names: str, undefined: float | None = 0.0
) -> dict[str, Column]:
    """Return the requested metrics keyed by name, for use with `DataFrame.withColumns`."""
    return {name: rate(name, undefined) for name in names}
