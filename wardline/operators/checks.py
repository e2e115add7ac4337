"""Data quality checks and baseline rule evaluation for the feature table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
)

from wardline.functions.clinical import (
    BASELINE_RULE,
    ReadmissionRule,
    utilization_total,
)
from wardline.functions.confusion import CONFUSION_CELLS, confusion_counts, rate
from wardline.functions.numbers import fill_zero, to_indicator, sum_where
from wardline.sources.schemas import quoted

# Maps each report column to the feature whose nulls it counts.
NULL_CHECKS = {
    "null_target": "target",
    "null_age_mid": "age_mid",
    "null_diag1": "diag1_grp",
    "null_diag2": "diag2_grp",
    "null_diag3": "diag3_grp",
}
PERCENT_DECIMALS = 2
RATE_DECIMALS = 4

# Inclusive upper bounds for the cutoff grid search, which starts at 1.
MAX_CUTOFFS = ReadmissionRule(min_utilization=12, min_inpatient=5, min_stay=14)


def null_counts(features: DataFrame) -> DataFrame:
    """Return one row with the total row count and the null count of each checked column."""
    return features.agg(count("*").alias("total_rows"), *_null_aggregates(weight=1))


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """Return one row with the total and distinct row counts, computed in a single pass."""
    return _count_row_occurrences(rows).agg(
        fill_zero(F.sum("_copies")).alias("total_rows"),
        count("*").alias("distinct_rows"),
    )


def control_totals(table_name: str, rows: DataFrame) -> DataFrame:
    """Return one row of totals to detect dropped rows, trimming or ''/null mix-ups in an export."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]

    def sum_over_columns(expr_template: str, columns: list[str]) -> Column:
        row_expr = (
            " + ".join(expr_template.format(quoted(name)) for name in columns) or "0"
        )
        return fill_zero(F.sum(expr(row_expr)))

    return rows.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(rows.columns)).alias("n_columns"),
        sum_over_columns("int({} IS NULL)", rows.columns).alias("n_nulls"),
        sum_over_columns("int({} <=> '')", string_cols).alias("n_empty"),
        sum_over_columns("coalesce(length({}), 0)", string_cols).alias("n_chars"),
    )


def rule_predictions(
    encounters: DataFrame, rule: ReadmissionRule = BASELINE_RULE
) -> DataFrame:
    """Return the actual label and the rule's prediction for each cleaned encounter."""
    return encounters.select(
        "encounter_id",
        col("readmitted_label").alias("actual"),
        utilization_total().alias("utilization_total"),
        rule.predict().alias("predicted"),
    )


def outcome_counts(predictions: DataFrame) -> DataFrame:
    """Return the row count `n` for each observed pair of `actual` and `predicted`."""
    return predictions.groupBy("actual", "predicted").agg(count("*").alias("n"))


def class_balance(outcomes: DataFrame) -> DataFrame:
    """Compute each class's count and percentage from outcome counts, ordered by class."""
    class_counts = outcomes.groupBy(col("actual").alias("target")).agg(
        F.sum("n").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return class_counts.withColumn("pct", _percent(col("n"), total)).orderBy("target")


def rule_metrics(outcomes: DataFrame) -> DataFrame:
    """Reduce outcome counts to confusion counts and rounded metrics (null if undefined)."""
    return outcomes.agg(*_outcome_cells()).withColumns(_rounded_rates())


def feature_profile(
    features: DataFrame, rule: ReadmissionRule = BASELINE_RULE
) -> DataFrame:
    """Compute the row, distinct row and null counts per outcome for all checks in one pass.

    Identical rows share a label and prediction, so distinct counts are additive across outcomes.
    """
    outcome_cols = col("target").alias("actual"), rule.predict().alias("predicted")
    return (
        _count_row_occurrences(features)
        .groupBy(*outcome_cols)
        .agg(
            F.sum("_copies").alias("n"),
            count("*").alias("distinct_rows"),
            *_null_aggregates(weight=col("_copies")),
        )
    )


def check_summary(profile: DataFrame) -> DataFrame:
    """Summarize a feature profile as one row with the metrics of every check."""
    n, actual = col("n"), col("actual")
    return profile.agg(
        fill_zero(F.sum(n)).alias("total_rows"),
        fill_zero(F.sum("distinct_rows")).alias("distinct_rows"),
        *(F.sum(name).alias(name) for name in NULL_CHECKS),
        sum_where(actual == 0, n).alias("n_class_0"),
        sum_where(actual == 1, n).alias("n_class_1"),
        _percent(sum_where(actual == 1, n), F.sum(n)).alias("pct_class_1"),
        *_outcome_cells(),
    ).withColumns(_rounded_rates())


def search_cutoffs(
    encounters: DataFrame, max_cutoffs: ReadmissionRule = MAX_CUTOFFS
) -> DataFrame:
    """Compute confusion counts and F1 for every rule up to `max_cutoffs`, and mark the best one.

    Each encounter is counted once, at the lowest cutoffs that predict it negative. It stays
    negative at higher cutoffs, so cumulative sums along the three axes give each rule's predicted
    negatives. After the first aggregation, the data size depends only on the grid.
    """
    axes = {
        "min_utilization": (utilization_total(), max_cutoffs.min_utilization),
        "min_inpatient": (col("number_inpatient"), max_cutoffs.min_inpatient),
        "min_stay": (col("time_in_hospital"), max_cutoffs.min_stay),
    }
    label = col("readmitted_label")
    binned = encounters.select(
        *(
            (least(greatest(value, lit(0)), lit(max_cutoff)) + 1)
            .cast("int")
            .alias(axis)
            for axis, (value, max_cutoff) in axes.items()
        ),
        to_indicator(label == 1).alias("fn"),
        to_indicator(label == 0).alias("tn"),
    )
    grid = encounters.sparkSession.range(1, numPartitions=1)
    for axis, (_, max_cutoff) in axes.items():
        grid = grid.withColumn(axis, explode(sequence(lit(1), lit(max_cutoff + 1))))
    grid = grid.select(*axes, lit(0).alias("fn"), lit(0).alias("tn"))

    counts = binned.unionByName(grid).groupBy(*axes)
    counts = counts.agg(F.sum("fn").alias("fn"), F.sum("tn").alias("tn")).repartition(1)
    for axis in axes:
        axis_window = Window.partitionBy(
            *(other for other in axes if other != axis)
        ).orderBy(axis)
        counts = counts.withColumns(
            {name: F.sum(name).over(axis_window) for name in ("fn", "tn")}
        )

    # The grid point past all maximum cutoffs counts every encounter, so it holds the class totals.
    global_window = Window.partitionBy()
    rank_window = Window.orderBy(desc_nulls_last("f1"), *axes)
    counts = counts.withColumns(
        {
            "tp": F.max("fn").over(global_window) - col("fn"),
            "fp": F.max("tn").over(global_window) - col("tn"),
        }
    )
    for axis, (_, max_cutoff) in axes.items():
        counts = counts.where(col(axis) <= max_cutoff)
    return counts.select(
        *axes, *CONFUSION_CELLS, rate("f1", undefined=None).alias("f1")
    ).withColumn("is_best", row_number().over(rank_window) == 1)


def _count_row_occurrences(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))


def _null_aggregates(weight: Column | int) -> list[Column]:
    return [
        sum_where(isnull(column), weight).alias(name)
        for name, column in NULL_CHECKS.items()
    ]


def _outcome_cells() -> list[Column]:
    return confusion_counts(col("actual"), col("predicted"), weight=col("n"))


def _percent(part: Column, total: Column) -> Column:
    return F.round(100.0 * part / total, PERCENT_DECIMALS)


def _rounded_rates() -> dict[str, Column]:
    return {
        name: F.round(rate(name, undefined=None), RATE_DECIMALS)
        for name in ("precision", "recall", "f1")
    }
