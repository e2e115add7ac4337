"""Feature table profiling: duplicates, distributions and relationships with the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sha2,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from wardline.operators.features import CATEGORY_FEATURES, NUMERIC_FEATURES
from wardline.operators.joins import find_hot_keys, join_lookup
from wardline.sources.tables import materialize

REPORTED_PERCENTS = (1, 25, 50, 75, 99)

# The relative rank error of each quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 4_000


def find_duplicate_features(features: DataFrame) -> DataFrame:
    """Find encounters with identical features and flag groups with conflicting labels.

    Rows are grouped by the SHA-256 digest of their features, so that only three narrow columns
    are stored and shuffled. Groups are aggregated and joined back, never collected in one task.
    """
    features_json = to_json(struct(*NUMERIC_FEATURES, *CATEGORY_FEATURES))
    digests = materialize(
        features.select(
            "encounter_id", "target", unhex(sha2(features_json, 256)).alias("digest")
        )
    )
    group_stats = digests.groupBy("digest").agg(
        F.min("encounter_id").alias("first_encounter_id"),
        count("*").alias("group_size"),
        (F.min("target") != F.max("target")).alias("labels_differ"),
    )
    duplicate_groups = group_stats.where(col("group_size") > 1)
    return join_lookup(
        digests, duplicate_groups, "digest", find_hot_keys(digests, "digest")
    ).drop("digest")


def rate_by_category(features: DataFrame) -> DataFrame:
    """Compute the row count and readmission rate for each categorical feature value."""
    unpivoted = features.unpivot(
        "target", list(CATEGORY_FEATURES), "column_name", "category"
    )
    return (
        unpivoted.groupBy("column_name", "category")
        .agg(count("*").alias("n"), count_if(col("target") == 1).alias("n_positive"))
        .withColumn("rate", col("n_positive") / col("n"))
    )


def target_correlations(features: DataFrame) -> DataFrame:
    """Compute Pearson's r between each numeric feature and the label; null if either is constant."""
    value = col("value")
    target = when(isnotnull("value"), col("target"))
    both_vary = (F.min(value) < F.max(value)) & (F.min(target) < F.max(target))
    pearson = try_divide(
        covar_pop(value, target), stddev_pop(value) * stddev_pop(target)
    )
    return (
        _unpivot_numeric_features(features)
        .groupBy("column_name")
        .agg(count(value).alias("n"), when(both_vary, pearson).alias("correlation"))
    )


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = REPORTED_PERCENTS
) -> DataFrame:
    """Estimate numeric feature quantiles with mergeable sketches, in one pass without sorting."""
    probabilities = lit([percentile / 100 for percentile in percentiles])

    def build_quantile_stats(name: str) -> Column:
        quantiles = percentile_approx(
            col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            quantiles.alias("quantiles"),
        )

    return (
        features.agg(
            array(*map(build_quantile_stats, NUMERIC_FEATURES)).alias("columns")
        )
        .select(inline("columns"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .select(
            "column_name", "percent", "n", get("quantiles", "position").alias("value")
        )
    )


def _unpivot_numeric_features(features: DataFrame) -> DataFrame:
    """Unpivot to (target, column_name, value); a null row keeps every feature on empty input."""
    numeric_cols = [col(name).cast("double").alias(name) for name in NUMERIC_FEATURES]
    null_row = features.sparkSession.range(1, numPartitions=1).select()
    padded = features.select("target", *numeric_cols).unionByName(
        null_row, allowMissingColumns=True
    )
    return padded.unpivot("target", None, "column_name", "value")
