"""Exact statistics for imputing, scaling and encoding model inputs.

Numeric and categorical statistics are both derived from row counts per column and value.
Regardless of skew or cardinality, no task holds more than one range of those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    when,
)

from wardline.functions.numbers import nan_to_null, fill_zero, ratio, sum_where
from wardline.operators.running import running_totals
from wardline.sources.schemas import quoted
from wardline.sources.tables import materialize, small_table, union_all


def numeric_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_missing` and `median` per column, plus `mean` and `std` after median imputation.

    `std` is the population standard deviation. If all values are missing, only `n_missing` is set.
    """
    value, n = col("value"), col("n")
    numeric_df = df.select(
        *(nan_to_null(col(quoted(name))).alias(name) for name in columns)
    )
    columns_df = small_table(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value double, n int",
    )
    counts = (
        numeric_df.unpivot([], None, "column_name", "value")
        .withColumn("n", lit(1))
        .unionByName(columns_df)
        .groupBy("column_name", "value")
        .agg(F.sum(n).alias("n"))
        .withColumns(
            {"present": when(value.isNotNull(), n).otherwise(0), "mass": n * value}
        )
    )
    ranked_df = running_totals(counts, ["column_name"], value, ["present", "mass"])

    n_non_null = col("total_present")
    observed_mean = ratio(col("total_mass"), n_non_null)

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("running_present") >= rank, value))

    summary = ranked_df.groupBy("column_name").agg(
        F.sum(n).alias("n"),
        sum_where(value.isNull(), n).alias("n_missing"),
        (
            (value_at_rank(n_non_null / 2) + value_at_rank((n_non_null + 1) / 2)) / 2
        ).alias("median"),
        F.max(observed_mean).alias("center"),
        F.sum(n * (value - observed_mean) * (value - observed_mean)).alias("squares"),
        (F.min(value) == F.max(value)).alias("is_constant"),
    )

    # Combine the mean and variance of two groups: the observed values and the imputed medians.
    missing_rate = ratio(col("n_missing"), n)
    mean_diff = col("median") - col("center")
    mean = col("center") + missing_rate * mean_diff
    variance = (
        ratio(col("squares"), n)
        + missing_rate * (1 - missing_rate) * mean_diff * mean_diff
    )
    return summary.select(
        "column_name",
        "n_missing",
        "median",
        when(col("is_constant"), col("median")).otherwise(mean).alias("mean"),
        when(col("is_constant"), 0.0).otherwise(sqrt(variance)).alias("std"),
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n`) per `column_name` and `category`, excluding nulls and empty strings."""
    return (
        df.select(*(col(quoted(name)).cast("string").alias(name) for name in columns))
        .unpivot([], None, "column_name", "category")
        .where(col("category") != "")
        .groupBy("column_name", "category")
        .agg(count("*").alias("n"))
    )


def index_categories(counts: DataFrame) -> DataFrame:
    """Add `category_no`, a zero-based index within each column in code point order."""
    ones_df = counts.withColumn("one", lit(1))
    ranked_df = running_totals(ones_df, ["column_name"], col("category"), ["one"])
    category_no = (col("running_one") - 1).cast("int")
    return ranked_df.select(
        "column_name", "category", category_no.alias("category_no"), "n"
    )


def most_frequent(value_col: str) -> Column:
    """Aggregate to `value_col` of the most frequent category, breaking ties by lowest index."""
    return min_by(value_col, struct(-col("n"), "category_no"))


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return indexed categories with row counts; `is_fill` flags each column's imputation value."""
    indexed_df = index_categories(category_counts(df, columns))
    modes = indexed_df.groupBy("column_name").agg(
        most_frequent("category_no").alias("fill")
    )
    return indexed_df.join(broadcast(modes), "column_name").select(
        *indexed_df.columns, (col("category_no") == col("fill")).alias("is_fill")
    )


def input_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's `kind`, its row, missing and distinct counts, and `mean` if numeric."""
    types = dict(df.dtypes)
    kinds = {name: "text" if types[name] == "string" else "numeric" for name in columns}

    def cast_to_string(name: str) -> Column:
        # Adding 0 normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        value = col(quoted(name))
        return (
            (value if kinds[name] == "text" else value + 0).cast("string").alias(name)
        )

    long_df = df.select(*map(cast_to_string, columns)).unpivot(
        [], None, "column_name", "value"
    )
    value, n = col("value"), col("count")
    counts = long_df.groupBy("column_name", "value").count()
    totals = counts.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        sum_where(value.isNull(), n).alias("n_missing"),
        count(value).alias("n_distinct"),
        F.sum(n * value.try_cast("double")).alias("total"),
    )
    columns_df = small_table(
        df.sparkSession, kinds.items(), "column_name string, kind string"
    )
    mean = ratio(col("total"), col("n_rows") - col("n_missing"))
    return columns_df.join(totals, "column_name", "left").select(
        *columns_df.columns,
        *(
            fill_zero(name).alias(name)
            for name in ("n_rows", "n_missing", "n_distinct")
        ),
        when(col("kind") == "numeric", mean).alias("mean"),
    )


def input_drift(
    cohort_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (`psi`) between two datasets.

    Each distinct value is its own bin, with additive smoothing of 0.5 in both datasets. The index
    is null if either dataset has no values for the column.
    """
    datasets = {"n_cohort": cohort_df, "n_current": current_df}
    counts = union_all(
        category_counts(df, columns).withColumnRenamed("n", name)
        for name, df in datasets.items()
    )
    sums = [fill_zero(F.sum(name)).alias(name) for name in datasets]
    bins = materialize(
        counts.groupBy("column_name", "category").agg(*sums).drop("category")
    )
    sizes = bins.groupBy("column_name").agg(*sums, count("*").alias("n_bins"))

    totals_df = broadcast(sizes.select("column_name", struct("*").alias("all")))
    totals = col("all")
    p, q = (
        (col(name) + 0.5) / (totals[name] + 0.5 * totals.n_bins) for name in datasets
    )
    psi_term = when(least(totals.n_cohort, totals.n_current) > 0, (p - q) * log(p / q))
    psi_df = (
        bins.join(totals_df, "column_name")
        .groupBy("column_name", "all")
        .agg(F.sum(psi_term).alias("psi"))
    )
    columns_df = small_table(cohort_df.sparkSession, zip(columns), "column_name string")
    return columns_df.join(psi_df, "column_name", "left").select(
        "column_name",
        *(fill_zero(f"all.{name}").alias(name) for name in (*datasets, "n_bins")),
        "psi",
    )
