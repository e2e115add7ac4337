"""Bootstrap confidence intervals for ROC AUC."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, percentile, when

from wardline.functions.numbers import ratio
from wardline.operators.ranking import score_counts
from wardline.operators.running import running_totals
from wardline.session import shuffle_partitions

SCORES_PER_SEGMENT = 4_096
_SEGMENT_COLUMNS = (
    "segment long, resample long, positives long, negatives long, won double"
)


def roc_auc_interval(
    scores: DataFrame,
    group_col: str,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return each group's exact ROC AUC with `low` and `high` bootstrap percentile bounds.

    Uses the Poisson bootstrap: each row has a Poisson(1) weight, so n rows with the same score and
    class have a combined Poisson(n) weight and resamples are never materialized. Sorted scores are
    split into fixed-length segments. Each segment yields its class counts and concordant pairs
    (ties count as half) per resample; pairs across segments are derived from running totals.
    Resample 0 is the original data. The result is independent of input partitioning.
    """
    counts = score_counts(scores, [group_col]).withColumn("scores", lit(1))
    ranked = running_totals(counts, [group_col], desc("probability"), ["scores"])
    segment = floor((col("running_scores") - 1) / SCORES_PER_SEGMENT).alias("segment")

    def resample_segment(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group_name, segment_id = (part.as_py() for part in key)
        rng = np.random.default_rng([seed, zlib.crc32(group_name.encode()), segment_id])
        table = table.sort_by([("probability", "descending")])
        positives, negatives = (
            np.vstack([observed, rng.poisson(observed, (n_resamples, len(observed)))])
            for observed in (
                table["positives"].to_numpy(),
                table["negatives"].to_numpy(),
            )
        )
        return pa.table(
            {
                group_col: [group_name] * (n_resamples + 1),
                "segment": np.full(n_resamples + 1, segment_id),
                "resample": np.arange(n_resamples + 1),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "won": (negatives * (positives.cumsum(axis=1) - positives / 2)).sum(
                    axis=1
                ),
            }
        )

    segment_stats = (
        ranked.select(group_col, segment, "probability", "positives", "negatives")
        # This stage is small but CPU-bound; an explicit partition count prevents AQE coalescing.
        .repartition(shuffle_partitions(scores.sparkSession), group_col, "segment")
        .groupBy(group_col, "segment")
        .applyInArrow(resample_segment, f"{group_col} string, {_SEGMENT_COLUMNS}")
    )
    cumulative_stats = running_totals(
        segment_stats, [group_col, "resample"], col("segment"), ["positives"]
    )
    positives = col("positives")
    negatives = col("negatives")
    u_statistic = F.sum(
        col("won") + negatives.cast("double") * (col("running_positives") - positives)
    )
    auc = ratio(u_statistic, F.sum(positives).cast("double") * F.sum(negatives))

    resampled_auc = when(col("resample") > 0, col("area"))
    tail_probability = (1 - confidence_level) / 2
    return (
        cumulative_stats.groupBy(group_col, "resample")
        .agg(auc.alias("area"))
        .groupBy(group_col)
        .agg(
            F.max(when(col("resample") == 0, col("area"))).alias("roc_auc"),
            percentile(resampled_auc, tail_probability).alias("low"),
            percentile(resampled_auc, 1 - tail_probability).alias("high"),
        )
    )
