"""Streaming metrics for monitoring incoming encounters and deployed models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from wardline.functions.clinical import BASELINE_RULE
from wardline.functions.confusion import DEFAULT_THRESHOLD, classification_metrics
from wardline.functions.dates import exceeds_delay, utc_date, utc_week_start
from wardline.operators.decisions import count_cells, filter_valid_scores
from wardline.sources.schemas import ENCOUNTERS, SCORE_LOG
from wardline.streaming.sinks import upsert_into_table
from wardline.streaming.sources import stream_table

# A row is late if the delay between discharge and load exceeds this threshold.
LATENESS_THRESHOLD = timedelta(days=7)


def stream_daily_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total, late, unlabelled, positive and rule-flagged encounter rows by discharge date."""
    discharged_at = col("discharged_at")
    label = col("readmitted_label")
    is_late = exceeds_delay(col("loaded_at"), discharged_at, LATENESS_THRESHOLD)
    daily_counts = (
        stream_table(spark, data_dir, ENCOUNTERS, files_per_batch)
        .where(discharged_at.isNotNull())
        .groupBy(utc_date(discharged_at).alias("discharge_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            count_if(label.isNull()).alias("n_null_label"),
            count_if(label == 1).alias("n_positive"),
            count_if(BASELINE_RULE.predict() == 1).alias("n_rule_positive"),
        )
    )
    return upsert_into_table(
        daily_counts, ["discharge_day"], output_dir, "daily_checks"
    )


def stream_weekly_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Track precision, recall and F1 by model version and scoring week."""
    scores = filter_valid_scores(
        stream_table(spark, data_dir, SCORE_LOG, files_per_batch)
    )
    keys = ["model_version", "week_start"]
    scores_with_week = scores.withColumn("week_start", utc_week_start(col("scored_at")))
    weekly_metrics = count_cells(scores_with_week, keys, threshold).withColumns(
        classification_metrics("precision", "recall", "f1")
    )
    return upsert_into_table(weekly_metrics, keys, output_dir, "weekly_model_metrics")
