"""Test helpers for generating synthetic tables of any size and measuring a job's data transfer."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.sources.schemas import TIMESTAMP, Table
from wardline.sources.tables import write_table

_DEFAULT_COLUMN_EXPRS = {
    "encounter_id": "id",
    "patient_nbr": "id",
    "target": "id % 2",
    "readmitted_label": "id % 2",
    "time_in_hospital": "id % 7",
}


def generate_synthetic_rows(
    ids_df: DataFrame, table: Table, **overrides: str
) -> DataFrame:
    """Generate one row per `id`. Most columns are constant unless set by SQL in `overrides`."""
    exprs = {
        name: "timestamp'2024-01-15 00:00:00Z'" if dtype == TIMESTAMP else "1"
        for name, dtype in table.types.items()
    } | (_DEFAULT_COLUMN_EXPRS | overrides)
    columns = (
        expr(exprs[name]).cast(dtype).alias(name) for name, dtype in table.types.items()
    )
    return ids_df.select(*columns)


def write_synthetic_tables(
    spark, data_dir: str, tables: list[Table], n_rows: int, **overrides: str
) -> None:
    ids_df = spark.range(n_rows, numPartitions=1)
    for table in tables:
        write_table(
            generate_synthetic_rows(ids_df, table, **overrides), data_dir, table.name
        )


def sum_stage_metric(spark, metric: str, action: Callable[[], object]) -> int:
    """Run `action` and sum a metric, such as resultSize or shuffleWriteRecords, over its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages in long sessions. They transferred no data, so ignore them.
    attempts = map(
        scala_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return sum(getattr(attempt, metric)() for attempt in attempts)
