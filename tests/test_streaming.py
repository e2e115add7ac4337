"""Test that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    as_tuples,
    assert_every_line_is_stored_once,
    assert_same_rows,
    read_rows,
    run_reference_query,
    stopped_at,
    write_rows,
)
from wardline.plans.stages import build_feature_table
from wardline.sources.schemas import COHORT, ENCOUNTERS, TREATMENTS
from wardline.sources.storage import Versions
from wardline.sources.tables import read_table, write_table
from wardline.streaming import ingest, models, sinks, watching

IGNORE_COHORT_FILES = shutil.ignore_patterns("cohort.*")


def crash_and_restart(job, spark, data_dir: str, output_dir: str):
    """Run one file per micro-batch, crash between a commit and Spark's checkpoint, then restart."""

    def is_second_commit(versions: Versions, version: int) -> bool:
        return len(versions.finished()) == 2 and "surviving" not in versions.folder

    with stopped_at(Versions, "finish", when=is_second_commit):
        job(spark, data_dir, output_dir, files_per_batch=1)
    return job(spark, data_dir, output_dir, files_per_batch=1)


def test_files_spanning_micro_batches_are_loaded_exactly_once(
    spark, odd_dir, output_dir
):
    file_counts_df = crash_and_restart(
        ingest.stream_load_files, spark, odd_dir, output_dir
    )
    assert_same_rows(file_counts_df, run_reference_query(odd_dir, "file_tallies"))
    assert_every_line_is_stored_once(spark, odd_dir, output_dir)


def test_streams_single_file_table(spark, sample_dir):
    daily_checks_df = watching.stream_daily_checks(spark, sample_dir)
    assert_same_rows(daily_checks_df, run_reference_query(sample_dir, "daily_checks"))


def test_stream_casts_and_validates_columns_like_batch(spark, odd_dir, data_dir):
    shutil.copytree(odd_dir, data_dir)
    treatments_df = read_table(spark, odd_dir, TREATMENTS)
    boolean_df = treatments_df.withColumn("diabetesmed", col("diabetesmed") == "Yes")
    write_table(boolean_df, data_dir, TREATMENTS.name)
    streamed_df = ingest.stream_feature_table(spark, data_dir).drop("encounter_id")
    assert_same_rows(streamed_df, build_feature_table(spark, data_dir))

    write_table(treatments_df.drop("insulin"), data_dir, TREATMENTS.name)
    with pytest.raises(ValueError, match="lacks the column.* insulin"):
        ingest.stream_feature_table(spark, data_dir)


def test_stream_with_trigger_interval_runs_until_stopped(spark, odd_dir, data_dir):
    session = spark.newSession()
    rows = read_rows(odd_dir, ENCOUNTERS)
    session.conf.set(sinks.TRIGGER_INTERVAL_CONF, "100 milliseconds")
    write_rows(data_dir, ENCOUNTERS, rows[:100])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(watching.stream_daily_checks, session, data_dir)
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        query.processAllAvailable()
        write_rows(data_dir, ENCOUNTERS, rows[100:])
        # The first call may return on a directory listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        query.stop()
    assert_same_rows(future.result(), run_reference_query(odd_dir, "daily_checks"))


def test_dedup_emits_each_encounter_once_without_retractions(
    spark, odd_dir, data_dir, output_dir
):
    rows, emitted = read_rows(odd_dir, ENCOUNTERS), []
    for batch in (rows[1::2], rows[::2], rows[:50]):
        write_rows(data_dir, ENCOUNTERS, batch)
        previously_emitted = emitted
        emitted = as_tuples(ingest.stream_dedup_encounters(spark, data_dir, output_dir))
        assert set(previously_emitted) <= set(emitted) <= {row[:7] for row in rows}
    assert_same_rows([row[:1] for row in emitted], {row[:1] for row in rows})


def test_scores_are_appended_exactly_once(spark, odd_dir, data_dir, output_dir):
    rows = read_rows(odd_dir, COHORT)
    for batch in (rows[:100], rows[100:]):
        write_rows(data_dir, COHORT, batch)
        scores_df = models.stream_score_encounters(
            spark, data_dir, output_dir, model_dir=odd_dir
        )
    assert_same_rows(
        scores_df, run_reference_query(odd_dir, "scores_with_unseen_counts")
    )


def test_each_batch_publishes_incrementally_updated_model(
    spark, odd_dir, output_dir, tmp_path
):
    updates = crash_and_restart(
        models.stream_update_network, spark, odd_dir, output_dir
    ).collect()
    assert_same_rows(
        updates, models.stream_update_network(spark, odd_dir, files_per_batch=1)
    )
    assert sorted(update.batch_no for update in updates) == [0, 1, 2]

    weights = brute_force.load_saved_weights(odd_dir)
    for batch_no, n_rows, loss_before, _, loss_after in sorted(updates):
        batch_dir = shutil.copytree(
            odd_dir, tmp_path / str(batch_no), ignore=IGNORE_COHORT_FILES
        )
        batch_file = f"{odd_dir}/cohort.parquet/part-{batch_no}.parquet"
        shutil.copy(batch_file, batch_dir / "cohort.parquet")
        x, y = brute_force.design_matrix(batch_dir, "apply_saved_preprocessor", 334)
        assert (n_rows, loss_before) == pytest.approx(
            (len(y), brute_force.mean_loss(weights, x, y))
        )
        weights = brute_force.load_saved_weights(
            f"{output_dir}/models/batch={batch_no}"
        )
        assert loss_after == pytest.approx(brute_force.mean_loss(weights, x, y))
        assert loss_after < loss_before
