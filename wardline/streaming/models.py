"""Streaming inference and incremental training of a saved model on incoming encounters.

The model's three tables are read from `model_dir`, or from `data_dir` if none is given.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.confusion import DEFAULT_THRESHOLD
from wardline.model.classifier import Model
from wardline.model.dataset import DataSet
from wardline.model.settings import DEFAULT_SETTINGS, Settings
from wardline.model.shards import Shards
from wardline.model.training import Progress, mean_loss, train_epoch
from wardline.sources.schemas import COHORT
from wardline.sources.storage import Versions, output_folder, subpath
from wardline.sources.tables import (
    read_parquet_paths,
    small_table,
    table_path,
    write_table,
)
from wardline.streaming.sinks import append_to_table, for_each_batch
from wardline.streaming.sources import read_snapshot, stream_table

_UPDATE_SCHEMA = "batch_no long, n_rows long, loss_before double, training_loss double, loss_after double"


def stream_score_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each incoming encounter and count its unseen categories."""
    model = Model.load(spark, model_dir or data_dir)
    encounters = stream_table(spark, data_dir, COHORT, files_per_batch)
    scored = model.score(
        encounters, threshold, like=read_snapshot(spark, data_dir, COHORT)
    )
    scores = scored.select("encounter_id", "probability", "predicted", "n_unseen")
    return append_to_table(scores, output_dir, "streamed_scores")


def stream_update_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fine-tune the model for one epoch per batch of labelled encounters and publish each version.

    Each version is saved to `models/batch=<n>`, which can be passed to any job as `model_dir`. The
    preprocessor is not refitted. Returns one row per published model; `loss_before` is the
    previous model's out-of-sample loss on the batch, so it shows whether the updates help.
    """
    folder = output_folder(spark, output_dir)
    published = Versions(spark, subpath(folder, "models"), "batch")
    train = partial(
        _train_on_batch, Model.load(spark, model_dir or data_dir), settings, published
    )
    for_each_batch(
        stream_table(spark, data_dir, COHORT, files_per_batch), train, folder, "models"
    )
    paths = [
        table_path(published.path(version), "update")
        for version in published.finished()
    ]
    return read_parquet_paths(spark, paths, _UPDATE_SCHEMA)


def _train_on_batch(
    first: Model,
    settings: Settings,
    published: Versions,
    batch: DataFrame,
    batch_no: int,
) -> None:
    spark = published.spark
    committed_batches = published.finished()
    if batch_no in committed_batches:
        return
    if committed_batches:
        old_state = Progress.load(spark, published.path(committed_batches[-1]))
    else:
        old_state = Progress.starting_from(first.network)

    dataset = DataSet.of(batch, key="encounter_id").labelled()
    if not (n_rows := dataset.rows.count()):
        return
    shards = Shards.of(dataset, first.preprocessor, n_rows, settings.n_shards)
    new_state = train_epoch(shards, old_state, settings)
    old_loss, new_loss = (
        mean_loss(shards, state.network) for state in (old_state, new_state)
    )

    version_dir = published.path(batch_no)
    Model(first.preprocessor, new_state.network).save(version_dir)
    new_state.save(spark, version_dir)
    metrics_row = batch_no, n_rows, old_loss, new_state.history[-1].loss, new_loss
    write_table(
        small_table(spark, [metrics_row], _UPDATE_SCHEMA), version_dir, "update"
    )
    published.finish(batch_no)
