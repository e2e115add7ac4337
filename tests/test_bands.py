import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.traffic import generate_synthetic_rows, sum_stage_metric
from wardline.model import importance
from wardline.model.classifier import Model
from wardline.model.dataset import DataSet
from wardline.model.network import Network
from wardline.model.preprocessor import NumericInput, Preprocessor
from wardline.operators import bands
from wardline.sources.schemas import COHORT, COUNT_COLUMNS


@pytest.mark.parametrize("n_bands", [1, 7, 400])
def test_roc_auc_is_exact_for_any_band_edges(spark, n_bands):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    scores = np.where(
        rng.random(600) < 0.4, 0.5, (rng.random(600) + labels / 4).round(2)
    )
    edges = bands.band_edges(scores[:100], n_bands)
    batches = [slice(0, 1), slice(1, 250), slice(250, 600)]
    chunks = pa.concat_tables(
        bands.split_into_bands(scores[batch], labels[batch], edges) for batch in batches
    )
    chunks_df = spark.createDataFrame(chunks, bands.BAND_CHUNK_SCHEMA).selectExpr(
        "*", "1 AS model"
    )
    (result,) = bands.roc_areas(chunks_df, ["model"], n_tasks=2).collect()
    assert result.roc_auc == pytest.approx(
        brute_force.roc_auc(scores, labels), rel=1e-12
    )


def test_heavily_tied_score_is_counted_but_not_stored():
    scores = np.array([0.1, *[0.5] * 98, 0.9])
    labels = np.arange(100) % 2
    chunks = bands.split_into_bands(scores, labels, bands.band_edges(scores, 4))
    assert chunks["positives"].to_pylist() == [0, 49, 1]
    assert chunks["positive_scores"].to_pylist() == [[], [], [0.9]]


def test_importance_avoids_per_score_shuffle_and_is_independent_of_band_size(
    spark, monkeypatch
):
    count_exprs = {name: f"pmod(hash(id, '{name}'), 20)" for name in COUNT_COLUMNS[1:]}
    cohort_df = generate_synthetic_rows(
        spark.range(1_000), COHORT, time_in_hospital="3", **count_exprs
    )
    numeric_inputs = [
        NumericInput(name, slot, 0.0, 10.0, 5.0)
        for slot, name in enumerate(COUNT_COLUMNS)
    ]
    model = Model(
        Preprocessor(numeric_inputs, [], None), Network.he_normal((7, 16, 1), seed=0)
    )
    results = []

    def compute_importance():
        dataset = DataSet.of(cohort_df, key="encounter_id")
        auc_drops = importance.column_importance(
            model, dataset, n_shuffles=5, seed=0
        ).collect()
        results.append([row.auc_drop for row in auc_drops])

    assert (
        sum_stage_metric(spark, "shuffleWriteRecords", compute_importance)
        < 1_000 * 5 * len(COUNT_COLUMNS) / 2
    )
    monkeypatch.setattr(importance, "ROWS_PER_BAND", 400)
    compute_importance()
    assert results[1] == pytest.approx(results[0], abs=1e-15)
    assert results[1][0] == 0 and all(results[1][1:])
