"""Permutation importance: the drop in ROC AUC when one input column is permuted."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, lit, pmod, sequence, xxhash64

from wardline.functions.numbers import sigmoid
from wardline.model.classifier import Model
from wardline.model.dataset import DataSet
from wardline.model.network import BLOCK_ROWS, Inputs, Network, probabilities
from wardline.operators import bands, ranking
from wardline.session import shuffle_partitions
from wardline.sources.tables import materialize, small_table

# Approximate size of the random batches that a task processes one at a time.
ROWS_PER_LOT = 8_192

# Approximate band size used to rank the scores for each column and permutation.
ROWS_PER_BAND = 2**19


def column_importance(
    model: Model, dataset: DataSet, n_shuffles: int, seed: int
) -> DataFrame:
    """Return `base_roc_auc` and the mean `auc_drop` for each input column, using exact AUCs.

    Each permutation assigns rows to random blocks and cyclically shifts the values in each block
    by one. This permutes the whole column, with every other row equally likely to be the source,
    without a global sort or join, and all columns share one exchange. A row whose value is
    unchanged keeps its original score, so a constant column has a drop of exactly 0.
    """
    base_cols = {
        "_id": col(dataset.row_id),
        "_label": col(dataset.target),
        "_logit": model.logit(),
    }
    selected_cols = base_cols | model.preprocessor.network_inputs()
    encoded_df = model.preprocessor.encode(dataset.labelled().rows)
    scored_df = materialize(
        encoded_df.withColumns(selected_cols).select(*selected_cols)
    )
    scored_df = scored_df.withColumn("probability", sigmoid(col("_logit"))).drop(
        "_logit"
    )

    base = ranking.areas(scored_df.withColumnRenamed("_label", "actual"), []).first()
    columns, auc_drops = model.preprocessor.columns, {}
    if base.roc_auc is not None:
        aucs = _permuted_roc_aucs(
            model, scored_df, base.n_positive + base.n_negative, n_shuffles, seed
        )
        auc_drops = dict(
            aucs.groupBy("column_no").agg(avg(base.roc_auc - aucs.roc_auc)).collect()
        )
    return small_table(
        dataset.rows.sparkSession,
        [
            (name, base.roc_auc, auc_drops.get(column_no))
            for column_no, name in enumerate(columns)
        ],
        "column_name string, base_roc_auc double, auc_drop double",
    )


def _permuted_roc_aucs(
    model: Model, scored_df: DataFrame, n_rows: int, n_shuffles: int, seed: int
) -> DataFrame:
    """Compute `roc_auc` over all rows for each `column_no` and `shuffle`."""
    sizes = model.network.sizes
    parameters = model.network.parameters
    names = list(model.preprocessor.network_inputs())
    numeric_slots = model.preprocessor.number_slots
    n_bands = math.ceil(n_rows / ROWS_PER_BAND)

    def permute_and_score(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        network = Network(sizes, parameters.astype(np.float64))
        batch = batch.sort_by("_ticket")
        inputs = Inputs.from_arrow(batch.select(names).columns, numeric_slots)
        blocks = np.array_split(
            np.arange(len(batch)), math.ceil(len(batch) / BLOCK_ROWS)
        )
        base_scores = batch["probability"].to_numpy()
        column_scores = np.hstack(
            [
                _permuted_scores(network, inputs.take(idx), base_scores[idx])
                for idx in blocks
            ]
        )
        return column_scores, batch["_label"].to_numpy()

    def compute_band_edges(batch: pa.Table) -> pa.Table:
        column_scores, _ = permute_and_score(batch)
        return pa.table(
            {"edges": [[bands.band_edges(scores, n_bands) for scores in column_scores]]}
        )

    def score_in_bands(batch: pa.Table) -> pa.Table:
        column_scores, labels = permute_and_score(batch)
        tables = [
            bands.split_into_bands(scores, labels, bounds)
            for scores, bounds in zip(column_scores, edges)
        ]
        column_no = pa.array(np.repeat(np.arange(len(tables)), list(map(len, tables))))
        chunks = (
            pa.concat_tables(tables)
            .combine_chunks()
            .append_column("column_no", column_no)
        )
        return chunks.append_column(
            "shuffle", pa.repeat(batch["shuffle"][0], len(chunks))
        )

    row_hash = xxhash64(lit(seed), "shuffle", "_id")
    batch_id = pmod(row_hash, lit(math.ceil(n_rows / ROWS_PER_LOT)))
    batched_df = (
        scored_df.withColumn("shuffle", explode(sequence(lit(1), lit(n_shuffles))))
        .withColumns({"_lot": batch_id, "_ticket": row_hash})
        .drop("_id")
    )
    edges = [np.empty(0)] * len(names)
    if n_bands > 1:
        # Batches are random samples, so one is enough to estimate each column's score distribution.
        sample = batched_df.where("shuffle = 1 AND _lot = 0").groupBy("_lot")
        for (sample_edges,) in sample.applyInArrow(
            compute_band_edges, "edges array<array<double>>"
        ).collect():
            edges = list(map(np.array, sample_edges))

    # The data is small but CPU-intensive, so set the partition count to stop AQE from coalescing.
    n_partitions = max(shuffle_partitions(scored_df.sparkSession), n_shuffles * n_bands)
    batches = batched_df.repartition(n_partitions, "shuffle", "_lot").groupBy(
        "shuffle", "_lot"
    )
    chunks = batches.applyInArrow(
        score_in_bands, f"{bands.BAND_CHUNK_SCHEMA}, column_no long, shuffle int"
    )
    return bands.roc_areas(chunks, ["column_no", "shuffle"], n_partitions)


def _permuted_scores(
    network: Network, block: Inputs, base_scores: np.ndarray
) -> np.ndarray:
    """For each column, return the probabilities after cyclically shifting it by one row."""
    numeric_weights = network.slot_weights[block.number_slots]
    weighted_sum = block.numbers @ numeric_weights
    for slots in block.hot_slots.T:
        weighted_sum += network.weights_at(slots)

    columns = [*block.numbers.T, *block.hot_slots.T]
    scores = np.tile(base_scores, (len(columns), 1))
    previous_rows = np.arange(len(base_scores)) - 1
    for column_no, values in enumerate(columns):
        rows = np.flatnonzero(values != values[previous_rows])
        if column_no < len(numeric_weights):
            delta = np.outer(
                values[rows - 1] - values[rows], numeric_weights[column_no]
            )
        else:
            delta = network.weights_at(values[rows - 1])
            delta -= network.weights_at(values[rows])
        changed = (delta != 0).any(axis=1)
        delta += weighted_sum[rows]
        scores[column_no, rows[changed]] = probabilities(
            network.outputs(delta)[-1][changed, 0]
        )
    return scores
