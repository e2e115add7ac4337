"""A trained model: a preprocessor and a network, stored as three plain Parquet tables."""

import json
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, size

from wardline.functions.confusion import DEFAULT_THRESHOLD, predict_label
from wardline.functions.numbers import sigmoid
from wardline.model.network import Inputs, Network
from wardline.model.preprocessor import Preprocessor
from wardline.model.settings import SETTINGS_FILE, Settings
from wardline.session import run_concurrently
from wardline.sources.schemas import SAVED_WEIGHTS, quoted
from wardline.sources.storage import is_file, read_bytes, subpath
from wardline.sources.tables import (
    collect_small,
    materialize,
    read_table,
    small_table,
    write_table,
)

MAX_LAYERS = 100


@dataclass(frozen=True)
class Model:
    preprocessor: Preprocessor
    network: Network

    def __post_init__(self):
        n_slots = self.preprocessor.width
        n_inputs = self.network.sizes[0]
        if n_slots != n_inputs:
            raise ValueError(
                f"The preprocessor has {n_slots} slots, but layer 1 takes {n_inputs}"
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        """Load saved_scaling, saved_categories and saved_weights, and validate their dimensions."""
        loaders = (
            partial(load, spark, folder) for load in (Preprocessor.load, _load_network)
        )
        return cls(*run_concurrently(spark, loaders))

    def detached(self) -> "Model":
        """Return a copy with a materialized vocabulary, so it can overwrite its source folder."""
        vocabulary = materialize(self.preprocessor.vocabulary)
        return replace(
            self, preprocessor=replace(self.preprocessor, vocabulary=vocabulary)
        )

    def save(self, folder: str) -> None:
        """Overwrite the tables that `load` reads. Weights are stored as one row per unit."""
        spark = self.preprocessor.vocabulary.sparkSession
        unit_rows = (
            (layer, unit_no, float(bias), weights[:, unit_no].astype(np.float32))
            for layer, (weights, biases) in enumerate(self.network.layers, start=1)
            for unit_no, bias in enumerate(biases)
        )
        weights_df = small_table(spark, unit_rows, SAVED_WEIGHTS.schema)
        save_weights = partial(write_table, weights_df, folder, SAVED_WEIGHTS.name)
        run_concurrently(spark, [save_weights, partial(self.preprocessor.save, folder)])

    def logit(self) -> Column:
        """Return a column that computes each encoded row's logit in double precision."""
        sizes = self.network.sizes
        parameters = self.network.parameters
        numeric_slots = self.preprocessor.number_slots

        @arrow_udf("double")
        def network_logit(*columns: pa.Array) -> pa.Array:
            network = Network(sizes, parameters.astype(np.float64))
            return pa.array(network.logits(Inputs.from_arrow(columns, numeric_slots)))

        return network_logit(*self.preprocessor.network_inputs().values())

    def score(
        self,
        df: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the input columns with `logit`, `probability`, `predicted` and `n_unseen`."""
        input_names = {name.lower() for name in self.preprocessor.columns}
        scored_df = self.preprocessor.encode(df, like).select(
            *(quoted(name) for name in df.columns if name.lower() not in input_names),
            self.logit().alias("logit"),
            self.preprocessor.count_unseen().alias("n_unseen"),
        )
        probability = sigmoid(col("logit"))
        return scored_df.withColumns(
            {
                "probability": probability,
                "predicted": predict_label(probability, threshold),
            }
        )


def check_network_size(sizes: tuple[int, ...], max_parameters: int) -> None:
    """Enforce the parameter limit before building or loading, as each task copies the network."""
    n_parameters = sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes))
    if n_parameters > max_parameters:
        raise ValueError(
            f"Layers of {sizes} take {n_parameters} parameters, more than the {max_parameters} "
            "allowed; raise max_parameters if every task has the memory for them"
        )


def _load_network(spark: SparkSession, folder: str) -> Network:
    weights_df = read_table(spark, folder, SAVED_WEIGHTS)
    sizes = _layer_sizes(weights_df)
    check_network_size(sizes, _load_max_parameters(spark, folder))
    network = Network(sizes)
    unit_rows = weights_df.toArrow().sort_by(
        [("layer", "ascending"), ("unit_no", "ascending")]
    )
    for weights, biases in network.layers:
        layer_rows = unit_rows[: len(biases)]
        unit_rows = unit_rows[len(biases) :]
        weights[:] = np.column_stack(layer_rows["weights"].to_numpy())
        biases[:] = layer_rows["bias"].to_numpy()
    return network


def _load_max_parameters(spark: SparkSession, folder: str) -> int:
    """Return the parameter limit the model was trained with, or the default if none was saved."""
    path = subpath(folder, SETTINGS_FILE)
    settings = json.loads(read_bytes(spark, path)) if is_file(spark, path) else {}
    return settings.get("max_parameters", Settings.max_parameters)


def _layer_sizes(weights_df: DataFrame) -> tuple[int, ...]:
    n_weights = size("weights")
    shapes = weights_df.groupBy("layer").agg(
        count("*"), F.min(n_weights), F.max(n_weights)
    )
    sizes = ()
    for layer, n_units, min_in, max_in in sorted(
        collect_small(shapes, MAX_LAYERS, "saved layers")
    ):
        sizes = sizes or (max_in,)
        if not min_in == max_in == sizes[-1]:
            raise ValueError(
                f"Every unit of layer {layer} must have {sizes[-1]} weights"
            )
        sizes += (n_units,)
    if sizes[-1:] != (1,):
        raise ValueError("The saved network must end in a layer of one unit")
    return sizes
