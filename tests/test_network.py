import numpy as np
import pytest

from tests import brute_force
from tests.support import SAVED_MODEL_TABLES, read_rows, write_rows
from wardline.model.classifier import Model, check_network_size
from wardline.model.network import UNKNOWN_SLOT, Inputs, Network
from wardline.model.settings import Settings
from wardline.sources.schemas import SAVED_WEIGHTS

LAYER_SIZES = (9, 6, 4, 1)


def make_random_batch(n_rows: int) -> tuple[Inputs, np.ndarray, np.ndarray]:
    """Return random sparse inputs, the equivalent dense matrix, and binary labels."""
    rng = np.random.default_rng(0)
    slots = [
        rng.choice(choices, n_rows)
        for choices in ([UNKNOWN_SLOT, 1, 2, 3], [UNKNOWN_SLOT, 5, 6, 7])
    ]
    inputs = Inputs(
        rng.normal(size=(n_rows, 3)), np.array([8, 0, 4]), np.column_stack(slots)
    )
    dense = (inputs.hot_slots[:, :, None] == np.arange(9)).sum(axis=1).astype(float)
    dense[:, inputs.number_slots] = inputs.numbers
    return inputs, dense, rng.integers(0, 2, n_rows)


def make_random_network(sizes=LAYER_SIZES) -> Network:
    return Network(
        sizes, np.random.default_rng(1).normal(size=Network(sizes).parameters.shape)
    )


def test_sparse_logits_match_dense_reference():
    (inputs, dense, _), network = make_random_batch(700), make_random_network()
    parameters = [array for layer in network.layers for array in layer]
    assert network.logits(inputs) == pytest.approx(
        brute_force.logits(parameters, dense), rel=1e-11
    )


def test_logits_are_independent_of_batch_composition():
    (inputs, _, _), network = make_random_batch(700), make_random_network(
        (9, 128, 64, 1)
    )
    logits = network.logits(inputs)
    for indices in ([5], [699, 3, 3], np.arange(700)[::-3]):
        assert network.logits(inputs.take(indices)).tolist() == logits[indices].tolist()


def test_dense_batch_contains_only_active_slots():
    inputs, dense, _ = make_random_batch(3)
    slots, matrix = inputs.dense(np.float64)
    assert sorted(slots) == dense.any(axis=0).nonzero()[0].tolist()
    assert np.array_equal(matrix, dense[:, slots])


def test_gradient_with_dropout_matches_finite_differences():
    _, dense, labels = make_random_batch(40)
    masks = [
        np.random.default_rng(2).choice([0, 1 / 0.7], (40, units))
        for units in LAYER_SIZES[1:-1]
    ]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        network = Network(LAYER_SIZES, parameters)
        loss, delta, shared_gradient = network.backpropagate(
            dense @ network.slot_weights, labels, masks
        )
        return loss, np.append(dense.T @ delta, shared_gradient)

    base_params = make_random_network().parameters
    numerical_gradient = [
        (
            loss_and_gradient(base_params + step)[0]
            - loss_and_gradient(base_params - step)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(base_params))
    ]
    assert loss_and_gradient(base_params)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_initializes_he_normal_weights_and_zero_biases():
    for weights, biases in Network.he_normal((800, 200, 50), seed=42).layers:
        assert weights.std() == pytest.approx((2 / len(weights)) ** 0.5, rel=0.03)
        assert not biases.any()


def test_rejects_network_exceeding_max_parameters():
    with pytest.raises(ValueError, match="max_parameters"):
        check_network_size((10**6, 128, 64, 1), Settings.max_parameters)


@pytest.mark.parametrize(
    ("layer", "complaint"),
    [(1, "334 slots, but layer 1 takes 333"), (2, "layer 2 must have 128 weights")],
)
def test_rejects_mismatched_layer_shapes(spark, sample_dir, data_dir, layer, complaint):
    for table in SAVED_MODEL_TABLES:
        rows = read_rows(sample_dir, table)
        if table is SAVED_WEIGHTS:
            rows = [(*row[:3], row[3][1:]) if row[0] == layer else row for row in rows]
        write_rows(data_dir, table, rows)
    with pytest.raises(ValueError, match=complaint):
        Model.load(spark, data_dir)
