"""Dense, single-machine reference implementations of the model, favoring clarity over speed."""

import numpy as np

from tests.support import as_tuples, read_rows, run_reference_query
from wardline.sources.schemas import COHORT, SAVED_WEIGHTS


def design_matrix(
    data_dir: str, query: str, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense features and labels for labelled cohort rows, given a sparse feature query."""
    labels = {row[0]: row[2] for row in read_rows(data_dir, COHORT) if row[2] in (0, 1)}
    features = {encounter_id: np.zeros(n_features) for encounter_id in labels}
    for encounter_id, _, feature_index, value in as_tuples(
        run_reference_query(data_dir, query)
    ):
        if encounter_id in features:
            features[encounter_id][feature_index] = value
    return np.array(list(features.values())), np.array(list(labels.values()))


def load_saved_weights(data_dir: str) -> list[np.ndarray]:
    """Load the three saved layers as a list of alternating weight and bias arrays."""
    units = sorted(read_rows(data_dir, SAVED_WEIGHTS))
    params = []
    for layer in (1, 2, 3):
        params.append(np.array([unit[3] for unit in units if unit[0] == layer]).T)
        params.append(np.array([unit[2] for unit in units if unit[0] == layer]))
    return params


def logits(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    for weights, biases in zip(params[:-2:2], params[1:-2:2]):
        x = np.maximum(x @ weights + biases, 0)
    return (x @ params[-2] + params[-1])[:, 0]


def mean_loss(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> float:
    z = logits(params, x)
    return np.mean(np.logaddexp(0, z) - y * z)


def gradients(
    params: list[np.ndarray], x: np.ndarray, y: np.ndarray
) -> list[np.ndarray]:
    layer_inputs = [x]
    for weights, biases in zip(params[:-2:2], params[1:-2:2]):
        layer_inputs.append(np.maximum(layer_inputs[-1] @ weights + biases, 0))
    error = ((1 + np.tanh(logits(params, x) / 2)) / 2 - y)[:, None] / len(y)
    grads = []
    for weights, inputs in zip(params[-2::-2], layer_inputs[::-1]):
        grads = [inputs.T @ error, error.sum(axis=0), *grads]
        error = error @ weights.T * (inputs > 0)
    return grads


def full_batch_losses(
    params, x: np.ndarray, y: np.ndarray, n_steps: int
) -> list[float]:
    """Return the initial loss and the loss after each Adam step (learning rate 0.001)."""
    first_moments, second_moments = [0] * len(params), [0] * len(params)
    losses = [mean_loss(params, x, y)]
    for step in range(1, n_steps + 1):
        grads = gradients(params, x, y)
        first_moments = [0.9 * m + 0.1 * grad for m, grad in zip(first_moments, grads)]
        second_moments = [
            0.999 * v + 0.001 * grad**2 for v, grad in zip(second_moments, grads)
        ]
        params = [
            param
            - 0.001 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            for param, m, v in zip(params, first_moments, second_moments)
        ]
        losses.append(mean_loss(params, x, y))
    return losses


def pairwise_concordance(scores, labels) -> np.ndarray:
    """Score each positive-negative pair: 1 if ranked correctly, 0.5 if tied, 0 otherwise."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def roc_auc(scores, labels) -> float:
    return pairwise_concordance(scores, labels).mean()
