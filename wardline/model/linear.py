"""L2-regularized logistic regression using Newton's method, which converges in a few passes."""

import numpy as np

from wardline.model.network import cross_entropy, probabilities
from wardline.model.shards import Shard, Shards

# Newton's method converges quadratically, so the error after a step this small is negligible.
STEP_TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def fit_logistic(shards: Shards, n_inputs: int, penalty: float) -> np.ndarray:
    """Fit the model and return the intercept followed by one coefficient per numeric input.

    Minimizes the mean cross-entropy plus `penalty` times the sum of the squared coefficients.
    Both classes must be present in the data.
    """
    ridge = np.array([0.0] + [2 * penalty] * n_inputs)
    terms = np.zeros_like(ridge)
    step = np.zeros_like(ridge)
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = terms + step
        totals = shards.sum(_loss_and_derivatives, candidate)
        loss, gradient, hessian = (total / shards.n_rows for total in totals)
        objective = loss + ridge @ candidate**2 / 2
        if objective > best_objective and not np.isclose(
            objective, best_objective, rtol=1e-12, atol=0
        ):
            step /= 2
            continue
        terms, best_objective = candidate, objective
        step = -np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * terms)
        if np.abs(step).max() < STEP_TOLERANCE:
            return terms + step
    raise RuntimeError(f"The logistic model didn't converge in {MAX_ITERATIONS} passes")


def _loss_and_derivatives(
    shard: Shard, terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a shard's summed cross-entropy with its gradient and Hessian."""
    design_matrix = np.insert(shard.inputs.numbers, 0, 1.0, axis=1)
    logits = design_matrix @ terms
    probs = probabilities(logits)
    return (
        cross_entropy(logits, shard.labels),
        design_matrix.T @ (probs - shard.labels),
        design_matrix.T * (probs * (1 - probs)) @ design_matrix,
    )
