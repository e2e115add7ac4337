"""Forward and backward passes of the network on one batch of rows, run inside Spark tasks."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

UNKNOWN_SLOT = -1

# Rows are scored in blocks that fit in the CPU cache.
BLOCK_ROWS = 256


class Inputs(NamedTuple):
    """A batch of encoded rows. One-hot features are stored sparsely, as their active slots."""

    numbers: np.ndarray
    number_slots: np.ndarray
    hot_slots: np.ndarray

    @classmethod
    def from_arrow(
        cls, columns: Sequence[pa.Array], numeric_slots: Sequence[int]
    ) -> "Inputs":
        """Build inputs from a preprocessor's encoded columns. Numeric columns must come first."""
        matrix = np.column_stack(
            [column.fill_null(UNKNOWN_SLOT).to_numpy() for column in columns]
        )
        numbers, hot_slots = np.hsplit(matrix, [len(numeric_slots)])
        return cls(
            numbers, np.array(numeric_slots, dtype=np.intp), hot_slots.astype(np.int32)
        )

    def take(self, indices: np.ndarray | slice) -> "Inputs":
        return Inputs(self.numbers[indices], self.number_slots, self.hot_slots[indices])

    def dense(self, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots used by a small batch and a dense matrix over only those slots."""
        is_known = self.hot_slots != UNKNOWN_SLOT
        active_slots, column_indices = np.unique(
            self.hot_slots[is_known], return_inverse=True
        )
        slots = np.concatenate([active_slots, self.number_slots])
        matrix = np.zeros((len(self.numbers), len(slots)), dtype)
        matrix[is_known.nonzero()[0], column_indices] = 1
        matrix[:, len(active_slots) :] = self.numbers
        return slots, matrix


class Network:
    """A feedforward network with ReLU hidden layers and a single output logit.

    `parameters` is a flat array of each layer's weights and biases; `layers` holds views into it.
    Two more views split it into the first layer's `slot_weights` and the remainder, `shared`.
    """

    def __init__(self, sizes: Sequence[int], parameters: np.ndarray | None = None):
        self.sizes = tuple(sizes)
        ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        blocks = (
            block.reshape(-1, n_out)
            for block, n_out in zip(np.split(self.parameters, ends[:-1]), sizes[1:])
        )
        self.layers = [(block[:-1], block[-1]) for block in blocks]
        self.slot_weights = self.layers[0][0]
        self.shared = self.parameters[self.slot_weights.size :]

    @classmethod
    def he_normal(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Initialize with zero biases and He normal weights, which preserve variance under ReLU."""
        network = cls(sizes)
        rng = np.random.default_rng(seed)
        for weights, _ in network.layers:
            weights[:] = rng.normal(0, np.sqrt(2 / len(weights)), weights.shape)
        return network

    def logits(self, inputs: Inputs) -> np.ndarray:
        """Compute each row's logit, without dropout.

        The last block is padded to full size so that every row takes the same code path through
        the matrix routines, and identical rows get bitwise-identical logits.
        """
        n_rows, logits = len(inputs.numbers), []
        for indices in np.resize(
            np.arange(n_rows), (-(-n_rows // BLOCK_ROWS), BLOCK_ROWS)
        ):
            weighted_sum = (
                inputs.numbers[indices] @ self.slot_weights[inputs.number_slots]
            )
            for slots in inputs.hot_slots[indices].T:
                weighted_sum += self.weights_at(slots)
            logits.append(self.outputs(weighted_sum)[-1])
        return np.ravel(logits)[:n_rows]

    def weights_at(self, slots: np.ndarray) -> np.ndarray:
        """Look up each row's first-layer weights for one text column; unknown slots get zeros."""
        weights = self.slot_weights.take(slots, axis=0)
        weights[slots == UNKNOWN_SLOT] = 0
        return weights

    def outputs(
        self, weighted_sum: np.ndarray, masks: Sequence[np.ndarray] = ()
    ) -> list[np.ndarray]:
        """Run a forward pass from the weighted sum of the inputs and return every layer's output.

        Dropout `masks`, if given, scale the hidden activations.
        """
        outputs = [weighted_sum + self.layers[0][1]]
        for depth, (weights, biases) in enumerate(self.layers[1:]):
            np.maximum(outputs[-1], 0, out=outputs[-1])
            if masks:
                outputs[-1] *= masks[depth]
            outputs.append(outputs[-1] @ weights + biases)
        return outputs

    def backpropagate(
        self,
        weighted_sum: np.ndarray,
        labels: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean cross-entropy and its gradients w.r.t. `weighted_sum` and `shared`."""
        *hidden, logits = self.outputs(weighted_sum, masks)
        error = (probabilities(logits) - labels[:, None]) / len(labels)
        gradients = []
        for depth, activations in reversed(list(enumerate(hidden))):
            gradients = [(activations.T @ error).ravel(), error.sum(axis=0), *gradients]
            error = error.dot(self.layers[depth + 1][0].T) * (activations > 0)
            if masks:
                error *= masks[depth]
        loss = cross_entropy(logits[:, 0], labels) / len(labels)
        return loss, error, np.concatenate([error.sum(axis=0), *gradients])


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function. Logits negative enough to overflow `exp` map to 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute the summed binary cross-entropy in a numerically stable way, without clipping."""
    return np.logaddexp(0, (1 - 2 * labels) * logits).sum(dtype=np.float64)
