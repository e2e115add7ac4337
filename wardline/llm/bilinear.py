"""A log-bilinear language model in numpy, trained by noise-contrastive estimation (NCE).

The predicted embedding is the sum of the context embeddings, each multiplied by its position
matrix. Its dot product with a symbol's embedding scores that symbol relative to its unigram
frequency. A class-factored softmax predicts the class first and then the symbol within it, so
exact normalization takes two small matrix multiplications instead of one large one.
"""

import math

import numpy as np

from wardline.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

CONTEXT_SIZE = 2
EMBEDDING_DIM = 16
NOISE_SAMPLES = 8
LEARNING_RATE = 0.15
# Number of same-class tokens that share noise samples, and number of such groups per step.
GROUP_TOKENS = 32
GROUPS_PER_STEP = 128

_MATMUL_BATCH_ROWS = 1024
_MAX_LOGIT = 60


class LogBilinear:
    """Log-bilinear model that uses the unigram `counts` as both prior and noise distribution.

    `weights` stores all parameters as rows, with their AdaGrad accumulators in the last column.
    An untrained model predicts the unigram distribution.
    """

    def __init__(self, counts: np.ndarray, seed: int = 0):
        self.start = len(counts)
        self.class_size = math.isqrt(len(counts) - 1) + 1
        self.cumulative = np.append(0, np.cumsum(counts))
        self.class_bounds = np.append(
            np.arange(0, len(counts), self.class_size), len(counts)
        )
        class_counts = np.diff(self.cumulative[self.class_bounds])

        # Row layout: output symbols, classes, context symbols plus start symbol, position matrices.
        sizes = [
            len(counts),
            len(class_counts),
            len(counts) + 1,
            CONTEXT_SIZE * EMBEDDING_DIM,
        ]
        _, self.first_class, self.first_input, self.first_matrix, n_rows = (
            lengths_to_offsets(sizes)
        )
        symbol_priors = counts / np.repeat(class_counts, np.diff(self.class_bounds))
        self.priors = np.append(symbol_priors, class_counts / counts.sum()).astype(
            np.float32
        )

        self.weights = np.zeros((n_rows, EMBEDDING_DIM + 1), np.float32)
        context_weights = self.weights[self.first_input :, :-1]
        context_weights[:] = np.random.default_rng(seed).normal(
            0, 0.1, context_weights.shape
        )
        self.weights[:, -1] = 0.1

    def log_lifts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ln(normalized probability / unigram frequency) for each symbol in the texts."""
        params = np.ascontiguousarray(self.weights[:, :-1])
        classes = symbols // self.class_size
        inputs = params.take(self._contexts(symbols, offsets), axis=0)
        predicted = inputs.reshape(len(symbols), -1) @ params[self.first_matrix :]

        def score_range(
            first: int, end: int, indices: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            lifts = np.empty(len(indices))
            for start in range(0, len(indices), _MATMUL_BATCH_ROWS):
                batch = slice(start, start + _MATMUL_BATCH_ROWS)
                logits = predicted.take(indices[batch], axis=0) @ params[first:end].T
                np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
                lifts[batch] = logits[np.arange(len(logits)), rows[batch] - first]
                lifts[batch] -= np.log(
                    np.exp(logits, out=logits) @ self.priors[first:end]
                )
            return lifts

        all_indices = np.arange(len(symbols))
        lifts = score_range(
            self.first_class, self.first_input, all_indices, self.first_class + classes
        )
        class_order = np.argsort(classes.astype(np.uint16), kind="stable")
        for indices in np.split(
            class_order, find_run_offsets(classes[class_order])[1:-1]
        ):
            first, end = self.class_bounds[classes[indices[0]] :][:2]
            lifts[indices] += score_range(first, end, indices, symbols[indices])
        return lifts

    def train(
        self, symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one training pass over all symbols in the texts, in random order."""
        contexts = self._contexts(symbols, offsets)
        classes = symbols // self.class_size
        shuffled = rng.permutation(len(symbols))
        class_order = shuffled[
            np.argsort(classes[shuffled].astype(np.uint16), kind="stable")
        ]
        class_counts = np.bincount(classes)
        padded_offsets = (
            lengths_to_offsets(-(-class_counts // GROUP_TOKENS)) * GROUP_TOKENS
        )
        groups = np.full(padded_offsets[-1], -1)
        groups[concat_ranges(padded_offsets[:-1], class_counts)] = class_order
        groups = rng.permutation(groups.reshape(-1, GROUP_TOKENS))

        params = np.ascontiguousarray(self.weights[:, :-1])
        accumulators = self.weights[:, -1].copy()
        for start in range(0, len(groups), GROUPS_PER_STEP):
            batch = groups[start : start + GROUPS_PER_STEP]
            shared_rows = self._shared_rows(classes[batch[:, 0]], rng)
            rows, gradients = _sum_gradients_by_row(
                self.gradients(
                    params, contexts[batch], symbols[batch], shared_rows, batch >= 0
                )
            )
            accumulators[rows] += (
                np.einsum("ij,ij->i", gradients, gradients) / EMBEDDING_DIM
            )
            gradients *= (LEARNING_RATE / np.sqrt(accumulators[rows]))[:, None]
            params[rows] = params.take(rows, axis=0) - gradients
        self.weights = np.column_stack([params, accumulators])

    def gradients(
        self, params, contexts, targets, shared_rows, is_valid
    ) -> list[tuple]:
        """Return (rows, gradients) pairs for the NCE loss on each token's class and symbol.

        The batch arrays have one row per group. The first column of `shared_rows` is the true
        class and the rest are noise samples. The noise distribution equals the prior, so the two
        cancel in the odds.
        """
        projection = params[self.first_matrix :]
        inputs = params.take(contexts, axis=0).reshape(targets.size, -1)
        predicted = (inputs @ projection).reshape(*targets.shape, EMBEDDING_DIM)
        target_emb = params.take(targets, axis=0)
        shared_emb = params.take(shared_rows, axis=0)

        target_error = (
            _nce_posterior(np.einsum("gtd,gtd->gt", predicted, target_emb)) - 1
        ) * is_valid
        shared_error = _nce_posterior(predicted @ shared_emb.mT)
        shared_error[:, :, 0] -= 1
        shared_error[~is_valid] = 0
        predicted_grad = (
            shared_error @ shared_emb + target_error[:, :, None] * target_emb
        ).reshape(-1, EMBEDDING_DIM)
        return [
            (targets, target_error[:, :, None] * predicted),
            (shared_rows, shared_error.mT @ predicted),
            (contexts, predicted_grad @ projection.T),
            (np.arange(self.first_matrix, len(params)), inputs.T @ predicted_grad),
        ]

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the weight row indices of each symbol's context. Texts must be non-empty."""
        columns = []
        for _ in range(CONTEXT_SIZE):
            symbols = np.roll(symbols, 1)
            symbols[offsets[:-1]] = self.start
            columns.append(self.first_input + symbols)
        return np.column_stack(columns)

    def _shared_rows(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the rows of each group's true class, noise classes and in-class noise symbols."""

        def sample_noise(low, high) -> np.ndarray:
            samples = rng.uniform(low, high, (NOISE_SAMPLES, len(classes))).T
            return np.searchsorted(self.cumulative[1:-1], samples, "right")

        edges = self.cumulative[self.class_bounds]
        class_ids = np.column_stack(
            [classes, sample_noise(0, edges[-1]) // self.class_size]
        )
        return np.hstack(
            [
                self.first_class + class_ids,
                sample_noise(edges[classes], edges[classes + 1]),
            ]
        )


def _nce_posterior(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * (logits - math.log(NOISE_SAMPLES)))


def _sum_gradients_by_row(sparse_grads: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the summed gradient for each."""
    all_rows = np.concatenate([rows.ravel() for rows, _ in sparse_grads])
    rows = np.flatnonzero(np.bincount(all_rows))
    row_offsets = np.zeros(rows[-1] + 1, np.intp)
    row_offsets[rows] = np.arange(len(rows)) * EMBEDDING_DIM
    indices = row_offsets[all_rows][:, None] + np.arange(EMBEDDING_DIM)
    totals = np.zeros(len(rows) * EMBEDDING_DIM, np.float32)
    np.add.at(
        totals,
        indices.ravel(),
        np.concatenate([grad.ravel() for _, grad in sparse_grads]),
    )
    return rows, totals.reshape(-1, EMBEDDING_DIM)
