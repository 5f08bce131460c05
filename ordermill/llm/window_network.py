"""A small feed-forward network that predicts a masked symbol from its left and right context.

The output is a two-level hierarchical softmax over 4096 symbols in a square grid. One softmax predicts
the row and a second predicts the column given the row, so exact normalisation needs only 128 outputs.
"""

from __future__ import annotations

import math

import numpy as np

GRID_SIZE = 64
NUM_SYMBOLS = GRID_SIZE * GRID_SIZE
PADDING_ID = NUM_SYMBOLS
# A window holds the masked symbol first, followed by the context symbols at these offsets.
WINDOW_OFFSETS = (0, -2, -1, 1, 2)

_EMBEDDING, _HIDDEN = 16, 32
_PARAM_SHAPES = {
    "embedding": (NUM_SYMBOLS + 1, _EMBEDDING),
    "mixing": ((len(WINDOW_OFFSETS) - 1) * _EMBEDDING, _HIDDEN),
    "row_weights": (_HIDDEN, GRID_SIZE),
    "row_bias": (GRID_SIZE,),
    "row_gate": (GRID_SIZE, _HIDDEN),
    "column_weights": (_HIDDEN, GRID_SIZE),
    "column_bias": (GRID_SIZE, GRID_SIZE),
}
_BATCH_SIZE = 1024
_LEARNING_RATE = 0.1


class WindowNetwork:
    """A masked symbol predictor. Parameters are stored in the flat ``vector`` so that networks can be averaged."""

    def __init__(self, vector: np.ndarray) -> None:
        self.vector = vector.astype(np.float32)

    @classmethod
    def unigram(cls, counts: np.ndarray, seed: int) -> WindowNetwork:
        """Initialise an untrained network that predicts the unigram distribution given by ``counts``."""
        network = cls(np.zeros(sum(map(math.prod, _PARAM_SHAPES.values()))))
        layers = _unflatten_params(network.vector)
        rng = np.random.default_rng(seed)
        count_grid = counts.reshape(GRID_SIZE, GRID_SIZE) + 1e-3
        layers["embedding"][:] = rng.normal(0, 0.1, _PARAM_SHAPES["embedding"])
        layers["mixing"][:] = rng.normal(
            0, len(layers["mixing"]) ** -0.5, _PARAM_SHAPES["mixing"]
        )
        layers["row_gate"][:] = rng.normal(0, 1, _PARAM_SHAPES["row_gate"])
        layers["row_bias"][:] = np.log(count_grid.sum(axis=1) / count_grid.sum())
        layers["column_bias"][:] = np.log(
            count_grid / count_grid.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each window's masked symbol."""
        layers = _unflatten_params(self.vector)
        log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _BATCH_SIZE):
            activations = _ForwardPass(layers, windows[start : start + _BATCH_SIZE])
            log_probs[start : start + _BATCH_SIZE] = _log_probabilities(
                activations.row_odds, activations.rows
            )
            log_probs[start : start + _BATCH_SIZE] += _log_probabilities(
                activations.column_odds, activations.columns
            )
        return log_probs

    def trained(self, windows: np.ndarray) -> WindowNetwork:
        """Return a copy trained for one Adagrad epoch over the windows, without shuffling."""
        vector = self.vector.copy()
        gradient = np.zeros_like(vector)
        squared_grad_sum = np.ones_like(vector)
        layers = _unflatten_params(vector)
        layer_grads = _unflatten_params(gradient)
        for start in range(0, len(windows), _BATCH_SIZE):
            _ForwardPass(layers, windows[start : start + _BATCH_SIZE]).backpropagate(
                layers, layer_grads
            )
            squared_grad_sum += gradient * gradient
            vector -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return WindowNetwork(vector)


class _ForwardPass:
    """The activations of one batch of windows."""

    def __init__(self, layers: dict[str, np.ndarray], windows: np.ndarray) -> None:
        self.rows, self.columns = np.divmod(windows[:, 0], GRID_SIZE)
        self.context = windows[:, 1:]
        self.inputs = (
            layers["embedding"].take(self.context, axis=0).reshape(len(windows), -1)
        )
        self.hidden = np.tanh(self.inputs @ layers["mixing"])
        self.gate = layers["row_gate"].take(self.rows, axis=0)
        self.gated = self.hidden * self.gate
        self.row_odds = _exp_logits(
            self.hidden @ layers["row_weights"], layers["row_bias"]
        )
        self.column_odds = _exp_logits(
            self.gated @ layers["column_weights"],
            layers["column_bias"].take(self.rows, axis=0),
        )

    def backpropagate(
        self, layers: dict[str, np.ndarray], layer_grads: dict[str, np.ndarray]
    ) -> None:
        """Write the gradient of the summed negative log-probabilities into ``layer_grads``."""
        row_grad = _logit_gradients(self.row_odds, self.rows)
        column_grad = _logit_gradients(self.column_odds, self.columns)
        gated_grad = column_grad @ layers["column_weights"].T
        preactivation_grad = (
            row_grad @ layers["row_weights"].T + gated_grad * self.gate
        ) * (1 - self.hidden**2)
        layer_grads["row_weights"][:] = self.hidden.T @ row_grad
        layer_grads["row_bias"][:] = row_grad.sum(axis=0)
        layer_grads["column_weights"][:] = self.gated.T @ column_grad
        layer_grads["mixing"][:] = self.inputs.T @ preactivation_grad
        _sum_by_row(layer_grads["column_bias"], self.rows, column_grad)
        _sum_by_row(layer_grads["row_gate"], self.rows, gated_grad * self.hidden)
        _sum_by_row(
            layer_grads["embedding"],
            self.context,
            preactivation_grad @ layers["mixing"].T,
        )


def _unflatten_params(vector: np.ndarray) -> dict[str, np.ndarray]:
    parts = np.split(
        vector, np.cumsum([math.prod(shape) for shape in _PARAM_SHAPES.values()])[:-1]
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(_PARAM_SHAPES.items(), parts)
    }


def _exp_logits(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits += bias
    # Clip the logits so that the exponentials and their sums stay finite and positive in float32.
    return np.exp(np.clip(logits, -80, 80, out=logits), out=logits)


def _log_probabilities(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.log(exp_logits[np.arange(len(exp_logits)), targets]) - np.log(
        exp_logits @ np.ones(GRID_SIZE, np.float32)
    )


def _logit_gradients(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    gradients = exp_logits / (exp_logits @ np.ones((GRID_SIZE, 1), np.float32))
    gradients[np.arange(len(exp_logits)), targets] -= 1
    return gradients


def _sum_by_row(out: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * out.shape[
        1
    ] + np.arange(out.shape[1])
    out[:] = np.bincount(flat_indices.ravel(), values.ravel(), out.size).reshape(
        out.shape
    )
