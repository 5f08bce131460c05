"""A binary linear-chain conditional random field (CRF), vectorised over a batch of chains."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import sizes_to_offsets, enumerate_lists
from ordermill.llm.optimise import minimise, sigmoid


class ChainLayout:
    """Indices for variable-length chains stored in one flat array."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.owners, positions = enumerate_lists(sizes)
        self.followers = np.flatnonzero(positions)
        self.lasts = sizes_to_offsets(sizes)[1:][sizes > 0] - 1
        # Element indices grouped by time step, starting from the second element of each chain.
        self.steps = np.split(
            np.argsort(positions, kind="stable"),
            sizes_to_offsets(np.bincount(positions))[1:-1],
        )[1:]

    def from_previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous value (lag) for each element, or 0 at the start of a chain."""
        shifted = np.zeros_like(values)
        shifted[self.followers] = values[self.followers - 1]
        return shifted

    def from_next(self, values: np.ndarray) -> np.ndarray:
        """Return the next value (lead) for each element, or 0 at the end of a chain."""
        shifted = np.zeros_like(values)
        shifted[self.followers - 1] = values[self.followers]
        return shifted


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF whose sequence score is the sum of emissions for elements labelled 1, minus ``switch_cost`` per label change.

    Emission scores are linear in the features of the previous, current and next element: the three columns of ``weights``.
    """

    weights: np.ndarray
    switch_cost: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        chains: ChainLayout,
        penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Maximise the conditional likelihood of the labels, with an L2 penalty."""
        switches = np.count_nonzero(
            labels[chains.followers] != labels[chains.followers - 1]
        )

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-1].reshape(-1, 3), float(params[-1]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            emissions = model._evidence(features, chains)
            forward, backward = model._messages(emissions, chains)
            loss = (
                model._log_partition(forward, chains)
                - emissions @ labels
                + model.switch_cost * switches
            )
            errors = sigmoid(forward + backward) - labels
            weight_grad = features.T @ np.column_stack(
                [chains.from_next(errors), errors, chains.from_previous(errors)]
            )
            expected_switches = model._expected_switches(
                forward[chains.followers - 1], (emissions + backward)[chains.followers]
            )
            return (
                loss + penalty / 2 * (params @ params),
                np.append(weight_grad, switches - expected_switches) + penalty * params,
            )

        return build_model(
            minimise(objective, np.zeros(3 * features.shape[1] + 1), tolerance=1e-4)
        )

    def marginals(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return the marginal probability of label 1 for each element, given its whole chain."""
        forward, backward = self._messages(self._evidence(features, chains), chains)
        return sigmoid(forward + backward)

    def _evidence(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        previous_scores, current_scores, next_scores = (features @ self.weights).T
        return (
            chains.from_previous(previous_scores)
            + current_scores
            + chains.from_next(next_scores)
        )

    def _messages(
        self, emissions: np.ndarray, chains: ChainLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward-backward messages in log odds. Only the forward message includes the current element."""

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds, -self.switch_cost) - np.logaddexp(
                log_odds - self.switch_cost, 0
            )

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step in chains.steps:
            forward[step] += propagate(forward[step - 1])
        for step in reversed(chains.steps):
            backward[step - 1] = propagate(emissions[step] + backward[step])
        return forward, backward

    def _log_partition(self, forward: np.ndarray, chains: ChainLayout) -> float:
        log_normalisers = np.logaddexp(
            forward[chains.followers - 1] - self.switch_cost, 0
        )
        return log_normalisers.sum() + np.logaddexp(forward[chains.lasts], 0).sum()

    def _expected_switches(self, left: np.ndarray, right: np.ndarray) -> float:
        return sigmoid(
            np.logaddexp(left, right) - self.switch_cost - np.logaddexp(left + right, 0)
        ).sum()
