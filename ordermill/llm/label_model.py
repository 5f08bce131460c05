"""A generative model of noisy labelling functions (LFs) that fire or abstain, given a latent binary label.

Each LF's firing probability depends on the label and on at most one other LF. These dependencies form a
Chow-Liu tree, so correlated LFs are not treated as independent evidence. The model is
fitted by expectation maximisation on the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordermill.llm.optimise import sigmoid

# Prior firing rate of an LF under each label, weighted as one pseudo-observation.
_PRIOR_RATES = np.array([0.001, 0.2])
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``rates[j, label, vote of parents[j]]`` is the firing probability of LF j. A parent of -1 means no parent
    and is treated as never firing. ``accuracies`` holds each LF's estimated precision, and ``correlations``
    holds the pairwise correlations between LFs conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
    ) -> LabelModel:
        """Fit on vote patterns weighted by ``counts``; ``known_labels`` is NaN for unlabelled rows (possibly all)."""
        posterior = np.where(
            np.isnan(known_labels), 1 - 0.99 * 0.3 ** votes.sum(axis=1), known_labels
        )
        # Assume independent LFs first: the tree is only meaningful once the labels are roughly correct.
        for use_dependencies in (False, True):
            parents = (
                _fit_dependency_forest(_expected_joint_counts(votes, counts, posterior))
                if use_dependencies
                else np.full(votes.shape[1], -1)
            )
            delta = np.inf
            while delta > _TOLERANCE * counts.sum():
                model = cls._estimated(
                    _expected_joint_counts(votes, counts, posterior), parents
                )
                new_posterior = np.where(
                    np.isnan(known_labels), model.posterior(votes), known_labels
                )
                delta = counts @ np.abs(new_posterior - posterior)
                posterior = new_posterior
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0).astype(
            int
        )
        firing_rates = self.rates[np.arange(len(self.parents)), :, parent_votes]
        log_likelihood_0, log_likelihood_1 = (
            np.log(np.where(votes[:, :, None], firing_rates, 1 - firing_rates))
            .sum(axis=1)
            .T
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )

    @classmethod
    def _estimated(cls, joint_counts: np.ndarray, parents: np.ndarray) -> LabelModel:
        lf_idx = np.arange(len(parents))
        label_counts = joint_counts[0, 0].sum(axis=(1, 2))
        firing_counts = joint_counts[lf_idx, lf_idx, :, 1, 1]
        marginal_rates = (firing_counts + _PRIOR_RATES) / (label_counts + 1)
        counts_by_parent = joint_counts[parents, lf_idx]
        conditional_rates = (counts_by_parent[..., 1] + marginal_rates[..., None]) / (
            counts_by_parent.sum(axis=-1) + 1
        )
        expected_cooccurrences = (
            firing_counts[:, None]
            * firing_counts[None, :]
            / np.maximum(label_counts, 1e-12)
        ).sum(axis=-1)
        covariance = joint_counts[..., 1, 1].sum(axis=-1) - expected_cooccurrences
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
        return cls(
            prior=float((label_counts[1] + 0.1) / (label_counts.sum() + 1)),
            parents=parents,
            rates=np.where(
                parents[:, None, None] >= 0,
                conditional_rates,
                marginal_rates[..., None],
            ),
            accuracies=(firing_counts[:, 1] + 0.5) / (firing_counts.sum(axis=1) + 1),
            correlations=covariance / np.outer(stddev, stddev),
        )


def _expected_joint_counts(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> np.ndarray:
    """Return expected row counts indexed by (LF i, LF j, label, vote of i, vote of j)."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=-1)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    counts_by_label = np.array(
        [
            (one_hot.T * (counts * label_prob)) @ one_hot
            for label_prob in (1 - posterior, posterior)
        ]
    )
    return counts_by_label.reshape(2, num_lfs, 2, num_lfs, 2).transpose(1, 3, 0, 2, 4)


def _fit_dependency_forest(joint_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum-likelihood forest, pruning edges with a complexity penalty."""
    label_counts = joint_counts.sum(axis=(3, 4), keepdims=True)
    independent_counts = (
        joint_counts.sum(axis=4, keepdims=True)
        * joint_counts.sum(axis=3, keepdims=True)
        / np.maximum(label_counts, 1e-12)
    )
    gains = (
        joint_counts * np.log((joint_counts + 1e-12) / (independent_counts + 1e-12))
    ).sum(axis=(2, 3, 4))
    penalty = np.log(label_counts[0, 0].sum() + 2)
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, gains, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = (
            parent if frontier[parent, child] > penalty else -1
        ), True
    return parents
