"""A generative model that turns votes from labeling functions (LFs), which fire or abstain, into probabilistic labels.

The model is tree-augmented naive Bayes (Friedman et al., 1997): given the latent label, each LF depends on at most one
other, so highly correlated LFs aren't double-counted. Expectation maximization jointly estimates the class balance,
each LF's accuracy and the dependency tree. Any known labels are held fixed.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

UNKNOWN = -1
TOLERANCE = 1e-6

# Pseudocount added to every table cell, so that no vote has zero probability.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    """`firing[y, j, v]` is the probability that LF `j` fires, given label `y` and its parent's vote `v`.

    The root's parent is -1, and its entries are equal for both values of `v`. `correlations` holds the pairwise mutual
    information of the LFs given the label, and `accuracies` holds each LF's accuracy when it fires.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    correlations: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        claims: np.ndarray,
    ) -> Self:
        """Fit to distinct rows of Boolean `votes`, with frequencies `counts` and `labels` of 0, 1 or `UNKNOWN`.

        `claims[j]` is the label that LF `j` votes for when it fires. Unknown labels are initialized by majority vote.
        """
        is_known = labels != UNKNOWN
        majority = (votes @ (2 * claims - 1) > 0).astype(float)
        posteriors = np.where(is_known, labels, majority)
        # If the known labels cover both classes, those rows alone give a better initialization.
        weights = counts * is_known if len(set(labels[is_known])) == 2 else counts
        best_log_likelihood = -np.inf
        while True:
            model = cls._maximized(
                votes,
                np.stack([weights * (1 - posteriors), weights * posteriors]),
                claims,
            )
            log_joint = model._log_joint(votes)
            log_likelihood = counts @ np.where(
                is_known,
                np.where(labels == 1, log_joint[1], log_joint[0]),
                np.logaddexp(*log_joint),
            )
            if log_likelihood - best_log_likelihood <= TOLERANCE * counts.sum():
                return model
            best_log_likelihood = log_likelihood
            weights = counts
            posteriors = np.where(is_known, labels, model.posterior(votes))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        probs = self.firing[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        return np.log([[1 - self.prior], [self.prior]]) + np.log(
            np.where(votes, probs, 1 - probs)
        ).sum(axis=2)

    @classmethod
    def _maximized(
        cls, votes: np.ndarray, weights: np.ndarray, claims: np.ndarray
    ) -> Self:
        """M-step: return the maximum-likelihood model when row `i` has weight `weights[y, i]` for label `y`."""
        lf_ids = np.arange(votes.shape[1])
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * len(lf_ids))
            .astype(float)
        )
        # pairs[y, j, a, k, b]: weighted count for label y of rows where LF j voted a and LF k voted b.
        pairs = np.stack([(one_hot.T * w) @ one_hot for w in weights]).reshape(
            2, len(lf_ids), 2, len(lf_ids), 2
        )
        pairs += _SMOOTHING
        expected = (
            pairs.sum(4, keepdims=True)
            * pairs.sum(2, keepdims=True)
            / pairs.sum((2, 4), keepdims=True)
        )
        mutual_info = (pairs * np.log(pairs / expected)).sum((0, 2, 4)) / pairs.sum(
            (0, 2, 4)
        )

        parents = _maximum_spanning_tree(mutual_info)
        tables = pairs[:, lf_ids, :, parents, :].swapaxes(0, 1)
        tables[:, parents < 0] = tables[:, parents < 0].sum(3, keepdims=True)
        vote_counts = weights @ votes + _SMOOTHING
        class_counts = weights.sum(1) + _SMOOTHING
        return cls(
            prior=class_counts[1] / class_counts.sum(),
            parents=parents,
            firing=tables[:, :, 1] / tables.sum(2),
            correlations=mutual_info,
            accuracies=vote_counts[claims, lf_ids] / vote_counts.sum(0),
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
