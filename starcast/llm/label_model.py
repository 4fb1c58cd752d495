"""Generative label model that combines votes from noisy labeling functions (LFs) into probabilistic labels.

Each LF fires at its own rate given the latent label. LFs that remain strongly correlated given the
label are joined in a dependency forest, where an LF's rate also depends on its parent's vote (Chow
and Liu, 1968), so they are not treated as independent evidence. The rates and forest are estimated
by expectation maximization, as in data programming (Ratner et al., NeurIPS 2016).

Fitting only requires the count of each distinct vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_CORRELATION = 0.6
ITERATIONS = 15
# Initial label probabilities for rows with zero, one, and two or more votes.
_INITIAL_ESTIMATES = np.array([0.0, 0.3, 1.0])
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[label, parent_vote, lf]`` is the probability that an LF fires. ``parents`` is -1 for root LFs.
    ``accuracies`` holds the probability that the label is 1 given that an LF fires. ``correlations``
    holds the correlations between LFs, conditional on the label.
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
        """Fit the model to distinct rows of 0/1 ``votes``, their ``counts`` and ``known_labels`` (NaN if unknown).

        Labels are optional. If any are given, labelled rows carry at least as much total weight as
        unlabelled rows, which anchors the latent label to them regardless of corpus size.
        """
        is_known = ~np.isnan(known_labels)
        n_known = counts[is_known].sum()
        n_unknown = counts[~is_known].sum()
        weights = (
            np.where(
                is_known, 1.0, n_known / n_unknown if 0 < n_known < n_unknown else 1.0
            )
            * counts
        )
        # Exclude near-identical LFs so that the initial estimate does not double-count them either.
        is_redundant = np.triu(
            _within_class_correlations(votes, weights[None]) > 0.9, 1
        ).any(axis=0)
        label_probs = _INITIAL_ESTIMATES[
            np.minimum(votes[:, ~is_redundant].sum(axis=1), 2)
        ]
        for _ in range(ITERATIONS):
            model = cls._estimate(
                votes, weights, np.where(is_known, known_labels, label_probs)
            )
            label_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, weights: np.ndarray, label_probs: np.ndarray
    ) -> LabelModel:
        class_weights = np.array([1 - label_probs, label_probs]) * weights
        correlations = _within_class_correlations(votes, class_weights)
        parents = _maximum_spanning_forest(correlations)
        parent_votes = _parent_votes(votes, parents)
        masks = np.array([1 - parent_votes, parent_votes])
        n_total = np.einsum("lr,crv->lcv", class_weights, masks)
        n_fired = np.einsum("lr,crv->lcv", class_weights, masks * votes)
        rates = (n_fired + _SMOOTHING) / (n_total + 2 * _SMOOTHING)
        # A vote must never be evidence for label 0. This also breaks the symmetry between the latent classes.
        rates[1] = rates.max(axis=0)
        prior = (class_weights[1].sum() + _SMOOTHING) / (weights.sum() + 1)
        accuracies = (n_fired[1].sum(axis=0) + _SMOOTHING) / (
            n_fired.sum(axis=(0, 1)) + 2 * _SMOOTHING
        )
        return cls(float(prior), parents, rates, accuracies, correlations)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _within_class_correlations(
    votes: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Compute the pooled within-class correlation matrix of the LFs, given row weights for each class."""
    covariance = np.zeros((votes.shape[1],) * 2)
    for weights in class_weights:
        centred = votes - weights @ votes / max(weights.sum(), 1e-9)
        covariance += (centred.T * weights) @ centred
    scale = np.sqrt(covariance.diagonal() + 1)
    return covariance / np.outer(scale, scale)


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest of the correlations above ``MIN_CORRELATION``."""
    parents = np.full(len(correlations), -1)
    best_correlations = np.full(len(correlations), MIN_CORRELATION)
    is_unvisited = np.ones(len(correlations), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_correlations, -1).argmax()
        is_unvisited[node] = False
        update_mask = is_unvisited & (correlations[node] > best_correlations)
        parents[update_mask], best_correlations[update_mask] = (
            node,
            correlations[node, update_mask],
        )
    return parents
