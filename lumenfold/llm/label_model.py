"""Generative label model for noisy labeling functions (LFs), fitted with few or no ground-truth labels.

Given the class, each LF depends on at most one other. The dependency structure is learned as the maximum spanning tree
of conditional mutual information (Chow and Liu, 1968), so correlated LFs are not double-counted. The model is fitted
by expectation-maximisation over the distinct vote patterns, which are few regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-7
# Pseudo-count that keeps every probability strictly between 0 and 1.
SMOOTHING = 0.5
# Per-class pseudo-count that regularises towards the initial estimate. Without it a rare class could collapse.
INITIAL_ESTIMATE_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """``prior[y]`` is P(class ``y``); ``joint[y, i, j, a, b]`` is P(LFs ``i, j`` vote ``a, b`` | class ``y``).

    The root of the dependency tree is its own parent.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes, where 1 means that the LF fired."""
        lf_ids = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        pair_probs = self.joint[:, lf_ids, self.parents, votes, parent_votes]
        parent_probs = self.joint.sum(axis=3)[:, lf_ids, self.parents, parent_votes]
        log_probs = (
            np.log(pair_probs / np.where(lf_ids == self.parents, 1, parent_probs)).sum(
                axis=2
            )
            + np.log(self.prior)[:, None]
        )
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def fire_rates(self) -> np.ndarray:
        """Return the probability that each LF fires, per class."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    def precisions(self) -> np.ndarray:
        """Return P(class 1 | LF fires) for each LF, which is its accuracy if it votes for class 1."""
        fire_probs = self.prior[:, None] * self.fire_rates()
        return fire_probs[1] / fire_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditional on the class."""
        rates = self.fire_rates()
        covariances = np.einsum(
            "y,yij->ij",
            self.prior,
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :],
        )
        std_devs = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariances / np.outer(std_devs, std_devs)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    initial_posterior: np.ndarray,
    labeled_counts: np.ndarray,
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, which occur ``counts`` times, starting from ``initial_posterior``.

    ``labeled_counts[y]`` counts each pattern among documents labeled ``y``. However few, these are upweighted to match
    the total weight of all other documents, which aligns the latent class with the labels.
    """
    anchor_weights = labeled_counts * max(
        counts.sum() / max(labeled_counts.sum(), 1), 1
    )
    initial_counts = counts * np.stack([1 - initial_posterior, initial_posterior])
    anchor_weights = (
        anchor_weights
        + INITIAL_ESTIMATE_WEIGHT
        * initial_counts
        / np.maximum(initial_counts.sum(axis=1, keepdims=True), 1)
    )
    one_hot_votes = np.stack([1 - votes, votes], axis=2).reshape(
        len(votes), 2 * votes.shape[1]
    )
    posterior = initial_posterior
    for _ in range(MAX_ITERATIONS):
        model = _m_step(
            one_hot_votes,
            anchor_weights + counts * np.stack([1 - posterior, posterior]),
        )
        previous = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
            break
    return model


def _m_step(one_hot_votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    n_lfs = one_hot_votes.shape[1] // 2
    pair_counts = (
        np.stack(
            [
                (one_hot_votes.T * class_weights) @ one_hot_votes
                for class_weights in weights
            ]
        )
        + SMOOTHING / 4
    )
    totals = weights.sum(axis=1) + SMOOTHING
    joint = pair_counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(
        0, 1, 3, 2, 4
    ) / totals.reshape(2, 1, 1, 1, 1)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    prior = totals / totals.sum()
    return LabelModel(
        prior,
        joint,
        _maximum_spanning_tree(
            np.einsum("y,yijab->ij", prior, joint * np.log(joint / marginal_product))
        ),
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(edge_weights), np.int64)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        child, parent = np.unravel_index(
            np.where(np.outer(~in_tree, in_tree), edge_weights, -np.inf).argmax(),
            edge_weights.shape,
        )
        parents[child], in_tree[child] = parent, True
    return parents
