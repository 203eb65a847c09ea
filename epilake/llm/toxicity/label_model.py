"""Generative label model of voter (labelling function) outputs on toxic and clean texts.

Given the latent class, each voter depends on at most one other, so correlated voters are not
double-counted. The dependencies are the strong edges of the maximum spanning tree over conditional
mutual information (Chow and Liu, 1968); weak edges would only reduce class separation. Edges and
conditional probability tables are fitted by expectation maximisation (EM). The input is the number
of texts in the corpus with each vote pattern. Known labels, if any, anchor the classes.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6
# Prior probability that a voter fires on a clean text and on a toxic text.
_PRIOR_VOTE_RATES = np.array([0.001, 0.2])
_PRIOR_PSEUDO_COUNT = 2.0
# Upweight labelled texts, or the unlabelled majority would pull the classes towards other traits.
_LABEL_WEIGHT = 10
_MIN_CORRELATION = 0.3
# A dependency between voters needs about this many texts to outweigh the independence prior.
_DEPENDENCY_PSEUDO_COUNT = 20.0
# Any voter can miss a text. The cap stops a single abstention from overriding all other votes.
_MAX_VOTE_PROBABILITY = 0.9


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``chances[y, v, p]`` is the probability that voter ``v`` fires given class ``y`` and parent vote
    ``p``. A voter without a parent is listed as its own parent. ``accuracies`` holds each voter's
    precision, and ``correlations`` the within-class correlations between voters.
    """

    toxic_share: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        vote_probs = self.chances[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray,
    n_unlabelled: np.ndarray,
    n_clean: np.ndarray,
    n_toxic: np.ndarray,
    initial_precisions: np.ndarray,
) -> LabelModel:
    """Fit by EM on distinct vote patterns, given the unlabelled, clean and toxic counts of each."""
    initial_probs = 1 - np.prod(1 - votes * initial_precisions, axis=1)
    n_clean = _LABEL_WEIGHT * n_clean
    n_toxic = _LABEL_WEIGHT * n_toxic
    posterior = (n_toxic + initial_probs) / (n_toxic + n_clean + 1)
    for _ in range(_MAX_ITERATIONS):
        class_counts = np.array(
            [
                n_clean + n_unlabelled * (1 - posterior),
                n_toxic + n_unlabelled * posterior,
            ]
        )
        model = _estimate_parameters(votes.astype(float), class_counts)
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def _estimate_parameters(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Run the M-step, given ``class_counts[y, r]`` texts of class ``y`` with vote pattern ``r``."""
    class_sizes = class_counts.sum(axis=1)
    vote_counts = class_counts @ votes
    voter_ids = np.arange(votes.shape[1])
    rates = (vote_counts + _PRIOR_PSEUDO_COUNT * _PRIOR_VOTE_RATES[:, None]) / (
        class_sizes[:, None] + _PRIOR_PSEUDO_COUNT
    )

    # joint[y, a, i, b, j] = P(voter i votes a, voter j votes b | class y)
    outcomes = np.concatenate([1 - votes, votes], axis=1)
    marginals = np.concatenate([1 - rates, rates], axis=1)
    independent = marginals[:, :, None] * marginals[:, None, :]
    pair_counts = np.array(
        [outcomes.T @ (outcomes * weights[:, None]) for weights in class_counts]
    )
    joint = (pair_counts + _PRIOR_PSEUDO_COUNT * independent) / (
        class_sizes[:, None, None] + _PRIOR_PSEUDO_COUNT
    )
    shape = (2, 2, len(voter_ids), 2, len(voter_ids))
    joint = joint.reshape(shape)
    independent = independent.reshape(shape)

    class_priors = (class_sizes + 1) / (class_sizes.sum() + 2)
    parents = _maximum_spanning_tree(
        np.einsum("y,yaibj->ij", class_priors, joint * np.log(joint / independent))
    )
    covariances = np.einsum(
        "y,yij->ij", class_priors, (joint - independent)[:, 1, :, 1]
    )
    variances = class_priors @ (rates * (1 - rates))
    correlations = covariances / np.sqrt(np.outer(variances, variances))
    is_root = (parents == voter_ids) | (
        correlations[voter_ids, parents] < _MIN_CORRELATION
    )
    parent_pair_counts = pair_counts.reshape(shape)[
        :, :, voter_ids, :, parents
    ].transpose(1, 0, 2, 3)
    smoothed_counts = (
        parent_pair_counts[:, :, 1] + _DEPENDENCY_PSEUDO_COUNT * rates[:, :, None]
    )
    vote_probs = smoothed_counts / (
        parent_pair_counts.sum(axis=2) + _DEPENDENCY_PSEUDO_COUNT
    )
    vote_probs[:, is_root] = rates[:, is_root, None]
    return LabelModel(
        toxic_share=class_priors[1],
        parents=np.where(is_root, voter_ids, parents),
        chances=np.minimum(vote_probs, _MAX_VOTE_PROBABILITY),
        accuracies=class_priors[1] * rates[1] / (class_priors @ rates),
        correlations=correlations,
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, by Prim's algorithm from node 0."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
