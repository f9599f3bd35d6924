"""A generative label model over the votes and a logistic regression classifier over text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
# Prior firing rates of a voter on clean and toxic texts, and the prior's strength as a pseudo-count of texts
# per class.
PRIOR_RATES = np.array([0.001, 0.05])
PRIOR_TEXTS = 2.0
TOLERANCE, MAX_STEPS = 1e-6, 200
RIDGE, DESCENT_STEPS = 0.3, 500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """A generative model of the votes, in which each voter depends on the true class and on one other voter.

    The dependencies form a Chow-Liu tree (Chow and Liu, 1968), so correlated voters are not double-counted.
    ``pairs[c, i, j, a, b]`` is the joint probability, given class ``c``, that voters ``i`` and ``j`` vote ``a``
    and ``b``. The first voter is the root and its own parent.
    """

    toxic_share: float
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit by expectation-maximisation on 0/1 ``votes`` patterns, whose ``labels`` are 0, 1 or ``UNLABELLED``.

        Votes alone cannot identify the accuracy of a voter that never agrees with the others. Each step therefore
        shrinks the posteriors toward the initial vote-based estimate, with a weight that decays as labels increase.
        """
        probs = initial_probs = np.where(
            labels == UNLABELLED, 1 - 0.5 ** votes.sum(axis=1), labels
        )
        shrinkage = PRIOR_TEXTS / (2 * PRIOR_TEXTS + counts[labels != UNLABELLED].sum())
        for _ in range(MAX_STEPS):
            model = cls._from_weights(votes, np.stack([1 - probs, probs]) * counts)
            prev_probs = probs
            probs = shrinkage * initial_probs + (1 - shrinkage) * model.posterior(
                votes, labels
            )
            if np.abs(probs - prev_probs).max(initial=0) < TOLERANCE:
                break
        return model

    @classmethod
    def _from_weights(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        num_voters = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * num_voters)
            .astype(float)
        )
        pair_counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        pair_counts = pair_counts.reshape(2, num_voters, 2, num_voters, 2).transpose(
            0, 1, 3, 2, 4
        )
        prior = np.stack([1 - PRIOR_RATES, PRIOR_RATES], axis=1)
        class_totals = weights.sum(axis=1) + PRIOR_TEXTS
        pseudo_counts = (
            PRIOR_TEXTS * np.einsum("ca,cb->cab", prior, prior)[:, None, None]
        )
        joint_probs = (pair_counts + pseudo_counts) / class_totals[
            :, None, None, None, None
        ]
        marginal_products = joint_probs.sum(axis=4, keepdims=True) * joint_probs.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "c,cijab->ij",
            class_totals,
            joint_probs * np.log(joint_probs / marginal_products),
        )
        return cls(
            class_totals[1] / class_totals.sum(),
            joint_probs,
            _maximum_spanning_tree(mutual_info),
        )

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each row's probability of being toxic: its label if present, otherwise inferred from its votes."""
        voter_ids = np.arange(len(self.parents))
        joint_probs = self.pairs[:, voter_ids, self.parents]
        cond_probs = joint_probs / joint_probs.sum(axis=2, keepdims=True)
        cond_probs[:, 0] = joint_probs[:, 0].sum(axis=2, keepdims=True)
        log_likelihood_ratio = np.log(cond_probs[1] / cond_probs[0])[
            voter_ids, votes, votes[:, self.parents]
        ].sum(axis=1)
        posteriors = sigmoid(
            log_likelihood_ratio + np.log(self.toxic_share / (1 - self.toxic_share))
        )
        return np.where(labels == UNLABELLED, posteriors, labels)

    def accuracies(self) -> np.ndarray:
        """Return each voter's estimated precision: the probability that a text is toxic given that it fires."""
        false_positives, true_positives = self.pairs[:, :, 0, 1].sum(axis=2) * [
            [1 - self.toxic_share],
            [self.toxic_share],
        ]
        return true_positives / (false_positives + true_positives)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[node], visited[node] = parent, True
    return parents


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    feature_count: int,
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression to a sparse COO matrix and soft ``targets``; return weights and intercept.

    Uses accelerated gradient descent with per-coordinate step sizes bounded by the curvature. Every feature signals
    toxicity, so the weights are constrained to be non-negative: an extra feature can never lower a text's score.
    """
    rows = np.concatenate([rows, np.arange(len(targets))])
    features = np.concatenate([features, np.full(len(targets), feature_count)])
    values = np.concatenate([values, np.ones(len(targets))])
    initial_weights = np.append(np.zeros(feature_count), np.log(PRIOR_RATES[1]))
    curvature = (
        np.bincount(
            features, values * np.bincount(rows, values)[rows], len(initial_weights)
        )
        / 4
        + RIDGE
    )
    weights = lookahead = initial_weights
    for step in range(DESCENT_STEPS):
        errors = sigmoid(np.bincount(rows, values * lookahead[features])) - targets
        gradient = np.bincount(
            features, values * errors[rows], len(initial_weights)
        ) + RIDGE * (lookahead - initial_weights)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        weights[:-1] = np.maximum(weights[:-1], 0)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
