"""A generative label model for weak supervision (Ratner et al., 2016).

Each voter (labeling function) either votes for its single class or abstains. Given the latent class, a
voter depends on at most one other. The dependencies form a Chow-Liu forest, learned jointly with the
probabilities by expectation maximisation, so correlated voters are not counted as independent evidence.
Fitting needs only the document count for each vote pattern, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from staycourse.llm.arrays import logistic

EM_ITERATIONS = 100
UNLABELLED = -1

# Prune weaker dependencies, which would otherwise explain away the agreement that identifies the class.
MIN_CORRELATION = 0.25

# Pseudocounts for a voter's correct votes, incorrect votes and abstentions. They dominate when data is sparse.
PRIOR_RIGHT = 1.0
PRIOR_WRONG = 0.25
PRIOR_SILENT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    `firing[y, j, v]` is the probability that voter `j` fires given class `y` and parent vote `v`.
    `accuracies` holds the fraction of each voter's votes that are correct, and `correlations` holds
    the pairwise voter correlations conditional on the class.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        classes: np.ndarray,
        gold_labels: np.ndarray,
    ) -> "LabelModel":
        """Fit on distinct rows of 0/1 `votes` and their `counts`. Voter `j` votes for `classes[j]`.

        `gold_labels` holds each row's hand label, or `UNLABELLED` if it has none. Labels are optional;
        when present, they anchor the meaning of the latent class.
        """
        posterior = logistic(2.0 * votes @ (2 * classes - 1) - 1)
        for _ in range(EM_ITERATIONS):
            posterior = np.where(gold_labels == UNLABELLED, posterior, gold_labels)
            model = cls._most_likely(
                votes, counts * np.stack([1 - posterior, posterior]), classes
            )
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        firing_probs = self.firing[
            :, np.arange(votes.shape[1]), _get_parent_votes(self.parents, votes)
        ]
        log_likelihoods = np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(
            axis=2
        )
        return logistic(
            log_likelihoods[1]
            - log_likelihoods[0]
            + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, classes: np.ndarray
    ) -> "LabelModel":
        """Run the M-step. `weights[y, i]` is the expected number of class `y` documents with vote pattern `i`."""
        outcomes = np.stack([1 - votes, votes]).astype(float)
        joint = (
            np.einsum("yi,aij,bik->yabjk", weights, outcomes, outcomes, optimize=True)
            + 1e-9
        )
        class_totals = joint.sum(axis=(1, 2), keepdims=True)
        expected = (
            joint.sum(axis=1, keepdims=True)
            * joint.sum(axis=2, keepdims=True)
            / class_totals
        )
        covariances = (joint - expected)[:, 1, 1].sum(axis=0)
        std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-6))
        correlations = covariances / np.outer(std_devs, std_devs)
        parents = _maximum_spanning_tree(
            (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
        )
        parents[
            np.abs(correlations[np.arange(len(parents)), parents]) < MIN_CORRELATION
        ] = -1

        parent_votes = _get_parent_votes(parents, votes)
        parent_one_hot = np.stack([1 - parent_votes, parent_votes], axis=2)
        pseudocounts = np.where(
            classes == np.arange(2)[:, None], PRIOR_RIGHT, PRIOR_WRONG
        )
        votes_by_class = weights @ votes + pseudocounts
        marginal_probs = votes_by_class / (
            weights.sum(axis=1)[:, None] + pseudocounts + PRIOR_SILENT
        )
        firing_counts = (
            np.tensordot(weights, parent_one_hot * votes[:, :, None], 1)
            + marginal_probs[:, :, None]
        )
        firing_probs = firing_counts / (np.tensordot(weights, parent_one_hot, 1) + 1)

        accuracies = votes_by_class[
            classes, np.arange(len(classes))
        ] / votes_by_class.sum(axis=0)
        prior = (weights[1].sum() + 1) / (weights.sum() + 2)
        return cls(prior, parents, firing_probs, accuracies, correlations)


def _get_parent_votes(parents: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each voter's parent (-1 for the root) in the maximum mutual information tree, using Prim's algorithm."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
