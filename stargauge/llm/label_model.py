"""A generative label model for weak supervision that learns voters' per-class firing rates and dependencies.

Given the true class, the votes form a Chow-Liu tree in which each depends on one parent (Chow and Liu,
1968), so redundant voters count roughly once. The model is fitted by expectation maximisation (EM) on
vote pattern counts. The number of patterns does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

from stargauge.llm.learning import sigmoid

_N_ITERATIONS = 100
_NO_PARENT = -1

# Prior firing rates for a voter's target class and the opposite class, and the strength of that prior
# as a number of texts.
_PRIOR_RATES = (0.3, 0.01)
_PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A fitted label model with tree-structured dependencies between voters.

    ``rates[y, j, p]`` is the probability that voter ``j`` fires given class ``y`` and parent vote ``p``.
    ``accuracies`` holds the probability that each voter is correct when it fires, and ``correlations``
    holds the pairwise within-class correlations between voters.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of binary ``votes``, weighted by ``counts``.

        ``labels`` holds each row's label, or NaN if it must be inferred. ``polarities`` holds the class each
        voter votes for. EM is initialized from the net vote. The tree is rebuilt on every iteration, since
        agreement between duplicate voters could otherwise be mistaken for the true label.
        """
        is_unlabelled = np.isnan(labels)
        positive_probs = np.where(
            is_unlabelled, sigmoid(2.0 * (votes @ (2 * polarities - 1)) - 3), labels
        )
        for _ in range(_N_ITERATIONS):
            weights = np.stack([counts * (1 - positive_probs), counts * positive_probs])
            model = cls._most_likely(
                votes, weights, _build_dependency_tree(votes, weights), polarities
            )
            positive_probs = np.where(is_unlabelled, model.posterior(votes), labels)
        return model

    @classmethod
    def _most_likely(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        parents: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        class_counts = weights.sum(axis=1)
        vote_counts = weights @ votes
        prior = np.where(np.arange(2)[:, None] == polarities, *_PRIOR_RATES)
        marginal_rates = (vote_counts + _PRIOR_PSEUDOCOUNT * prior) / (
            class_counts[:, None] + _PRIOR_PSEUDOCOUNT
        )
        parent_votes = _parent_votes(votes, parents)
        rates = [
            (weights @ (votes * mask) + _PRIOR_PSEUDOCOUNT * marginal_rates)
            / (weights @ mask + _PRIOR_PSEUDOCOUNT)
            for mask in (1 - parent_votes, parent_votes)
        ]
        accuracies = (vote_counts[polarities, np.arange(len(polarities))] + 0.5) / (
            vote_counts.sum(axis=0) + 1
        )
        scatter = sum(
            (weight * (votes - mean).T) @ (votes - mean)
            for weight, mean in zip(weights, marginal_rates)
        )
        scale = np.sqrt(np.diag(scatter) + 1)
        correlations = scatter / np.outer(scale, scale)
        return cls(
            (class_counts[1] + 0.5) / (class_counts.sum() + 1),
            parents,
            np.dstack(rates),
            accuracies,
            correlations,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            log_lik_pos
            - log_lik_neg
            + np.log(self.positive_share / (1 - self.positive_share))
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents != _NO_PARENT)


def _build_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree of class-conditional mutual information."""
    n_voters = votes.shape[1]
    outcomes = np.hstack([1 - votes, votes])
    mutual_info = np.zeros((n_voters, n_voters))
    for weight in weights:
        joint = ((weight * outcomes.T) @ outcomes).reshape(
            2, n_voters, 2, n_voters
        ) + 1e-9
        expected = (
            joint.sum(axis=0, keepdims=True)
            * joint.sum(axis=2, keepdims=True)
            / (weight.sum() + 4e-9)
        )
        mutual_info += (joint * np.log(joint / expected)).sum(axis=(0, 2))
    parents = np.full(n_voters, _NO_PARENT)
    in_tree = np.arange(n_voters) == 0
    while not in_tree.all():
        edge_scores = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_scores.argmax(), edge_scores.shape)
        parents[child], in_tree[child] = parent, True
    return parents
