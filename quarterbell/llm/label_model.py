"""A generative label model that combines noisy votes into the probability of a latent label.

Given the label, each voter (labelling function) depends on at most one other voter, so correlated
voters are not double-counted. The dependencies form a Chow-Liu forest, which is fitted jointly with
the voters' accuracies by expectation-maximisation. See Ratner et al., "Data Programming" (2016),
and Friedman et al., "Bayesian Network Classifiers" (1997).
"""

from dataclasses import dataclass

import numpy as np

from quarterbell.llm.descent import sigmoid

_SMOOTHING = 0.05
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """The fitted parameters of the label model.

    ``joint[y, a, b, i, j]`` is the probability that voters i and j vote a and b given the label y.
    ``parents[i]`` is the voter that voter i depends on, or -1 if there is none.
    """

    prevalence: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def flag_rates(self) -> np.ndarray:
        """Each voter's false positive rate (first row) and true positive rate (second row)."""
        return np.einsum("ybii->yi", self.joint[:, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of label 1 given that it flags a text."""
        false_positives, true_positives = self.flag_rates * [
            [1 - self.prevalence],
            [self.prevalence],
        ]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, conditional on the label."""
        rates = self.flag_rates
        covariance = self.joint[:, 1, 1] - rates[:, :, None] * rates[:, None, :]
        covariance = np.tensordot([1 - self.prevalence, self.prevalence], covariance, 1)
        stddev = np.sqrt(
            np.dot([1 - self.prevalence, self.prevalence], rates * (1 - rates))
        )
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each bitmask in ``votes``."""
        logits = np.full(len(votes), np.log(self.prevalence / (1 - self.prevalence)))
        for voter, parent in enumerate(self.parents):
            vote = votes >> voter & 1
            if parent < 0:
                likelihood = self.joint[..., voter, voter].sum(axis=2)[:, vote]
            else:
                pair_joint = self.joint[..., voter, parent]
                likelihood = (pair_joint / pair_joint.sum(axis=1, keepdims=True))[
                    :, vote, votes >> parent & 1
                ]
            logits += np.log(likelihood[1] / likelihood[0])
        return sigmoid(logits)


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit the model to the ``counts`` of each combination of vote bitmask and label (NaN if unknown).

    Labels are optional; when present, they anchor the latent classes. The total weight of unlabelled
    texts is then capped at that of the labelled ones, so that a large corpus cannot dominate them.
    """
    is_labelled = ~np.isnan(labels)
    n_labelled = counts[is_labelled].sum()
    n_unlabelled = counts[~is_labelled].sum()
    weights = counts * np.where(
        is_labelled,
        1,
        n_labelled / n_unlabelled if 0 < n_labelled < n_unlabelled else 1,
    )
    vote_matrix = (votes[:, None] >> np.arange(n_voters) & 1).astype(float)
    posterior = np.where(is_labelled, labels, 1 - 0.2 ** vote_matrix.sum(axis=1))
    # Fit without dependencies first, since they could absorb the signal of the latent label.
    for with_dependencies in (False, True):
        for _ in range(_MAX_ITERATIONS):
            model = _m_step(
                vote_matrix, weights * [1 - posterior, posterior], with_dependencies
            )
            previous = posterior
            posterior = np.where(is_labelled, labels, model.posterior(votes))
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
    return model


def _m_step(
    vote_matrix: np.ndarray, expected_counts: np.ndarray, with_dependencies: bool
) -> LabelModel:
    """Return the most likely model given the expected count of each vote pattern under each label."""
    totals = expected_counts.sum(axis=1)[:, None, None]
    both = np.stack(
        [vote_matrix.T @ (counts[:, None] * vote_matrix) for counts in expected_counts]
    )
    only_first = np.einsum("yii->yi", both)[:, :, None] - both
    only_second = only_first.transpose(0, 2, 1)
    neither = totals - both - only_first - only_second
    contingency = np.array([[neither, only_second], [only_first, both]]).transpose(
        2, 0, 1, 3, 4
    )
    contingency = np.maximum(contingency, 0) + _SMOOTHING
    joint = contingency / contingency.sum(axis=(1, 2), keepdims=True)
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    gains = (contingency * np.log(joint / marginal_product)).sum(axis=(0, 1, 2))
    # Each dependency adds two parameters, penalised by the Bayesian information criterion (BIC).
    penalty = np.log(totals.sum() + 2) if with_dependencies else np.inf
    prevalence = (expected_counts[1].sum() + _SMOOTHING) / (totals.sum() + 1)
    return LabelModel(prevalence, joint, _max_spanning_forest(gains - penalty))


def _max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of ``gains`` (Prim's algorithm)."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
