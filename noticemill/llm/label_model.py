"""A generative label model that combines the votes of noisy rules into a probability.

Each document is either positive (junk or toxic) or negative, and each voter flags it, passes it
or abstains. Expectation-maximisation (EM) estimates each voter's flag rate per class without
requiring labels (Dawid and Skene, 1979). Voters with correlated errors can be linked in a tree of
pairwise dependencies, so that their agreement is not double-counted (Chow and Liu, 1968).

Fitting needs only the document count for each vote pattern. Spark aggregates these over the whole
corpus, and the number of voters bounds the number of patterns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from noticemill.llm.expressions import constant_array, logistic

PASS, FLAG, ABSTAIN = 0, 1, 2
_NUM_STATES = 3

# Priors: the fraction of positive documents, and a voter's flag rates on negatives and positives.
# They determine which class is which, even when one class is absent from the corpus.
_CLASS_PRIOR = 0.1
_PRIOR_RATES = np.array([0.02, 0.5])
# Prior strength: a fixed pseudo-count of documents plus a fraction of the corpus size.
_BELIEF_DOCUMENTS, _BELIEF_PART = 4, 0.005

_NUM_CANDIDATE_TREES = 2
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """``rates[j, v, y]`` is the rate at which voter j flags class y when voter ``parents[j]`` votes v.

    An independent voter is its own parent and has the same rates for every v.
    """

    share: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is positive given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for voter, (parent, log_ratios) in enumerate(
            zip(self.parents.tolist(), self.evidence())
        ):
            flat_idx = votes[parent] * _NUM_STATES + votes[voter]
            log_odds += constant_array(log_ratios.ravel(), "double")[flat_idx]
        return logistic(log_odds)

    def prior_log_odds(self) -> float:
        """Return the log-odds for a document on which every voter abstains."""
        return float(np.log(self.share / (1 - self.share)))

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratios, indexed by voter, parent's vote and own vote."""
        fpr, tpr = self.rates[..., 0], self.rates[..., 1]
        return np.log(
            np.stack([(1 - tpr) / (1 - fpr), tpr / fpr, np.ones_like(tpr)], axis=-1)
        )


def fit_label_model(
    df: DataFrame, votes: Column, label: Column | None = None, correlated: bool = False
) -> LabelModel:
    """Fit the model to an array of votes per row. A non-null ``label`` fixes its row's class."""
    known_label = (lit(None) if label is None else label).cast("int")
    pattern_counts = (
        df.groupBy(votes.alias("votes"), coalesce(known_label, lit(-1)))
        .count()
        .collect()
    )
    if not pattern_counts:
        return LabelModel(_CLASS_PRIOR, np.arange(0), np.empty((0, _NUM_STATES, 2)))
    patterns = _VotePatterns(
        *(np.array(column) for column in zip(*sorted(pattern_counts)))
    )

    num_voters = patterns.votes.shape[1]
    initial_rates = np.broadcast_to(_PRIOR_RATES, (num_voters, _NUM_STATES, 2))
    model = LabelModel(_CLASS_PRIOR, np.arange(num_voters), initial_rates)
    if not correlated:
        return patterns.maximise(model, model.parents)
    # Learn the tree before running EM, or two voters that always agree would be treated as ground truth.
    for _ in range(_NUM_CANDIDATE_TREES):
        model = patterns.maximise(model, patterns.tree(model))
    return model


@dataclass(frozen=True)
class _VotePatterns:
    """Distinct vote patterns with their labels (-1 if unlabelled) and document counts."""

    votes: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    def masses(self, model: LabelModel) -> np.ndarray:
        """Return the expected document count per pattern and class (the E-step)."""
        voters = np.arange(len(model.parents))
        evidence = model.evidence()[
            voters, self.votes[:, model.parents], self.votes
        ].sum(axis=1)
        p_positive = 1 / (1 + np.exp(-model.prior_log_odds() - evidence))
        p_positive = np.where(self.labels < 0, p_positive, self.labels)
        return self.counts[:, None] * np.stack([1 - p_positive, p_positive], axis=1)

    def maximise(self, model: LabelModel, parents: np.ndarray) -> LabelModel:
        """Run EM from an initial model, with the given dependency structure.

        Each voter's marginal rates are smoothed towards the prior. Its rates conditional on its
        parent's vote are lightly smoothed towards the marginal rates.
        """
        prior_strength = _BELIEF_DOCUMENTS + _BELIEF_PART * self.counts.sum()
        is_independent = parents == np.arange(len(parents))
        parent_vote_mask = self.votes[:, parents, None] == np.arange(_NUM_STATES)
        flagged = parent_vote_mask & (self.votes == FLAG)[..., None]
        voted = parent_vote_mask & (self.votes != ABSTAIN)[..., None]

        def smooth(
            successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
        ) -> np.ndarray:
            return (successes + prior_strength * prior) / (trials + prior_strength)

        for _ in range(_MAX_ITERATIONS):
            expected_counts = self.masses(model)
            num_flags, num_votes = (
                np.einsum("pjv,py->jvy", mask, expected_counts)
                for mask in (flagged, voted)
            )
            marginal = smooth(
                num_flags.sum(axis=1), num_votes.sum(axis=1), _PRIOR_RATES
            )[:, None]
            conditional = (num_flags + _BELIEF_DOCUMENTS * marginal) / (
                num_votes + _BELIEF_DOCUMENTS
            )
            rates = np.where(is_independent[:, None, None], marginal, conditional)
            # A voter may be uninformative, but a flag must never favour the negative class.
            rates = np.maximum.accumulate(rates, axis=-1)
            prevalence = smooth(
                expected_counts[:, 1].sum(), expected_counts.sum(), _CLASS_PRIOR
            )
            previous_model = model
            model = LabelModel(prevalence, parents, rates)
            if np.abs(rates - previous_model.rates).max() < _CONVERGENCE_TOLERANCE:
                break
        return model

    def tree(self, model: LabelModel) -> np.ndarray:
        """Return each voter's parent in the maximum spanning tree of class-conditional mutual information."""
        one_hot = (self.votes[..., None] == np.arange(_NUM_STATES)).astype(float)
        joint = (
            np.einsum("py,pia,pjb->yijab", self.masses(model), one_hot, one_hot)
            + _CONVERGENCE_TOLERANCE
        )
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        marginal_product /= joint.sum(axis=(3, 4), keepdims=True)
        mutual_info = (joint * np.log(joint / marginal_product)).sum(axis=(0, 3, 4))

        parents = np.zeros(len(mutual_info), dtype=int)
        in_tree = np.arange(len(mutual_info)) == 0
        while not in_tree.all():
            edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
            parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
            parents[child], in_tree[child] = parent, True
        return parents
