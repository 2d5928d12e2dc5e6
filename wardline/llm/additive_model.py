"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013)."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for cyclic gradient boosting. Each cycle fits one shallow tree per term."""

    cycles: int = 100
    pairs: int = 8
    pair_cycles: int = 30
    learning_rate: float = 0.05
    depth: int = 2
    bins: int = 256
    pair_bins: int = 16
    # L2 penalty on leaf values, which shrinks leaves with few samples towards zero.
    penalty: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Models log odds as an intercept plus one table entry per term. Model size is independent of data size."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: Boosting = Boosting()
) -> AdditiveModel:
    """Fit main effects by boosting, then fit the pairwise interactions that best explain the residuals.

    With no samples, the model always predicts 0.5. With a single class, predictions are close to that class.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    features = range(samples.shape[1])

    def init_terms(
        feature_groups: Sequence[tuple[int, ...]], max_bins: int
    ) -> list[Term]:
        feature_edges = [_bin_edges(column, max_bins) for column in samples.T]
        term_edges = [
            tuple(feature_edges[feature] for feature in group)
            for group in feature_groups
        ]
        return [
            Term(group, edges, np.zeros([len(cuts) + 1 for cuts in edges]))
            for group, edges in zip(feature_groups, term_edges)
        ]

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        probs = _sigmoid(log_odds)
        gradients, hessians = (
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        if len(term.features) == 2:
            return _fit_interaction_tree(gradients, hessians, config.penalty)
        return _fit_feature_tree(gradients, hessians, config.depth, config.penalty)

    def boost(terms: Sequence[Term], cycles: int) -> None:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for term, cells in term_cells * cycles:
            step = config.learning_rate * fit_tree(term, cells)[0]
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]

    main_effects = init_terms([(feature,) for feature in features], config.bins)
    boost(main_effects, config.cycles)
    interactions = init_terms(
        list(itertools.combinations(features, 2)), config.pair_bins
    )
    interactions = sorted(
        interactions, key=lambda term: -fit_tree(term, term.cells(samples))[1]
    )[: config.pairs]
    boost(interactions, config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return quantile bin edges, each midway between two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    last_in_bin = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
        )
    )
    last_in_bin = np.unique(np.minimum(last_in_bin, len(distinct) - 2))
    return (distinct[last_in_bin] + distinct[last_in_bin + 1]) / 2


def _fit_feature_tree(
    gradients: np.ndarray, hessians: np.ndarray, depth: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Greedily fit a tree to one feature's histogram. Return the Newton step per bin and the total split gain."""
    total_grad = gradients.sum()
    total_hess = hessians.sum()
    left_grad = np.cumsum(gradients)[:-1]
    left_hess = np.cumsum(hessians)[:-1]
    gains = left_grad**2 / (left_hess + penalty) + (total_grad - left_grad) ** 2 / (
        total_hess - left_hess + penalty
    )
    gains -= total_grad**2 / (total_hess + penalty)
    if not depth or gains.max(initial=0) <= 0:
        return np.full(len(gradients), total_grad / (total_hess + penalty)), 0.0
    split = gains.argmax() + 1
    left_steps, left_gain = _fit_feature_tree(
        gradients[:split], hessians[:split], depth - 1, penalty
    )
    right_steps, right_gain = _fit_feature_tree(
        gradients[split:], hessians[split:], depth - 1, penalty
    )
    return (
        np.concatenate([left_steps, right_steps]),
        gains.max() + left_gain + right_gain,
    )


def _fit_interaction_tree(
    gradients: np.ndarray, hessians: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a tree with one split per feature of a pair. Return the Newton step per cell and the split gain.

    The splits are chosen jointly because neither may reduce the loss on its own.
    """

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.array(
            [
                [top_left, top - top_left],
                [left - top_left, top_left[-1, -1] - top - left + top_left],
            ]
        )

    grad_sums = sum_quadrants(gradients)
    steps = grad_sums / (sum_quadrants(hessians) + penalty)
    gains = (grad_sums * steps).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        steps[(rows > row).astype(int), (columns > column).astype(int), row, column],
        gains.max() - gains[-1, -1],
    )
