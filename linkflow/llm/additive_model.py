"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookups: one table per feature, and one per selected feature pair. The
tables are fitted by cyclic gradient boosting of shallow trees, each restricted to the bins of its
own table (Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from linkflow.llm.batches import sigmoid

# L2 regularisation added to a leaf's Hessian, shrinking leaves with few samples towards zero.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for table sizes, boosting rounds and learning rate."""

    bins: int = 64
    pair_bins: int = 12
    pairs: int = 8
    cycles: int = 80
    pair_cycles: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature and bin edges given by ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values: half quantile-based, half equal-width.

    Equal-width edges fall in the gaps between clusters, where a split generalises best.
    """
    distinct = np.unique(values)
    steps = np.linspace(0, 1, num_bins // 2, endpoint=False)
    targets = np.concatenate(
        [np.quantile(values, steps), distinct[0] + steps * (distinct[-1] - distinct[0])]
    )
    upper_idx = np.unique(np.searchsorted(distinct, targets, "right"))
    upper_idx = upper_idx[upper_idx < len(distinct)]
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _split_gains(
    gradient: np.ndarray, hessian: np.ndarray, axes: Sequence[int]
) -> np.ndarray:
    """Compute the gain for every combination of one split per axis, with each region as a leaf."""
    other_axes = tuple(axis + 1 for axis in range(gradient.ndim) if axis not in axes)
    regions = [np.stack([gradient, hessian]).sum(other_axes)]
    for axis in range(1, len(axes) + 1):
        prefix_sums = [np.split(region.cumsum(axis), [-1], axis) for region in regions]
        regions = [part for left, total in prefix_sums for part in (left, total - left)]
    return sum(
        grad_sum**2 / (hess_sum + LEAF_PENALTY) for grad_sum, hess_sum in regions
    )


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a shallow tree to the histograms and return the Newton step for each cell.

    For a feature pair, the first two splits are chosen jointly, as neither may have any gain alone.
    """
    splittable_axes = [
        axis for axis, num_bins in enumerate(gradient.shape) if num_bins > 1
    ]
    if not depth or not splittable_axes:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + LEAF_PENALTY))
    splits = []
    for axes in combinations(splittable_axes, min(depth, len(splittable_axes))):
        gains = _split_gains(gradient, hessian, axes)
        splits.append(
            (gains.max(), axes[0], np.unravel_index(gains.argmax(), gains.shape)[0] + 1)
        )
    _, axis, split_idx = max(splits)
    children = zip(
        np.split(gradient, [split_idx], axis), np.split(hessian, [split_idx], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the negative gradient and the Hessian of the log loss in each cell of a term's table."""
    probs = sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def fit_additive(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is absent, the model predicts the smoothed positive rate (0.5 for empty input).
    """
    positives = int(labels.sum())
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], cycles: int) -> None:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for term, cells in term_cells * cycles:
            step = config.learning_rate * _fit_tree(
                *_gradient_histograms(term, cells, labels, log_odds)
            )
            term.table[...] += step
            log_odds[:] += step.ravel()[cells]

    def estimate_gain(term: Term) -> float:
        gradient, hessian = _gradient_histograms(
            term, term.cells(samples), labels, log_odds
        )
        return float((_fit_tree(gradient, hessian) * gradient).sum())

    features = range(samples.shape[1])
    main_edges = [_compute_bin_edges(column, config.bins) for column in samples.T]
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    boost(main_effects, config.cycles)

    pair_edges = [_compute_bin_edges(column, config.pair_bins) for column in samples.T]
    candidates = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[: config.pairs]
    boost(interactions, config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))
