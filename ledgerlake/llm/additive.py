"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds are a sum over lookup tables: one per feature and one per selected feature pair.
The tables are fitted by cyclic gradient boosting of shallow trees with a low learning rate, so that
correlated features share an effect. Each tree is fitted using only its term's gradient histogram.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from ledgerlake.llm.logistic import sigmoid

# Added to each leaf's Hessian sum to shrink updates for leaves with few samples or confident predictions.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature and bin boundaries given by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def chances(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_bins: int = 64,
    pairs: int = 8,
    num_pair_bins: int = 24,
    num_rounds: int = 60,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals.

    Unless both classes are present, return an intercept-only model that predicts the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_compute_bin_edges(column, n) for column in samples.T]
        for n in (num_bins, num_pair_bins)
    )
    main_effects = [
        _init_term((feature,), main_edges) for feature in range(samples.shape[1])
    ]
    _boost(main_effects, samples, labels, log_odds, num_rounds, learning_rate)

    probs = sigmoid(log_odds)
    candidates = [
        _init_term(pair, pair_edges)
        for pair in combinations(range(samples.shape[1]), 2)
    ]
    candidates.sort(
        key=lambda term: -_quadrant_gains(
            _build_gradient_histogram(term, term.cells(samples), labels, probs)
        ).max()
    )
    _boost(candidates[:pairs], samples, labels, log_odds, num_rounds, learning_rate)
    return AdditiveModel(intercept, (*main_effects, *candidates[:pairs]))


def _compute_bin_edges(values: np.ndarray, num_ranges: int) -> np.ndarray:
    """Place a bin edge at the midpoint of the widest gap in each of ``num_ranges`` equal-frequency ranges."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    ranges = np.array_split(np.arange(len(gaps)), min(num_ranges, len(gaps)))
    max_gap_indices = np.array([indices[gaps[indices].argmax()] for indices in ranges])
    return (sorted_values[max_gap_indices] + gaps[max_gap_indices] / 2)[
        gaps[max_gap_indices] > 0
    ]


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Fit one tree per term in each boosting round, updating the lookup tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for term, cells in term_cells * num_rounds:
        hist = _build_gradient_histogram(term, cells, labels, sigmoid(log_odds))
        step = np.zeros(term.table.shape)
        for leaf in (
            _find_leaf_intervals(hist, 0, len(step), depth=2)
            if step.ndim == 1
            else _split_quadrants(hist)
        ):
            step[leaf] = (
                learning_rate
                * hist[0][leaf].sum()
                / (hist[1][leaf].sum() + _L2_PENALTY)
            )
        term.table[...] += step
        log_odds += step.take(cells)


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients and Hessians of the log loss per cell."""
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _find_leaf_intervals(
    hist: np.ndarray, start: int, stop: int, depth: int
) -> list[slice]:
    """Grow a greedy tree over one feature's bins ``start:stop`` and return its leaves as slices."""
    if depth == 0 or stop - start < 2:
        return [slice(start, stop)]
    left_sums = hist[:, start:stop].cumsum(axis=1)
    split = (
        start
        + 1
        + int((_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1].argmax())
    )
    return _find_leaf_intervals(hist, start, split, depth - 1) + _find_leaf_intervals(
        hist, split, stop, depth - 1
    )


def _quadrant_gains(hist: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting both features immediately after each cell."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )


def _split_quadrants(hist: np.ndarray) -> list[tuple[slice, slice]]:
    splits = np.unravel_index(_quadrant_gains(hist).argmax(), hist.shape[1:])
    row_slices, col_slices = (
        (slice(split + 1), slice(split + 1, None)) for split in splits
    )
    return [
        (row_slice, col_slice) for row_slice in row_slices for col_slice in col_slices
    ]
