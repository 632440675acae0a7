"""Convert scores to calibrated probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit_platt(
    scores: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) by Newton's method and return the slope and intercept of label 1's logit.

    Rows may come from a stratified sample, so they are reweighted to match ``class_sizes``. Targets are smoothed
    away from 0 and 1 to keep the slope finite when the classes are separable. If either class has no rows,
    the slope is 0 and the intercept is the logit of the smoothed prior for label 1.
    """
    counts = np.bincount(labels, minlength=2)
    prior = (class_sizes + 1) / (class_sizes.sum() + 2)
    params = np.array([0.0, np.log(prior[1] / prior[0])])
    if not counts.all():
        return 0.0, float(params[1])
    weights = (prior * len(labels) / counts)[labels]
    targets = np.where(labels, 1 - 1 / (counts[1] + 2), 1 / (counts[0] + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(candidate: np.ndarray) -> float:
        logits = inputs @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    while True:
        probs = sigmoid(inputs @ params)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
        next_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-9:
            return float(params[0]), float(params[1])
        params = next_params
