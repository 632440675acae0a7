"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), applied within a single task.

The inclusion probabilities form a point in the unit hypercube. The flight phase moves that point along directions
that preserve the balancing totals, ending each step when a coordinate reaches 0 or 1. The sign of each step is
random, with probabilities chosen to preserve every unit's expected value.

``balancing_vars`` has one row per unit, holding its contribution to each of two totals in priority order.
"""

import numpy as np

_PROBABILITY_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round probabilities to 0 or 1 until at most ``max_undecided`` (two or more) remain fractional.

    Both expected totals are preserved exactly. Any three units have a direction that preserves them, so many triples
    are updated at once. Triples are formed in size order, which also keeps the sample's size distribution close to
    the population's.
    """
    probs = probs.copy()
    units = np.argsort(-balancing_vars[:, 0], kind="stable")
    while len(units := units[is_undecided(probs[units])]) > max_undecided:
        triples = units[: 3 * min(len(units) // 3, len(units) - max_undecided)].reshape(
            -1, 3
        )
        primary = balancing_vars[triples, 0]
        secondary = balancing_vars[triples, 1]
        directions = np.cross(primary, secondary)
        # Where the balancing variables are collinear, any direction that preserves the second total preserves both.
        collinear = ~directions.any(axis=1)
        directions[collinear, 0], directions[collinear, 1] = (
            secondary[collinear, 1],
            -secondary[collinear, 0],
        )
        probs[triples] = _step_to_cube_face(probs[triples], directions, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    rng: np.random.Generator,
    above: float = -1,
) -> np.ndarray:
    """Round the few probabilities left by the flight phase or, before that phase, those of units larger than ``above``.

    The largest unit is processed first, and the others are adjusted to compensate. The second balancing constraint is
    dropped when they have too little slack. The first is dropped only for the last unit, which is usually small.
    """
    probs = probs.copy()
    units = np.argsort(-balancing_vars[:, 0], kind="stable")
    while (
        len(units := units[is_undecided(probs[units])])
        and balancing_vars[units[0], 0] > above
    ):
        sizes = balancing_vars[units, 0]
        other_probs = probs[units[1:]]
        has_slack = (
            min(sizes[1:] @ other_probs, sizes[1:] @ (1 - other_probs)) >= 2 * sizes[0]
        )
        direction = _find_null_vector(
            probs[units],
            balancing_vars[units, : min(2 if has_slack else 1, len(other_probs))],
        )
        probs[units] = _step_to_cube_face(probs[units][None], direction[None], rng)[0]
    return probs


def _find_null_vector(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Return a null vector of ``balancing_vars`` that updates the first unit the constraints allow to change.

    Units with probabilities close to 0 or 1 are downweighted.
    """
    weights = np.sqrt(probs * (1 - probs))
    basis = np.linalg.qr(balancing_vars * weights[:, None]).Q
    pivot = np.argmax(1 - (basis**2).sum(axis=1) > _PROBABILITY_TOLERANCE)
    direction = -basis @ basis[pivot]
    direction[pivot] += 1
    return direction * weights


def _step_to_cube_face(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward along its direction until it reaches a face of the cube."""
    magnitudes = np.abs(directions)
    with np.errstate(divide="ignore"):
        max_forward = (np.where(directions > 0, 1 - probs, probs) / magnitudes).min(
            axis=1
        )
        max_backward = (np.where(directions > 0, probs, 1 - probs) / magnitudes).min(
            axis=1
        )
    step = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    new_probs = probs + step[:, None] * directions
    return np.where(
        np.abs(new_probs - 0.5) > 0.5 - _PROBABILITY_TOLERANCE,
        np.round(new_probs),
        new_probs,
    )
