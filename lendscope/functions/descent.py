"""What the likelihood fits share inside a task: batching series, and BFGS steps for a whole batch at once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Gives the values and gradients at some points; the second argument says which fit each point belongs to.
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Steps that promise less log-likelihood than this are not taken.
TOLERANCE = 1e-6
# A fit has settled when a new attempt, from a newly measured Hessian, gains less than this.
CONVERGENCE_THRESHOLD = 1e-4
MAX_STEPS_PER_ATTEMPT = 40
MAX_ATTEMPTS = 10
MAX_STEP_SIZE = 0.5

# Series are padded to a multiple of this: a little over a year of days, and a fast length for an FFT.
_LENGTH_BUCKET_SIZE = 384
_SERIES_PER_BATCH = 32
_POINTS_PER_CALL = 48


class OptimizationResult(NamedTuple):
    points: np.ndarray
    values: np.ndarray
    hessians: np.ndarray
    settled: np.ndarray


def fit_in_batches(
    series: pa.Array, fit: Callable[[list[np.ndarray], int], list]
) -> list:
    """Call `fit(batch, padded_length)` on series of similar length, and return its results in input order.

    A series' padded length depends on that series alone, so its neighbours change nothing but rounding.
    """
    values = [row.values.to_numpy() for row in series]
    padded = [-(-len(x) // _LENGTH_BUCKET_SIZE) * _LENGTH_BUCKET_SIZE for x in values]
    results = {}
    for length, group in groupby(
        sorted(range(len(values)), key=padded.__getitem__), padded.__getitem__
    ):
        rows = list(group)
        for first in range(0, len(rows), _SERIES_PER_BATCH):
            batch = rows[first : first + _SERIES_PER_BATCH]
            # Trial points outside a model's domain give infinities, which the descent rejects.
            with np.errstate(all="ignore"):
                results.update(
                    zip(batch, fit([values[row] for row in batch], length), strict=True)
                )
    return [results[row] for row in range(len(values))]


def minimize(
    objective: Objective,
    start: np.ndarray,
    known: np.ndarray | None = None,
    mirror: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> OptimizationResult:
    """Descend from each row of `start` to a local minimum. No fit ever ends higher than it began.

    `known` is the Hessian of the leading parameters, if an earlier fit gave it. `mirror` maps points to
    equivalent ones that are easier to go on from. Hessians are held as their lower triangles.
    """
    count, size = start.shape
    result = OptimizationResult(
        start.copy(),
        np.zeros(count),
        np.zeros((count, size, size)),
        np.zeros(count, bool),
    )
    rows = np.arange(count)
    for _ in range(MAX_ATTEMPTS):
        before, gradients = evaluate_in_chunks(objective, result.points[rows], rows)
        result.values[rows] = before
        result.hessians[rows] = _estimate_hessians(
            objective, result.points[rows], rows, gradients, known
        )
        curvatures, axes = np.linalg.eigh(result.hessians[rows])
        inverses = (axes / np.maximum(np.abs(curvatures), 1)[:, None]) @ axes.mT
        is_level = (
            np.vecdot(gradients, np.matvec(inverses, gradients))
            < 10 * CONVERGENCE_THRESHOLD
        )
        _run_bfgs(objective, result, rows, gradients, inverses)
        reached = result.values[rows]
        at_rest = (before - reached < CONVERGENCE_THRESHOLD) & (known is None)
        maybe_saddle = at_rest & (curvatures[:, 0] < 1)
        if maybe_saddle.any():
            _search_along_axes(
                objective, result, rows[maybe_saddle], axes[maybe_saddle, :, 0]
            )
        at_rest &= reached - result.values[rows] < TOLERANCE
        # A fit that rests on a slope has run into the edge of its model's domain.
        result.settled[rows] = at_rest & is_level
        if mirror:
            result.points[rows] = mirror(result.points[rows], rows)
        rows, known = rows[~at_rest], None
        if not rows.size:
            break
    return result


def evaluate_in_chunks(
    function: Callable, points: np.ndarray, rows: np.ndarray
) -> list[np.ndarray]:
    """`function(points, rows)`, in slices whose working arrays stay in the processor's cache."""
    slices = (
        slice(first, first + _POINTS_PER_CALL)
        for first in range(0, len(rows), _POINTS_PER_CALL)
    )
    results = [function(points[part], rows[part]) for part in slices]
    return [np.concatenate(parts) for parts in zip(*results, strict=True)]


def _estimate_hessians(
    objective: Objective, points, rows, gradients, known, step: float = 1e-8
) -> np.ndarray:
    count, size = points.shape
    first = 0 if known is None else known.shape[1]
    probes = (points[:, None] + step * np.eye(size)[first:]).reshape(-1, size)
    shifted = evaluate_in_chunks(objective, probes, np.repeat(rows, size - first))[
        1
    ].reshape(count, -1, size)
    lower = np.zeros((count, size, size))
    lower[:, first:] = (shifted - gradients[:, None]) / step
    if first:
        lower[:, :first, :first] = known
    return np.nan_to_num(lower, posinf=0, neginf=0)


def _search_along_axes(
    objective: Objective, result: OptimizationResult, rows, axes
) -> None:
    """Try steps along an axis on which the gradient gives no lead, and take the best if it is lower."""
    lengths = MAX_STEP_SIZE * (-0.5) ** np.arange(14)
    trials = (result.points[rows, None] + lengths[:, None] * axes[:, None]).reshape(
        -1, axes.shape[1]
    )
    owners = np.repeat(rows, len(lengths))
    for row, point, value in zip(
        owners, trials, evaluate_in_chunks(objective, trials, owners)[0], strict=True
    ):
        if value < result.values[row]:
            result.points[row], result.values[row] = point, value


def _run_bfgs(
    objective: Objective, result: OptimizationResult, all_rows, all_gradients, inverses
) -> None:
    """BFGS with backtracking: every unfinished fit tries one step per pass, and shortens it if it fails."""
    lengths = np.ones(len(all_rows))
    for _ in range(MAX_STEPS_PER_ATTEMPT):
        directions = -np.matvec(inverses, all_gradients)
        promises = -np.vecdot(all_gradients, directions)
        live = np.flatnonzero(promises * lengths > TOLERANCE)
        if not live.size:
            break
        rows = all_rows[live]
        direction = directions[live]
        promise = promises[live]
        length = np.minimum(
            lengths[live], MAX_STEP_SIZE / np.abs(direction).max(axis=1)
        )
        step = direction * length[:, None]
        values, gradients = evaluate_in_chunks(
            objective, result.points[rows] + step, rows
        )

        gain = result.values[rows] - values
        accepted = gain >= 1e-4 * length * promise
        parabola = np.nan_to_num(0.5 / (1 - gain / (length * promise)))
        lengths[live] = np.where(
            accepted, np.minimum(4 * length, 1), length * np.clip(parabola, 0.2, 0.5)
        )

        live = live[accepted]
        rows = rows[accepted]
        step = step[accepted]
        # Where the slope failed to flatten, pretend that it did a little, so that the next step is longer.
        change = gradients[accepted] - all_gradients[live]
        modelled = -length[accepted, None] * all_gradients[live]
        change = np.where(
            (np.vecdot(step, change) > 0)[:, None], change, 0.3 * modelled
        )
        scaled = (step / np.vecdot(step, change)[:, None])[:, :, None]
        projection = np.eye(step.shape[1]) - scaled * change[:, None]
        inverses[live] = (
            projection @ inverses[live] @ projection.mT + scaled * step[:, None]
        )
        result.points[rows] += step
        result.values[rows], all_gradients[live] = values[accepted], gradients[accepted]
