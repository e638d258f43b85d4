"""Maximum-likelihood estimation of Gaussian GARCH(1,1) models for time series in an array column.

The conditional variance is h[t] = omega + alpha * e[t-1]^2 + beta * h[t-1] (Bollerslev, 1986), initialized
to the mean squared residual. Fits are constrained to omega > 0, alpha >= 0, beta >= 0 and alpha + beta < 1.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.functions.descent import OptimizationResult, fit_in_batches, minimize
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUMBER = pa.float64()
_NUMBERS = pa.list_(pa.float64())
_FIT_RESULT_TYPE = pa.struct(
    {
        "mean": _NUMBERS,
        "omega": _NUMBER,
        "alpha": _NUMBER,
        "beta": _NUMBER,
        "std_err": _NUMBERS,
        "loglik": _NUMBER,
        "converged": pa.bool_(),
    }
)

# The likelihood can have several local maxima, so each series is fitted from all of these (alpha, beta) pairs.
# The first approximates constant variance, a baseline that the result must match or beat.
_INITIAL_PARAMS = np.array([(0.001, 0.001), (0.15, 0.5), (0.05, 0.9)])

# Numerical bounds that enforce the strict inequalities; omega is relative to the mean square of the series.
_MIN_OMEGA = 1e-10
_MAX_PERSISTENCE = 1 - 1e-7


def garch_fit(series: Column | str, ar_order: int | None = None) -> Column:
    """Fit a GARCH(1,1) model, returning a struct of mean, omega, alpha, beta, std_err, loglik and converged.

    Without `ar_order`, the series is used as the residuals and its first value only initializes the recursion.
    With it, the residuals come from a jointly fitted autoregression, whose intercept and coefficients are in
    `mean`. `std_err` follows the same parameter order and is null unless the fit is a strict local maximum.
    """

    @arrow_udf(from_arrow_type(_FIT_RESULT_TYPE))
    def fit_garch(batch: pa.Array) -> pa.Array:
        return pa.array(
            fit_in_batches(batch, partial(_fit_batch, ar_order=ar_order)),
            _FIT_RESULT_TYPE,
        )

    return fit_garch(series)


def garch_sigmas(
    residuals: Column | str,
    omega: Column | str,
    alpha: Column | str,
    beta: Column | str,
) -> Column:
    """Compute each residual's conditional standard deviation. Uses a UDF as Spark has no linear-time array scan."""

    def compute_sigmas(
        e: np.ndarray, constant: float, arch_coef: float, garch_coef: float
    ) -> np.ndarray:
        inputs = np.concatenate([[np.mean(e**2)], constant + arch_coef * e[:-1] ** 2])
        return np.sqrt(_discounted_cumsum(inputs[None], garch_coef)[0])

    @arrow_udf(from_arrow_type(_NUMBERS))
    def sigmas(*columns: pa.Array) -> pa.Array:
        models = zip(
            *(column.to_numpy(zero_copy_only=False) for column in columns), strict=True
        )
        return pa.array([compute_sigmas(*model) for model in models], _NUMBERS)

    return sigmas(residuals, omega, alpha, beta)


def _fit_batch(
    batch: list[np.ndarray], length: int, ar_order: int | None
) -> list[tuple]:
    n_mean = 0 if ar_order is None else ar_order + 1
    scales = np.array([np.sqrt(np.mean(x**2)) for x in batch])
    # Rows for each series: the target, the intercept (zero in the padding), and the lagged values.
    data = np.zeros((len(batch), max(n_mean + 1, 2), length))
    starts = np.zeros((len(batch), len(_INITIAL_PARAMS), n_mean + 3))
    for x, scale, rows, start in zip(batch, scales, data, starts, strict=True):
        lagged = np.lib.stride_tricks.sliding_window_view(x / scale, max(n_mean, 1))[
            :, ::-1
        ].T
        rows[:, : lagged.shape[1]] = np.insert(lagged, 1, 1, axis=0)
        # Perturb the least-squares solution, because a perfect fit would give zero initial variance.
        start[:, :n_mean] = mean = (
            np.linalg.lstsq(rows[1 : n_mean + 1].T, rows[0])[0] + 1e-6
        )
        variance = (
            np.sum((rows[0] - mean @ rows[1 : n_mean + 1]) ** 2) / lagged.shape[1]
        )
        start[:, -3] = np.sqrt(variance * (1 - _INITIAL_PARAMS.sum(axis=1)))
        start[:, -2:] = np.arcsin(
            np.sqrt(
                [
                    _INITIAL_PARAMS[:, 0],
                    _INITIAL_PARAMS[:, 1] / (1 - _INITIAL_PARAMS[:, 0]),
                ]
            )
        ).T

    result, fits = _fit_multistart(data, starts), []
    for i, (parameters, scale) in enumerate(
        zip(_constrain_parameters(result.points)[0], scales, strict=True)
    ):
        param_scales = np.array([scale, *[1] * (n_mean - 1), scale**2, 1, 1])[
            -len(parameters) :
        ]
        *mean, omega, alpha, beta = parameters * param_scales
        std_err = _standard_errors(parameters, data[i])
        loglik = -result.values[i] - (data[i, 1].sum() - (n_mean == 0)) * np.log(scale)
        fits.append(
            (
                mean,
                omega,
                alpha,
                beta,
                None if std_err is None else std_err * param_scales,
                loglik,
                result.settled[i],
            )
        )
    return fits


def _fit_multistart(data: np.ndarray, starts: np.ndarray) -> OptimizationResult:
    """Optimize from every starting point and return the best fit for each series."""

    def objective(points, rows):
        parameters, jacobian = _constrain_parameters(points)
        nll, gradient = _negative_loglik(parameters, data[rows // len(_INITIAL_PARAMS)])
        return nll, np.vecmat(gradient, jacobian)

    def reset_beta_fraction(points, rows):
        """Where alpha is at its upper bound, beta's fraction has no effect. Set it to the bound its gradient favors."""
        parameters = _constrain_parameters(points)[0]
        for i in np.flatnonzero(parameters[:, -2] > 1 - 1e-5):
            grad_beta = _negative_loglik(
                parameters[i, None], data[rows[i] // len(_INITIAL_PARAMS), None]
            )[1][0, -1]
            points[i, -1] = np.pi / 2 if grad_beta < 0 else 0
        return points

    result = minimize(objective, np.concatenate(starts), mirror=reset_beta_fraction)

    # If a series ends in a run of zeros, its likelihood can be unbounded as omega approaches zero. Prefer a true
    # local maximum, as long as it beats the first starting point.
    rows = np.arange(len(result.points))
    fitted_parameters = _constrain_parameters(result.points)[0]
    gradients = _negative_loglik(fitted_parameters, data[rows // len(_INITIAL_PARAMS)])[
        1
    ]
    result.settled[fitted_parameters[:, -3] * gradients[:, -3] > 0.01] = False
    values = result.values.reshape(len(data), -1)
    converged = result.settled.reshape(len(data), -1)
    is_local_max = converged & (
        values <= objective(starts[:, 0], rows[:: len(_INITIAL_PARAMS)])[0][:, None]
    )
    best_rows = (
        rows[:: len(_INITIAL_PARAMS)] + np.lexsort([values, ~is_local_max])[:, 0]
    )
    return OptimizationResult(*(field[best_rows] for field in result))


def _constrain_parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map unconstrained points to model parameters and their Jacobian. Squares and sines make the bounds attainable."""
    sqrt_omega, alpha_angle, beta_angle = points[:, -3:].T
    alpha = _MAX_PERSISTENCE * np.sin(alpha_angle) ** 2
    alpha_derivative = _MAX_PERSISTENCE * np.sin(2 * alpha_angle)
    max_beta = _MAX_PERSISTENCE - alpha
    beta_fraction = np.sin(beta_angle) ** 2
    jacobian = np.tile(np.eye(points.shape[1]), (len(points), 1, 1))
    jacobian[:, -3, -3], jacobian[:, -2, -2] = 2 * sqrt_omega, alpha_derivative
    jacobian[:, -1, -2], jacobian[:, -1, -1] = (
        -alpha_derivative * beta_fraction,
        max_beta * np.sin(2 * beta_angle),
    )
    return (
        np.column_stack(
            [
                points[:, :-3],
                _MIN_OMEGA + sqrt_omega**2,
                alpha,
                max_beta * beta_fraction,
            ]
        ),
        jacobian,
    )


def _negative_loglik(
    parameters: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradient, backpropagated through the variance recursion."""
    mean, (omega, alpha, beta) = parameters[:, :-3], parameters[:, -3:].T[:, :, None]
    obs_mask = data[:, 1]
    regressors = data[:, 1 : mean.shape[1] + 1]
    n_obs = obs_mask.sum(axis=1, keepdims=True)
    weights = obs_mask / 2
    if not mean.size:
        weights[:, 0] = 0

    residuals = data[:, 0] - (mean[:, None] @ regressors)[:, 0]
    squares = residuals**2
    initial_variance = squares.sum(axis=1, keepdims=True) / n_obs
    variances = _discounted_cumsum(
        np.hstack([initial_variance, omega + alpha * squares[:, :-1]]), beta
    )
    ratios = squares / variances
    direct_grad = weights / variances
    nll = (weights * (np.log(2 * np.pi * variances.real) + ratios)).sum(axis=1)

    grad_h = _discounted_cumsum((direct_grad * (1 - ratios))[:, ::-1], beta)[:, ::-1]
    grad_h_next = grad_h[:, 1:]
    grad_squares = direct_grad + grad_h[:, :1] / n_obs
    grad_squares[:, :-1] += alpha * grad_h_next
    grad_mean = -2 * (regressors @ (residuals * grad_squares)[:, :, None])[:, :, 0]
    grad_garch = [
        terms.sum(axis=1)
        for terms in (
            grad_h_next,
            grad_h_next * squares[:, :-1],
            grad_h_next * variances[:, :-1],
        )
    ]
    return nll, np.column_stack([grad_mean, *grad_garch])


def _discounted_cumsum(inputs: np.ndarray, decay: np.ndarray | float) -> np.ndarray:
    """Compute y[t] = inputs[t] + decay * y[t-1] as a prefix scan, using recursive doubling."""
    sums, offset = inputs.copy(), 1
    while offset < sums.shape[1]:
        sums[:, offset:] += decay * sums[:, :-offset]
        decay, offset = decay * decay, 2 * offset
    return sums


def _standard_errors(parameters: np.ndarray, rows: np.ndarray) -> np.ndarray | None:
    """Compute standard errors from the Hessian. Complex-step differentiation is exact and stays valid on a bound."""
    step = 1e-30
    probes = parameters + 1j * step * np.eye(len(parameters))
    hessian = _negative_loglik(probes, rows[None])[1].imag / step
    try:
        std_err = np.linalg.norm(np.linalg.inv(np.linalg.cholesky(hessian)), axis=0)
    except np.linalg.LinAlgError:
        return None
    return std_err if np.isfinite(std_err).all() else None
