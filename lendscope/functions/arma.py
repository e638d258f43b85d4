"""Exact maximum-likelihood estimation of zero-mean ARMA models for time series in an array column.

With lag polynomials a and m, the model is a(B) x = m(B) e. Let w solve a(B) w = e, so that
x = m(B) w. Given the last r presample values u of w, the residuals are linear in u. The precision
matrix of u is quadratic in a (Gohberg and Semencul, 1972), so integrating out u gives the exact
likelihood from r-by-r matrices (Ljung and Box, 1979). This remains valid for MA roots on the
unit circle, which occur in the returns of a moving average.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.functions.descent import (
    CONVERGENCE_THRESHOLD,
    OptimizationResult,
    evaluate_in_chunks,
    fit_in_batches,
    minimize,
)
from lendscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_FIT_RESULTS_TYPE = pa.list_(
    pa.struct(
        {
            "ar": _FLOAT_LIST_TYPE,
            "ma": _FLOAT_LIST_TYPE,
            "sigma2": pa.float64(),
            "loglik": pa.float64(),
            "converged": pa.bool_(),
        }
    )
)

# Maximum variance gain of the AR filter and of the inverse MA filter. Restricts the search to
# the region where the likelihood can be evaluated in double precision.
_MAX_FILTER_GAIN = 1e7


def fit_arma_models(series: Column | str, max_order: int) -> Column:
    """Fit every order p + q <= `max_order`, returning an array of (ar, ma, sigma2, loglik, converged) structs.

    Each model is warm-started from the better of its two parent models, so it never fits worse than a nested one.
    """

    @arrow_udf(from_arrow_type(_FIT_RESULTS_TYPE))
    def fit_arma(batch: pa.Array) -> pa.Array:
        return pa.array(
            fit_in_batches(batch, partial(_fit_orders, max_order=max_order)),
            _FIT_RESULTS_TYPE,
        )

    return fit_arma(series)


class _ArmaFits(NamedTuple):
    """Fits for one total order p + q, sorted by series and then p. Parameters are in the order they were added."""

    series: np.ndarray
    is_ar: np.ndarray
    found: OptimizationResult
    sigma2: np.ndarray


class _MaFilters(NamedTuple):
    """Likelihood terms independent of the AR part: the filter 1 / m(B), its impulse response and the filtered series."""

    gain: np.ndarray
    spectrum: np.ndarray
    echoes: np.ndarray
    latent: np.ndarray
    gram: np.ndarray
    gram_slope: np.ndarray


def _fit_orders(
    batch: list[np.ndarray], length: int, max_order: int
) -> list[list[tuple]]:
    n_series = len(batch)
    n = np.array([len(x) for x in batch])
    variance = np.array([np.mean(x**2) for x in batch])
    # Left-padding with zeros does not affect the filters, so series of different lengths can share an array.
    data = (
        np.stack([np.pad(x, (length - len(x), 0)) for x in batch])
        / np.sqrt(variance)[:, None]
    )

    values = n / 2 * (np.log(2 * np.pi) + 1)
    white_noise = OptimizationResult(
        np.zeros((n_series, 0)),
        values,
        np.zeros((n_series, 0, 0)),
        np.ones(n_series, bool),
    )
    fits_by_order = [
        _ArmaFits(
            np.arange(n_series),
            np.zeros((n_series, 0), bool),
            white_noise,
            np.ones(n_series),
        )
    ]
    for _ in range(max_order):
        fits_by_order.append(_fit_next_order(fits_by_order[-1], data, n))

    fits = [[] for _ in batch]
    for series, is_ar, result, sigma2 in fits_by_order:
        loglik = -result.values - n[series] / 2 * np.log(variance[series])
        for i, (row, point) in enumerate(zip(series, result.points, strict=True)):
            ar, ma = -point[is_ar[i]], point[~is_ar[i]]
            fits[row].append(
                (ar, ma, sigma2[i] * variance[row], loglik[i], result.settled[i])
            )
    return fits


def _fit_next_order(prev_fits: _ArmaFits, data: np.ndarray, n: np.ndarray) -> _ArmaFits:
    """Fit the next total order, warm-starting each model from a parent with the new coefficient set to zero."""
    order = prev_fits.is_ar.shape[1] + 1
    prev_result = prev_fits.found
    series, p = np.divmod(np.arange(len(n) * (order + 1)), order + 1)
    ar_parent = series * order + np.maximum(p - 1, 0)
    ma_parent = series * order + np.minimum(p, order - 1)
    parent = np.where(
        prev_result.values[ar_parent] <= prev_result.values[ma_parent],
        ar_parent,
        ma_parent,
    )
    is_ar = np.column_stack(
        [prev_fits.is_ar[parent], prev_fits.is_ar[parent].sum(axis=1) < p]
    )
    start = np.pad(prev_result.points[parent], ((0, 0), (0, 1)))
    result, sigma2 = _fit(
        data[series], n[series], is_ar, start, prev_result.hessians[parent]
    )

    # Rounding can push a fit on the boundary out of the feasible region. Fall back to its starting point.
    failed = ~(result.values <= prev_result.values[parent] + CONVERGENCE_THRESHOLD)
    result.points[failed], result.values[failed] = (
        start[failed],
        prev_result.values[parent[failed]],
    )
    result.settled[failed], sigma2[failed] = False, prev_fits.sigma2[parent[failed]]
    return _ArmaFits(series, is_ar, result, sigma2)


def _fit(data, n, is_ar, start, known) -> tuple[OptimizationResult, np.ndarray]:
    """Fit a batch of models. `is_ar` assigns each parameter to the AR or the MA polynomial, in lag order."""
    r = is_ar.shape[1]
    coef_indices = np.where(
        is_ar, is_ar.cumsum(axis=1), r + 1 + (~is_ar).cumsum(axis=1)
    )
    band = _band_masks(r)
    spectra = _padded_fft(data)
    cache = {}

    def build_polynomials(points, rows):
        coefs = np.zeros((len(rows), 2, r + 1))
        coefs[:, :, 0] = 1
        np.put_along_axis(
            coefs.reshape(len(rows), -1), coef_indices[rows], points, axis=1
        )
        return coefs[:, 0], coefs[:, 1]

    def compute_likelihood_terms(points, rows):
        a, m = build_polynomials(points, rows)
        return np.column_stack(
            _negative_loglik(a, m, _shared_filters(m, rows, spectra, n), n[rows])
        )

    def evaluate_likelihood(points, rows):
        keys = [
            (row, point.tobytes())
            for row, point in zip(rows.tolist(), points, strict=True)
        ]
        misses = [i for i, key in enumerate(keys) if key not in cache]
        # Restarts and the final evaluation revisit an attempt's last point, so cache it. Nearby probes don't recur.
        if len(misses) == len(rows) and (rows[1:] == rows[:-1]).any():
            terms = compute_likelihood_terms(points, rows)
        else:
            cache.update(
                zip(
                    (keys[i] for i in misses),
                    (
                        compute_likelihood_terms(points[misses], rows[misses])
                        if misses
                        else ()
                    ),
                    strict=True,
                )
            )
            terms = np.array([cache[key] for key in keys])
        grad_a_band, grad_m_band, direct_grad = np.split(
            terms[:, 2:], [2 * r * r, 4 * r * r], axis=1
        )
        gradient = np.hstack([grad_a_band @ band.T, grad_m_band @ band.T]) + direct_grad
        return (
            terms[:, 0],
            np.take_along_axis(gradient, coef_indices[rows], axis=1),
            terms[:, 1],
        )

    def reflect_ma_roots(points, rows):
        a, m = build_polynomials(points, rows)
        return np.take_along_axis(
            np.hstack([a, _make_invertible(m)]), coef_indices[rows], axis=1
        )

    result = minimize(
        lambda points, rows: evaluate_likelihood(points, rows)[:2],
        start,
        known,
        reflect_ma_roots,
    )
    values, _, sigma2 = evaluate_in_chunks(
        evaluate_likelihood, result.points, np.arange(len(start))
    )
    return result._replace(values=values), sigma2


def _shared_filters(m, rows, spectra, n) -> _MaFilters:
    """Build filters once per distinct (fit, MA polynomial), since many Hessian probes differ only in the AR part."""
    seen = {}
    first_indices = [
        seen.setdefault((row, coefs.tobytes()), i)
        for i, (row, coefs) in enumerate(zip(rows, m, strict=True))
    ]
    unique_indices = np.array(list(seen.values()))
    filters = _build_ma_filters(
        m[unique_indices], spectra[rows[unique_indices]], n[rows[unique_indices]]
    )
    return (
        filters
        if len(seen) == len(rows)
        else _MaFilters(
            *(
                field[np.searchsorted(unique_indices, first_indices)]
                for field in filters
            )
        )
    )


def _build_ma_filters(m, x_spectrum, n) -> _MaFilters:
    r = m.shape[1] - 1
    length = x_spectrum.shape[1] - 1
    response = _impulse_response(m, *_build_block_matrices(m, _band_masks(r)), length)
    gain = np.vecdot(response, response)
    spectrum = _padded_fft(response)
    # Shift the impulse response to align with the first observation of the left-padded series.
    shifted = np.zeros((len(n), length))
    for row, n_obs in enumerate(n.tolist()):
        shifted[row, length - n_obs :] = response[row, :n_obs]
    padded_response = _left_pad(shifted, r)
    gram = _lagged_products(padded_response, r, padded_response, r)
    gram_slope = _lagged_products(
        padded_response,
        r,
        _left_pad(_convolve_spectra(spectrum, _padded_fft(shifted)), 2 * r),
        2 * r,
    )
    return _MaFilters(
        gain,
        spectrum,
        padded_response,
        _left_pad(_convolve_spectra(spectrum, x_spectrum), r + 1),
        gram,
        gram_slope,
    )


def _negative_loglik(a, m, filters: _MaFilters, n) -> tuple[np.ndarray, ...]:
    """Return the negative log-likelihood, the MLE of sigma2, and the gradient terms (a's band, m's band, direct)."""
    r = a.shape[1] - 1
    band = _band_masks(r)
    (a_past, a_now), (m_past, m_now) = _build_block_matrices(
        a, band
    ), _build_block_matrices(m, band)

    # u enters the first r equations through `loading`, then propagates to later residuals via the impulse response.
    responses = _lags(filters.echoes, r)
    latent = _lags(filters.latent, r + 1)
    gram = filters.gram
    loading = m_now @ a_past - a_now @ m_past

    # Prior and posterior precision matrices of u.
    prior = a_now @ a_now.mT - a_past.mT @ a_past
    posterior = prior + loading.mT @ gram @ loading
    prior_logdet = _precision_logdet(a)
    signs, (_, posterior_logdet) = np.linalg.slogdet([prior, posterior])
    valid = (
        (filters.gain < _MAX_FILTER_GAIN)
        & np.isfinite(prior_logdet)
        & (signs > 0).all(axis=0)
    )
    prior[~valid] = posterior[~valid] = np.eye(r)
    prior_covariance, covariance = np.linalg.inv([prior, posterior])

    # Compute the residuals conditional on u = 0, then at the posterior mode of u.
    conditional = np.einsum("bk,bkt->bt", a, latent)
    u = -np.linalg.solve(
        posterior, loading.mT @ np.vecdot(responses, conditional[:, None])[:, :, None]
    )[:, :, 0]
    residuals = conditional + np.einsum("bk,bkt->bt", np.matvec(loading, u), responses)
    sigma2 = (np.vecdot(residuals, residuals) + np.vecdot(u, np.matvec(prior, u))) / n
    nll = (n * (np.log(2 * np.pi * sigma2) + 1) + posterior_logdet - prior_logdet) / 2

    # Backpropagate: `grad_z` is the derivative with respect to z. At its mode, u can be treated as constant.
    weighted = (residuals / sigma2[:, None])[:, None]
    weighted_u = (u / sigma2[:, None])[:, :, None]
    grad_loading = (
        np.vecdot(responses, weighted)[:, :, None] * u[:, None]
        + gram @ loading @ covariance
    )
    grad_prior = weighted_u * u[:, None] + covariance - prior_covariance
    grad_a_band = np.concatenate(
        [
            m_now.mT @ grad_loading - a_past @ grad_prior,
            grad_prior @ a_now - grad_loading @ m_past.mT,
        ],
        2,
    )
    grad_m_band = np.concatenate(
        [-a_now.mT @ grad_loading, grad_loading @ a_past.mT], 2
    )
    gram_term = loading @ covariance @ loading.mT @ filters.gram_slope
    filtered_residuals = _lags(
        _left_pad(_convolve_spectra(filters.spectrum, _padded_fft(residuals)), r + 1),
        r + 1,
    )
    direct_grad = np.hstack(
        [np.vecdot(latent, weighted), -np.vecdot(filtered_residuals, weighted)]
    )
    grad_bands = grad_a_band.reshape(len(n), -1), (
        grad_m_band - gram_term[:, ::-1, ::-1]
    ).reshape(len(n), -1)
    return (
        np.where(valid, nll, np.inf),
        sigma2,
        *grad_bands,
        np.where(valid[:, None], direct_grad, np.nan),
    )


def _band_masks(r: int) -> np.ndarray:
    """Return masks whose row k locates coefficient k in the band matrix over a block and its r preceding values."""
    return 1.0 * (
        np.arange(r + 1)[:, None]
        == (np.arange(r, 2 * r)[:, None] - np.arange(2 * r)).ravel()
    )


def _build_block_matrices(polynomials, band) -> np.ndarray:
    r = len(band) - 1
    return (polynomials @ band).reshape(-1, r, 2, r).transpose(2, 0, 1, 3)


def _padded_fft(values) -> np.ndarray:
    """Zero-pad to twice the length and take the FFT. NumPy only batches rows that it does not have to pad itself."""
    padded = np.zeros((len(values), 2 * values.shape[1]))
    padded[:, : values.shape[1]] = values
    return np.fft.rfft(padded)


def _convolve_spectra(spectrum, other) -> np.ndarray:
    """Convolve two series given their spectra. Overwrites `other` in place."""
    return np.fft.irfft(np.multiply(spectrum, other, out=other))[
        :, : spectrum.shape[1] - 1
    ]


def _impulse_response(m, m_past, m_now, length: int) -> np.ndarray:
    """Compute the impulse response of 1 / m(B) by recursive doubling over blocks."""
    block_inverse = np.linalg.inv(m_now).mT
    r = m_now.shape[1]
    blocks = block_inverse[:, :1]
    transition = -m_past.mT @ block_inverse
    while blocks[0].size < length:
        blocks = np.concatenate([blocks, blocks @ transition], axis=1)
        transition = transition @ transition
    response = blocks.reshape(len(blocks), -1)[:, :length]
    # Doubling loses precision when roots are clustered. Spot-check for those few rows and recompute them term by term.
    max_error = np.abs(
        np.einsum("bk,bkt->bt", m, _lags(_left_pad(response, r + 1), r + 1)[:, :, r::7])
    ).max(axis=1)
    gain = np.vecdot(response, response)
    inexact = (max_error * gain > 1e-7) & (gain < 10 * _MAX_FILTER_GAIN)
    if inexact.any():
        recomputed = response[inexact]
        weights = -m[inexact, :0:-1]
        windows = np.lib.stride_tricks.sliding_window_view(
            recomputed, r, axis=1
        ).swapaxes(0, 1)
        for window, term in zip(windows, recomputed.T[r:], strict=False):
            np.vecdot(weights, window, term)
        response[inexact] = recomputed
    return response


def _left_pad(values, width: int) -> np.ndarray:
    return np.concatenate([np.zeros((len(values), width)), values], axis=1)


def _lags(padded, n_lags: int) -> np.ndarray:
    """Return a view with `values[b, t - k]` at `[b, k, t]` for k < `n_lags`. Input must have `n_lags` leading zeros."""
    row_stride, col_stride = padded.strides
    return np.ndarray(
        (len(padded), n_lags, padded.shape[1] - n_lags),
        float,
        padded,
        n_lags * col_stride,
        (row_stride, -col_stride, col_stride),
    )


def _lagged_products(padded_u, u_lags: int, padded_v, v_lags: int) -> np.ndarray:
    """Sum `u[t - i] * v[t - j]` over t into `[b, i, j]`, as the full cross-correlation minus the terms past the end."""
    u, v = padded_u[:, u_lags:], padded_v[:, v_lags:]
    positive_lags = np.vecdot(_lags(padded_v, v_lags), u[:, None])
    negative_lags = (
        positive_lags
        if padded_u is padded_v
        else np.vecdot(_lags(padded_u, u_lags), v[:, None])
    )
    cross_correlation = np.hstack([positive_lags, negative_lags[:, :0:-1]])
    offsets = np.arange(v_lags) - np.arange(u_lags)[:, None]
    tail_u, tail_v = (
        values.take(-offsets, axis=1) * (offsets > 0) for values in (padded_u, padded_v)
    )
    return cross_correlation.take(offsets, axis=1) - tail_u[:, :, :u_lags].mT @ tail_v


def _precision_logdet(a) -> np.ndarray:
    """Compute the AR precision matrix's log-determinant from partial autocorrelations; NaN if `a` is nonstationary."""
    lags = np.arange(a.shape[1] - 1, 0, -1)
    variance_ratios = []
    for _ in lags:
        variance_ratios.append(1 - a[:, -1:] ** 2)
        a = (a[:, :-1] - a[:, -1:] * a[:, :0:-1]) / variance_ratios[-1]
    unexplained = np.hstack(variance_ratios)
    is_stationary = unexplained.cumprod(axis=1).min(axis=1) > 1 / _MAX_FILTER_GAIN
    return np.where(is_stationary, (lags * np.log(unexplained)).sum(axis=1), np.nan)


def _make_invertible(m) -> np.ndarray:
    """Reflect non-invertible MA roots across the unit circle, which leaves the likelihood unchanged."""
    for row in np.flatnonzero(np.isnan(_precision_logdet(m))):
        roots = np.roots(m[row])
        m[row] = np.poly(np.where(np.abs(roots) > 1, 1 / roots.conj(), roots)).real
    return m
