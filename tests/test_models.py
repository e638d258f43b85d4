import math
from datetime import date

import numpy as np
import pytest

from lendscope.functions import arma as search
from tests.brute_force import series as expected
from tests.helpers import write_table

TOLERANCES = {"rel_tol": 1e-6, "abs_tol": 1e-9}


@pytest.fixture(scope="module")
def returns(dirty_dir):
    return expected.read_eligible_returns(dirty_dir)


def create_series_df(spark, *series):
    rows = [
        (series_id, len(values), values.tolist())
        for series_id, values in enumerate(series)
    ]
    return spark.createDataFrame(rows, "series_id int, n bigint, values array<double>")


def compute_residuals(x, fit):
    return x[8:] - fit.mu - expected.lag_matrix(x, 8) @ fit.ar


def assert_local_maximum(loglik, params, steps, tolerance):
    """Assert that no single-parameter step improves `loglik` by more than `tolerance`, skipping None (out of domain)."""
    baseline = loglik(params)
    for delta in np.vstack([np.diag(steps), -np.diag(steps)]):
        perturbed = loglik(params + delta)
        assert perturbed is None or perturbed <= baseline + tolerance


def is_admissible(omega, alpha, beta):
    return omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta < 1


def assert_valid_search(x, fits):
    fits_by_order = {(fit.p, fit.q): fit for fit in fits}
    assert sorted((fit.p, fit.q) for fit in fits) == [
        (p, q) for p in range(11) for q in range(11 - p)
    ]
    assert [fit for fit in fits if fit.best] == [
        min(fits, key=lambda fit: (fit.aic, fit.p + fit.q, fit.p))
    ]
    for (p, q), fit in fits_by_order.items():
        assert (len(fit.ar), len(fit.ma)) == (p, q)
        assert (abs(np.roots([-1, *fit.ar])) < 1).all()
        assert fit.aic == pytest.approx(2 * (p + q + 1) - 2 * fit.loglik)
        assert (
            fit.loglik
            >= max(other.loglik for other in fits if other.p <= p and other.q <= q)
            - 1e-3
        )
        assert fit.loglik == pytest.approx(
            expected.arma_loglik(x, fit.ar, fit.ma, fit.sigma2), abs=1e-3
        )


def test_sharing_ma_filters_reduces_computation_without_changing_loglik(monkeypatch):
    batch = list(np.random.default_rng(3).normal(size=(2, 200)))
    impulse_response = search._impulse_response
    shared_filters = search._shared_filters
    filter_counts = []

    def impulse_response_spy(ma_coeffs, *args):
        filter_counts.append(len(ma_coeffs))
        return impulse_response(ma_coeffs, *args)

    def fit_with_filters(build_filters):
        filter_counts.clear()
        monkeypatch.setattr(search, "_shared_filters", build_filters)
        with np.errstate(all="ignore"):
            return [
                fit[3] for fits in search._fit_orders(batch, 384, 4) for fit in fits
            ], sum(filter_counts)

    monkeypatch.setattr(search, "_impulse_response", impulse_response_spy)
    shared_logliks, shared_count = fit_with_filters(shared_filters)
    unshared_logliks, unshared_count = fit_with_filters(
        lambda ma_coeffs, rows, spectra, n: search._build_ma_filters(
            ma_coeffs, spectra[rows], n[rows]
        )
    )
    assert (
        shared_logliks == pytest.approx(unshared_logliks, rel=1e-9)
        and shared_count < 0.95 * unshared_count
    )
