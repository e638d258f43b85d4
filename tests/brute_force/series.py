import math
from collections import defaultdict
from decimal import Decimal, localcontext

import numpy as np

from tests.helpers import read_table_rows


def read_series(folder):
    """Each series as its days and its rates."""
    rates = defaultdict(dict)
    for row in read_table_rows(folder, "rate_series"):
        if (row["rate"] or 0) > 0:
            rates[row["series_id"]][row["rate_date"]] = row["rate"]
    return {
        key: (sorted(days), np.array([days[day] for day in sorted(days)]))
        for key, days in rates.items()
    }


def levels_and_returns(rates):
    levels = np.array([math.fsum(rates[i : i + 7]) / 7 for i in range(len(rates) - 6)])
    return {"level": levels, "return": np.log(levels[1:] / levels[:-1])}


def read_eligible_returns(folder):
    returns = {
        key: levels_and_returns(rates)["return"]
        for key, (_, rates) in read_series(folder).items()
    }
    return {key: x for key, x in returns.items() if len(x) >= 100 and np.ptp(x) > 0}


def autocorrelations(x, max_lag):
    d = x - x.mean()
    return np.array([d[lag:] @ d[: len(d) - lag] for lag in range(max_lag + 1)]) / (
        d @ d
    )


def partial_autocorrelations(x, max_lag):
    if max_lag < 1 or np.ptp(x) == 0:
        return [None] * max_lag
    r = autocorrelations(x, max_lag)
    lags = np.arange(max_lag)
    matrix = r[abs(lags[:, None] - lags)]
    return [np.linalg.solve(matrix[:k, :k], r[1 : k + 1])[-1] for k in lags + 1]


def regress(y, design):
    """Coefficients and residuals, or nothing if the regressors are collinear."""
    coefficients, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-13)
    return (
        (coefficients, y - design @ coefficients)
        if rank == design.shape[1]
        else (None, None)
    )


def lag_matrix(x, count):
    return np.array(
        [[x[t - lag] for lag in range(1, count + 1)] for t in range(count, len(x))]
    )


def bartlett_long_run_variance(e, lags):
    return (
        e @ e
        + 2 * sum((1 - j / (lags + 1)) * (e[j:] @ e[:-j]) for j in range(1, lags + 1))
    ) / len(e)


def adf(x, lags=None):
    lags = max(k for k in range(len(x)) if k**3 <= len(x) - 1) if lags is None else lags
    dx = np.diff(x, prepend=np.nan)
    rows = range(lags + 1, len(x))
    design = np.array(
        [[1, t, x[t - 1], *(dx[t - j] for j in range(1, lags + 1))] for t in rows]
    )
    coefficients, e = regress(dx[rows], design)
    if e is None or e @ e < 1e-18 * (dx[rows] @ dx[rows]):
        return lags, None
    return lags, coefficients[2] / math.sqrt(
        e @ e / (len(e) - lags - 3)
    ) / np.linalg.norm(np.linalg.pinv(design)[2])


def kpss(x):
    lags = int(4 * (len(x) / 100) ** 0.25)
    e = x - x.mean()
    return lags, (
        (e.cumsum() ** 2).sum() / (len(x) ** 2 * bartlett_long_run_variance(e, lags))
        if np.ptp(x)
        else None
    )


def pp(x):
    m = len(x) - 1
    lags = int(4 * (m / 100) ** 0.25)
    design = np.array([[1, t, x[t - 1]] for t in range(1, len(x))])
    coefficients, u = regress(x[1:], design)
    if u is None:
        return lags, None
    correction = (
        m**6
        * (bartlett_long_run_variance(u, lags) - u @ u / m)
        / (24 * np.linalg.det(design.T @ design))
    )
    return lags, m * (coefficients[2] - 1) - correction


def residual_diagnostics(e):
    """Each test's statistic and degrees of freedom."""
    m, z = len(e), (e - e.mean()) / e.std()
    tests = {
        "jarque_bera": (m * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4) / 6, 2)
    }
    for name, values in (("ljung_box", e), ("ljung_box_sq", e**2)):
        r = autocorrelations(values, 20)
        for lags in (10, 15, 20):
            tests[f"{name}_{lags}"] = (
                m * (m + 2) * sum(r[k] ** 2 / (m - k) for k in range(1, lags + 1)),
                lags,
            )
    squares = e**2 / e.var()
    _, rest = regress(
        squares[12:], np.column_stack([np.ones(m - 12), lag_matrix(squares, 12)])
    )
    tests["arch_lm"] = (
        None if rest is None else (m - 12) * (1 - rest.var() / squares[12:].var())
    ), 12
    return tests


def chi_square_tail(statistic, degrees):
    """By the power series of the lower incomplete gamma function."""
    if not statistic:
        return None if statistic is None else 1.0
    half = statistic / 2
    shapes = (degrees / 2 + i for i in range(int(statistic) + 200))
    return 1 - math.fsum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )


def arma_loglik(x, ar, ma, sigma2):
    """By a Kalman filter in sixty digits, which stays exact for nearly deterministic models."""
    size = max(len(ar), len(ma) + 1)
    exact = np.vectorize(Decimal)
    transition = np.eye(size, k=1)
    loading = np.zeros(size)
    transition[: len(ar), 0], loading[: len(ma) + 1] = ar, [1, *ma]
    with localcontext(prec=60):
        power, weights = exact(transition), exact(transition[:, 0])
        covariance = noise = Decimal(sigma2) * np.outer(exact(loading), exact(loading))
        while abs(power).max() > 1e-40:
            covariance, power = covariance + power @ covariance @ power.T, power @ power

        def advance(values):
            return np.multiply.outer(weights, values[0]) + np.concatenate(
                [values[1:], 0 * values[:1]]
            )

        state, total = 0 * weights, 0.0
        for value in exact(x):
            surprise, gain = value - state[0], covariance[0] / covariance[0, 0]
            total -= (
                math.log(2 * math.pi * float(covariance[0, 0]))
                + float(surprise**2 / covariance[0, 0])
            ) / 2
            state = advance(state + gain * surprise)
            covariance = (
                advance(advance(covariance - np.outer(gain, covariance[0])).T) + noise
            )
    return total


def garch_variances(e, omega, alpha, beta):
    h = [np.mean(e**2)]
    for error in e[:-1]:
        h.append(omega + alpha * error**2 + beta * h[-1])
    return np.array(h)


def log_densities(e, omega, alpha, beta):
    h = garch_variances(e, omega, alpha, beta)
    return -(np.log(2 * np.pi * h) + e**2 / h) / 2
