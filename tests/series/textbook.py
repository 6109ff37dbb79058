"""Unoptimized, single-series reference implementations of the time-series statistics."""

import math
from collections.abc import Sequence

import numpy as np

GRID = np.arange(-19, 20) * 0.05


def adf(values: Sequence[float]) -> tuple[int | None, int | None, float | None]:
    """Return the ADF lags, observation count and statistic, using one regression per lag order."""
    y = np.asarray(values, dtype=float)
    n = len(values)
    if n < 4:
        return None, None, None

    def fit_ols(lags: int, start: int) -> tuple[float, float] | None:
        x = np.array(
            [[1, y[t - 1], *np.diff(y[t - lags - 1 : t])] for t in range(start, n)]
        )
        target = y[start:] - y[start - 1 : -1]
        x_pinv = np.linalg.pinv(x)
        rss = float(np.sum((target - x @ x_pinv @ target) ** 2))
        if np.linalg.matrix_rank(x) < lags + 2 or rss < 1e-9:
            return None
        variance = rss / (len(x) - lags - 2) * (x_pinv[1] @ x_pinv[1])
        return rss, float(x_pinv[1] @ target / math.sqrt(variance))

    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    fits = [fit_ols(lags, max_lag + 1) for lags in range(max_lag + 1)]
    if None in fits:
        return None, None, None
    nobs = n - max_lag - 1
    lags = min(
        range(max_lag + 1), key=lambda p: nobs * math.log(fits[p][0] / nobs) + 2 * p
    )
    return lags, n - 1 - lags, fit_ols(lags, lags + 1)[1]


def critical_5(nobs: int) -> float:
    """Return the 5% critical value of the ADF statistic."""
    return -2.86154 - 2.8903 / nobs - 4.234 / nobs**2 - 40.040 / nobs**3


def likelihood(values: Sequence[float], phi, theta) -> tuple:
    """Return the loss, noise variance, last prediction error and that error's variance.

    `phi` and `theta` may be scalars or arrays that broadcast to a parameter grid.
    """
    diffs = np.diff(values)
    errors = [diffs[1] - phi * diffs[0] + 0 * theta]
    variances = [1 + theta**2 + 0 * phi]
    for prev_diff, diff in zip(diffs[1:], diffs[2:]):
        errors.append(diff - phi * prev_diff - theta * errors[-1] / variances[-1])
        variances.append(1 + theta**2 - theta**2 / variances[-1])
    sigma2 = np.mean(np.square(errors) / variances, axis=0)
    return (
        sigma2 * np.exp(np.mean(np.log(variances), axis=0)),
        sigma2,
        errors[-1],
        variances[-1],
    )


def is_best_fit(values: Sequence[float], phi: float, theta: float) -> bool:
    """Return True if no (phi, theta) pair on the search grid has a lower loss."""
    min_grid_loss = likelihood(values, GRID[:, None], GRID[None, :])[0].min()
    return likelihood(values, phi, theta)[0] <= min_grid_loss + 1e-9


def forecast(
    values: Sequence[float], phi: float, theta: float
) -> list[tuple[float, float, float]]:
    """Return a 10-step forecast with 95% prediction intervals.

    Each step propagates the state (level, difference, innovation) and its covariance.
    """
    _, sigma2, error, variance = likelihood(values, phi, theta)
    transition = np.array([[1, phi, theta], [0, phi, theta], [0, 0, 0]])
    state = np.array([values[-1], values[-1] - values[-2], error / variance])
    covariance = np.diag([0, 0, 1 - 1 / variance])
    forecasts = []
    for _ in range(10):
        state = transition @ state
        covariance = transition @ covariance @ transition.T + 1
        margin = 1.959964 * math.sqrt(sigma2 * covariance[0, 0])
        forecasts.append((state[0], state[0] - margin, state[0] + margin))
    return forecasts
