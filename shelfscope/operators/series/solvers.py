"""NumPy solvers for ADF tests and ARIMA fits on batches of series, which SQL cannot express."""

import math
import sys

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_VALUES_TO_TEST = 4
MIN_RESIDUAL_SQUARES = 1e-9
ADF_FIELDS = "lags_used INT, nobs BIGINT, adf_stat DOUBLE"
ARIMA_FIELDS = (
    "phi DOUBLE, theta DOUBLE, sigma2 DOUBLE, last_error DOUBLE, last_variance DOUBLE"
)

# A regressor is collinear if projecting out the earlier ones leaves less than this fraction of
# its norm.
_RANK_TOLERANCE = 1e-10
# Coarse-to-fine grid search for theta. Each stage is (steps on either side of the best value so
# far, step size). Theta and 1/theta have the same likelihood, so searching [-1, 1] is sufficient.
_THETA_SEARCH = ((20, 0.05), (9, 0.005), (9, 0.0005))
_SERIES_PER_BLOCK = 512


def adf_tests(batch: pd.Series) -> pd.DataFrame:
    """Run the augmented Dickey-Fuller test on each array, returning nulls where it is undefined."""
    results = [_run_adf_test(values) or (None, None, None) for values in batch]
    return pd.DataFrame(
        results, columns=["lags_used", "nobs", "adf_stat"], dtype=object
    )


def arima_fits(batch: pd.Series) -> pd.DataFrame:
    """Return the maximum-likelihood ARIMA(1,1,1) parameters and final filter state per array."""
    longest_first = np.argsort([-len(values) for values in batch], kind="stable")
    fits = np.empty((len(batch), 5))
    for start in range(0, len(batch), _SERIES_PER_BLOCK):
        block = longest_first[start : start + _SERIES_PER_BLOCK]
        fits[block] = _fit_block([np.diff(values) for values in batch.iloc[block]])
    return pd.DataFrame(
        fits, columns=["phi", "theta", "sigma2", "last_error", "last_variance"]
    )


def _run_adf_test(values: np.ndarray) -> tuple[int, int, float] | None:
    n = len(values)
    if n < MIN_VALUES_TO_TEST:
        return None
    # Schwert's rule, capped so that the regression with the most lags keeps a degree of freedom.
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    # The candidate models are nested, so one QR decomposition gives every residual sum of squares.
    full_matrix = _build_adf_matrix(values, max_lags)
    r = np.linalg.qr(full_matrix, mode="r")
    rss = np.cumsum(r[:1:-1, -1] ** 2)[::-1]
    is_independent = np.abs(np.diag(r)) > _RANK_TOLERANCE * np.linalg.norm(
        full_matrix, axis=0
    )
    if not is_independent[:-1].all() or rss[-1] < MIN_RESIDUAL_SQUARES:
        return None
    lags = int(np.argmin(len(full_matrix) * np.log(rss) + 2 * np.arange(max_lags + 1)))

    # With the lagged level as the last regressor, its t-statistic follows from R's last two rows.
    best_matrix = _build_adf_matrix(values, lags)[:, [0, *range(2, lags + 2), 1, -1]]
    r = np.linalg.qr(best_matrix, mode="r")
    residual_std = abs(r[-1, -1]) / math.sqrt(len(best_matrix) - lags - 2)
    return lags, len(best_matrix), float(np.sign(r[-2, -2]) * r[-2, -1] / residual_std)


def _build_adf_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Stack a constant, the lagged level, `lags` lagged differences and the target difference."""
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    level = values[lags:-1] - values[lags]
    return np.column_stack([np.ones(len(diffs)), level, diffs[:, 1:], diffs[:, 0]])


def _fit_block(series_diffs: list[np.ndarray]) -> np.ndarray:
    """Run a vectorized fit over a block of differenced series, which must be sorted longest first.

    For a fixed theta the prediction errors are linear in phi, so the best phi has a closed form
    and only theta is searched.
    """
    lengths = np.array([len(diffs) - 1 for diffs in series_diffs])
    padded = np.zeros((lengths[0] + 1, len(series_diffs), 1))
    for index, diffs in enumerate(series_diffs):
        padded[: len(diffs), index, 0] = diffs
    current, previous = padded[1:], padded[:-1]

    theta = np.zeros((len(series_diffs), 1))
    for n_steps, step_size in _THETA_SEARCH:
        # Try the smallest offsets first so that a flat likelihood leaves theta unchanged.
        offsets = np.array(sorted(range(-n_steps, n_steps + 1), key=abs)) * step_size
        candidates = np.clip(np.round(theta + offsets, 6), -1, 1)
        aa, ab, bb, log_variances, *_ = _run_innovations_filter(
            current, previous, lengths, candidates
        )
        phis = np.divide(ab, bb, out=np.zeros_like(ab), where=bb > 0)
        loss = np.maximum(aa - phis * ab, 0) * np.exp(log_variances / lengths[:, None])
        best = loss.argmin(axis=1, keepdims=True)
        phi, theta = (
            np.take_along_axis(values, best, axis=1) for values in (phis, candidates)
        )

    ar_residuals = current - phi * previous
    rss, *_, last_error, last_variance = _run_innovations_filter(
        ar_residuals, previous, lengths, theta
    )
    return np.hstack([phi, theta, rss / lengths[:, None], last_error, last_variance])


def _run_innovations_filter(
    input_a: np.ndarray, input_b: np.ndarray, lengths: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Run the MA(1) innovations filter over two inputs, for every series and candidate theta.

    With a and b the inputs' prediction errors and f their relative variance, returns the sums of
    a*a/f, a*b/f, b*b/f and log(f), then the last b, a and f.
    """
    state = np.zeros((7, *theta.shape))
    state[-1] = np.inf
    for t in range(lengths[0]):
        n_active = np.count_nonzero(lengths > t)
        aa, ab, bb, log_variances, b, a, variance = state[:, :n_active]
        gain = theta[:n_active] / variance
        a[:] = input_a[t, :n_active] - gain * a
        b[:] = input_b[t, :n_active] - gain * b
        variance[:] = 1 + theta[:n_active] * (theta[:n_active] - gain)
        aa += a * a / variance
        ab += a * b / variance
        bb += b * b / variance
        log_variances += np.log(variance)
    return state
