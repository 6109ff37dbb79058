"""Seasonality of monthly series: period detection, decomposition and seasonal forecasting.

The trend is a centered two-year moving average. The seasonal component is the median detrended
value at each phase of the period, which makes it robust to isolated spikes. The period is selected
by the Bayesian information criterion (BIC); a period of 1 means no seasonality. Months are indexed
by the calendar, so gaps do not shift the seasonal phase.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    greatest,
    inline,
    lit,
    month,
    size,
    transform,
    when,
    year,
    zip_with,
)

from shelfscope.operators.series import forecasting
from shelfscope.storage.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREND_HALF_WINDOW = 12
MAX_PERIOD = 36
MIN_CYCLES = 3

_TOLERANCE = 1e-9
_FIT_SCHEMA = "STRUCT<trend: ARRAY<DOUBLE>, pattern: ARRAY<DOUBLE>>"


def decompose(vectors: DataFrame) -> DataFrame:
    """Decompose each observed month into `trend`, `seasonal` and `remainder`, and add `period`."""
    fitted = vectors.withColumn("fit", _fit_decomposition(col("dates"), col("values")))
    observation = inline(arrays_zip("dates", "values", "fit.trend"))
    months = fitted.select(
        "*", "fit.pattern", observation.alias("period_date", "interest", "trend")
    )
    seasonal = _seasonal_component(col("period_date"))
    components = {
        "trend": col("trend"),
        "seasonal": seasonal,
        "remainder": col("interest") - col("trend") - seasonal,
    }
    cleaned = (
        when(F.abs(x) < _TOLERANCE, 0.0).otherwise(x).alias(name)
        for name, x in components.items()
    )
    return months.select("series_id", "period_date", "interest", _period(), *cleaned)


def forecasts(vectors: DataFrame, horizon: int = forecasting.HORIZON) -> DataFrame:
    """Forecast the deseasonalized series with ARIMA(1,1,1), then add the seasonal component back.

    The prediction intervals ignore uncertainty in the seasonal component.
    """
    adjusted = materialize(_deseasonalize(vectors, n_hidden=0), "adjusted-series")
    base_forecasts = forecasting.generate_forecasts(
        forecasting.fit_models(adjusted), horizon
    )
    seasonal = _seasonal_component(col("period_date"))
    return base_forecasts.join(
        adjusted.select("series_id", "pattern"), "series_id"
    ).select(
        "series_id",
        "h",
        "period_date",
        _period(),
        seasonal.alias("seasonal"),
        *((col(name) + seasonal).alias(name) for name in forecasting.INTERVAL_COLUMNS),
    )


def backtest(vectors: DataFrame, horizon: int = forecasting.HORIZON) -> DataFrame:
    """Compute seasonal and non-seasonal forecast errors on each series' last `horizon` values.

    The period and seasonal pattern are also estimated from the training values only.
    """
    vectors = materialize(vectors, "series")
    adjusted = materialize(_deseasonalize(vectors, n_hidden=horizon), "adjusted-series")
    seasonal_errors = forecasting.backtest(adjusted, horizon).select(
        "series_id", "h", col("error").alias("seasonal_error")
    )
    return (
        forecasting.backtest(vectors, horizon)
        .select(
            "series_id", "h", "period_date", "actual", col("error").alias("plain_error")
        )
        .join(seasonal_errors, ["series_id", "h"], "left")
        .join(adjusted.select("series_id", _period()), "series_id")
    )


def fit_season(months: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and best seasonal pattern (indexed by month % period) for ascending `months`."""
    n = len(values)
    prefix_sums = np.append(0, np.cumsum(values))
    start = np.searchsorted(months, months - TREND_HALF_WINDOW)
    end = np.searchsorted(months, months + TREND_HALF_WINDOW, "right")
    trend = (prefix_sums[end] - prefix_sums[start]) / (end - start)
    sort_order = np.argsort(values - trend)
    months, detrended = months[sort_order], (values - trend)[sort_order]

    def compute_phase_medians(period: int) -> np.ndarray:
        phases = months % period
        counts = np.bincount(phases, minlength=period)
        by_phase = np.append(detrended[np.argsort(phases, kind="stable")], 0)
        offsets = np.cumsum(counts) - counts
        middle_sum = (
            by_phase[offsets + (counts - 1) // 2] + by_phase[offsets + counts // 2]
        )
        return np.where(counts > 0, middle_sum / 2, 0)

    def compute_bic(pattern: np.ndarray) -> float:
        mse = np.mean((detrended - pattern[months % len(pattern)]) ** 2)
        return n * np.log(max(mse, _TOLERANCE)) + len(pattern) * np.log(n)

    candidate_periods = range(2, min(MAX_PERIOD, n // MIN_CYCLES) + 1)
    return trend, min(
        [np.zeros(1), *map(compute_phase_medians, candidate_periods)], key=compute_bic
    )


def _fit_decomposition(dates: Column, values: Column) -> Column:
    @arrow_udf(_FIT_SCHEMA)
    def fit(months: pa.Array, values: pa.Array) -> pa.Array:
        arrays = (column.to_numpy(zero_copy_only=False) for column in (months, values))
        fields = [
            pa.array(component, pa.list_(pa.float64()))
            for component in zip(*map(fit_season, *arrays))
        ]
        return pa.StructArray.from_arrays(fields, ["trend", "pattern"])

    return fit(transform(dates, _month_number), values)


def _deseasonalize(vectors: DataFrame, n_hidden: int) -> DataFrame:
    """Subtract the seasonal `pattern`, estimated with the last `n_hidden` values held out."""
    n_train = greatest(size("values") - n_hidden, lit(0))
    fit = _fit_decomposition(
        F.slice("dates", 1, n_train), F.slice("values", 1, n_train)
    )
    adjusted = zip_with(
        "values", "dates", lambda value, date: value - _seasonal_component(date)
    )
    return vectors.withColumn("pattern", fit["pattern"]).withColumn("values", adjusted)


def _month_number(date: Column) -> Column:
    return 12 * year(date) + month(date)


def _seasonal_component(date: Column) -> Column:
    return col("pattern")[_month_number(date) % size("pattern")]


def _period() -> Column:
    return size("pattern").alias("period")
