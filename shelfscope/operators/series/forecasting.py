"""ARIMA(1,1,1) without a constant: fitting, forecasting with prediction intervals, and backtesting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_repeat,
    col,
    date_add,
    element_at,
    explode,
    greatest,
    last_day,
    lit,
    pandas_udf,
    sequence,
    size,
    sqrt,
    when,
)

from shelfscope.functions.distributions import Z_95
from shelfscope.operators.core.frames import union_all
from shelfscope.operators.series import solvers
from shelfscope.operators.series.resampling import is_monthly, is_non_constant

HORIZON = 10
MIN_VALUES_TO_FIT = 8
INTERVAL_COLUMNS = ("forecast", "lower", "upper")


def is_fittable() -> Column:
    """True for a non-constant vector with at least `MIN_VALUES_TO_FIT` values."""
    return (size("values") >= MIN_VALUES_TO_FIT) & is_non_constant()


def fit_models(vectors: DataFrame) -> DataFrame:
    """Fit and return the fittable series, adding `phi`, `theta`, `sigma2` and the forecast state.

    The fit maximises the exact Gaussian likelihood conditional on a series' first two values. It
    enforces neither stationarity nor invertibility.
    """
    fit_udf = pandas_udf(solvers.arima_fits, solvers.ARIMA_FIELDS)
    fitted = vectors.where(is_fittable()).withColumn("fit", fit_udf("values"))
    return fitted.select("*", "fit.*").drop("fit")


def parameters(models: DataFrame) -> DataFrame:
    """Return each model's parameters with `stationary` and `invertible` flags."""
    return models.select(
        "series_id",
        size("values").cast("long").alias("n_values"),
        "phi",
        "theta",
        "sigma2",
        (F.abs("phi") < 1).alias("stationary"),
        (F.abs("theta") < 1).alias("invertible"),
    )


def generate_forecasts(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast `horizon` months or weeks past the last observation, with 95% prediction intervals."""
    last_date = element_at("dates", -1)
    h = col("h")
    month_end = last_day(add_months(last_date, h))
    forecast_date = when(is_monthly(), month_end).otherwise(date_add(last_date, 7 * h))
    return _forecast_steps(models, horizon).select(
        "series_id",
        h,
        forecast_date.alias("period_date"),
        *INTERVAL_COLUMNS,
        "phi",
        "theta",
        "sigma2",
    )


def union_history_and_forecasts(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union historical periods with the output of `generate_forecasts`, tagging rows by `kind`."""
    history = series.select(
        "series_id", lit("history").alias("kind"), "period_date", "interest"
    )
    future = forecasts.withColumn("kind", lit("forecast")).drop("h", "sigma2")
    return union_all([history, future])


def backtest(vectors: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Hold out each series' last `horizon` values and forecast them from the preceding values.

    `naive` is a baseline that repeats the last training value; a useful model has a lower error.
    """
    n_train = greatest(size("values") - horizon, lit(0))
    train_vectors = vectors.withColumns(
        {"all_values": col("values"), "values": F.slice("values", 1, n_train)}
    )
    position = size("values") + col("h")
    actual = element_at("all_values", position)
    naive = element_at("values", -1)
    return _forecast_steps(fit_models(train_vectors), horizon).select(
        "series_id",
        "h",
        element_at("dates", position).alias("period_date"),
        actual.alias("actual"),
        naive.alias("naive"),
        (actual - naive).alias("naive_error"),
        "phi",
        "theta",
        *INTERVAL_COLUMNS,
        (actual - col("forecast")).alias("error"),
        actual.between(col("lower"), col("upper")).alias("covered"),
    )


def _forecast_steps(models: DataFrame, horizon: int) -> DataFrame:
    """Compute the closed-form forecast and prediction interval for each model and step `h`."""
    phi = col("phi")
    theta = col("theta")
    h = col("h")
    last_error = col("last_error")
    last_variance = col("last_variance")

    def geometric_sum(steps: Column) -> Column:
        """Return 1 + phi + ... + phi^(steps - 1), a difference's cumulative effect on the level."""
        return aggregate(array_repeat(phi, steps), lit(0.0), lambda acc, x: 1 + x * acc)

    last_value = element_at("values", -1)
    next_diff = (
        phi * (last_value - element_at("values", -2))
        + theta * last_error / last_variance
    )
    future_shock_variance = aggregate(
        sequence(lit(0), h - 1),
        lit(0.0),
        lambda acc, lag: acc + (1 + (phi + theta) * geometric_sum(lag)) ** 2,
    )
    last_shock_variance = theta**2 * (1 - 1 / last_variance) * geometric_sum(h) ** 2
    margin = Z_95 * sqrt(col("sigma2") * (future_shock_variance + last_shock_variance))
    forecast = col("forecast")
    return (
        models.withColumn("h", explode(sequence(lit(1), lit(horizon))))
        .withColumns(
            {"forecast": last_value + geometric_sum(h) * next_diff, "margin": margin}
        )
        .withColumns(
            {"lower": forecast - col("margin"), "upper": forecast + col("margin")}
        )
    )
