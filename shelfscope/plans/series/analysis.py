"""Jobs that run individual trend analysis steps directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.series import forecasting, resampling, seasons, stationarity
from shelfscope.operators.series.autocorrelation import compute_autocorrelations
from shelfscope.plans.series.inputs import (
    read_monthly_vectors,
    read_periods,
    read_vectors,
)


def interest_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one regular time series per request, resampled to monthly frequency if requested."""
    return resampling.fill_missing_months(read_periods(spark, input_dir)).drop("freq")


def series_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop missing values, index the observations and compute first differences per series."""
    return resampling.differences(read_periods(spark, input_dir))


def series_autocorrelation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' autocorrelations and their 95% significance band."""
    return compute_autocorrelations(read_vectors(spark, input_dir))


def dickey_fuller_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the Dickey-Fuller test on each series as a quick check for a unit root."""
    return stationarity.run_dickey_fuller(read_periods(spark, input_dir))


def adf_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' augmented Dickey-Fuller statistic, selecting the lag order by AIC."""
    adf_results = stationarity.run_augmented_dickey_fuller(
        read_vectors(spark, input_dir)
    )
    return adf_results.select("series_id", "n_values", "lags_used", "nobs", "adf_stat")


def stationarity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each series' ADF test with its p-value, critical values and stationarity result."""
    return stationarity.evaluate_stationarity(adf_test(spark, input_dir))


def differencing_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the differencing order that makes each series stationary; forecasts assume d=1."""
    return stationarity.find_differencing_order(read_vectors(spark, input_dir))


def arima_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate ARIMA(1,1,1) parameters for each non-constant series with enough observations."""
    return forecasting.parameters(
        forecasting.fit_models(read_vectors(spark, input_dir))
    )


def interest_forecast(
    spark: SparkSession, input_dir: str, horizon: int = forecasting.HORIZON
) -> DataFrame:
    """Forecast each series `horizon` periods ahead, with 95% prediction intervals."""
    return forecasting.generate_forecasts(
        forecasting.fit_models(read_vectors(spark, input_dir)), horizon
    )


def history_with_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union each series' history with its forecast, for the forecast chart."""
    return forecasting.union_history_and_forecasts(
        interest_series(spark, input_dir), interest_forecast(spark, input_dir)
    )


def forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the model on each series' last 10 values against a naive last-value baseline."""
    return forecasting.backtest(read_vectors(spark, input_dir))


def interest_seasonality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each monthly series' seasonal period and trend, seasonal and residual components."""
    return seasons.decompose(read_monthly_vectors(spark, input_dir))


def seasonal_forecast(
    spark: SparkSession, input_dir: str, horizon: int = forecasting.HORIZON
) -> DataFrame:
    """Forecast each series `horizon` months ahead, accounting for seasonality."""
    return seasons.forecasts(read_monthly_vectors(spark, input_dir), horizon)


def seasonal_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute forecast errors on each series' last 10 months, with and without seasonality."""
    return seasons.backtest(read_monthly_vectors(spark, input_dir))
