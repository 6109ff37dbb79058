"""Unit-root tests for checking stationarity and selecting the differencing order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    pandas_udf,
    regr_intercept,
    regr_slope,
    regr_sxx,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shelfscope.functions.distributions import (
    CRITICAL_VALUE_SURFACES,
    normal_cdf,
    unit_root_critical_value,
    unit_root_quantile,
)
from shelfscope.operators.series import solvers
from shelfscope.operators.series.resampling import differences

MAX_DIFFERENCES = 2
SIGNIFICANCE_LEVEL_PCT = 5


def run_dickey_fuller(periods: DataFrame) -> DataFrame:
    """Run the Dickey-Fuller test: regress first differences on a constant and the lagged level.

    The results are null if a series is too short, has a constant lagged level, or fits exactly.
    """
    level = col("previous")
    diff = col("difference")
    window = Window.partitionBy("series_id")
    slope, intercept = (
        fit(diff, level).over(window) for fit in (regr_slope, regr_intercept)
    )
    # Sum squared residuals directly: subtracting large sums is too imprecise to detect exact fits.
    fits = (
        differences(periods)
        .withColumns({"slope": slope, "residual": diff - intercept - slope * level})
        .groupBy("series_id")
        .agg(
            count(diff).alias("nobs"),
            F.max("slope").alias("slope"),
            F.sum(col("residual") ** 2).alias("residual_squares"),
            regr_sxx(diff, level).alias("level_squares"),
            (F.min(level) < F.max(level)).alias("level_varies"),
        )
    )
    is_defined = (
        (fits.nobs + 1 >= solvers.MIN_VALUES_TO_TEST)
        & fits.level_varies
        & (fits.residual_squares >= solvers.MIN_RESIDUAL_SQUARES)
    )
    variance = try_divide(fits.residual_squares, (fits.nobs - 2) * fits.level_squares)
    return fits.select(
        "series_id",
        "nobs",
        when(is_defined, fits.slope).alias("slope"),
        when(is_defined, sqrt(variance)).alias("std_error"),
    ).withColumn("df_stat", col("slope") / col("std_error"))


def run_augmented_dickey_fuller(vectors: DataFrame) -> DataFrame:
    """Add `n_values` and the ADF results `lags_used` (selected by AIC), `nobs` and `adf_stat`.

    The ADF results are null if a series is too short, or a regression is singular or fits exactly.
    """
    n_values = size("values").cast("long")
    with_adf = vectors.withColumns(
        {"n_values": n_values, "adf": _augmented_test("values")}
    )
    return with_adf.select("*", "adf.*").drop("adf")


def evaluate_stationarity(adf_results: DataFrame) -> DataFrame:
    """Return each ADF result with its p-value, critical values and `stationary` flag at 5%."""
    statistic, nobs = col("adf_stat"), col("nobs")
    critical = {
        level: unit_root_critical_value(level, nobs)
        for level in CRITICAL_VALUE_SURFACES
    }
    return adf_results.withColumn("z", unit_root_quantile(statistic)).select(
        "series_id",
        statistic,
        normal_cdf(col("z")).alias("p_value"),
        "lags_used",
        nobs,
        *(value.alias(f"critical_{level}") for level, value in critical.items()),
        _is_stationary(statistic, nobs).alias("stationary"),
    )


def find_differencing_order(vectors: DataFrame) -> DataFrame:
    """Return each series' differencing order `d`, with the status and ADF result at that order.

    Differencing stops once a series is `stationary` or `untestable`, or else as `not_stationary`
    after two differences. All three orders are tested in one pass to avoid the cost of three.
    """
    orders = vectors.select("series_id", col("values").alias("d0"))
    for d in range(MAX_DIFFERENCES):
        orders = orders.withColumn(f"d{d + 1}", _first_differences(col(f"d{d}")))
    adf_results = orders.withColumns(
        {name: _augmented_test(name) for name in orders.columns[1:]}
    )
    first_outcome = coalesce(*map(_outcome_at_order, range(MAX_DIFFERENCES + 1)))
    return adf_results.withColumn("stop", first_outcome).select("series_id", "stop.*")


def _augmented_test(values_col: str) -> Column:
    return pandas_udf(solvers.adf_tests, solvers.ADF_FIELDS)(values_col)


def _is_stationary(statistic: Column, nobs: Column) -> Column:
    return statistic < unit_root_critical_value(SIGNIFICANCE_LEVEL_PCT, nobs)


def _outcome_at_order(d: int) -> Column:
    """Return the outcome struct if differencing stops at order `d`, otherwise null."""
    adf_result = col(f"d{d}")
    status = (
        when(_is_stationary(adf_result.adf_stat, adf_result.nobs), "stationary")
        .when(adf_result.adf_stat.isNull(), "untestable")
        .otherwise("not_stationary" if d == MAX_DIFFERENCES else None)
    )
    result_fields = [adf_result[name].alias(name) for name in ("adf_stat", "lags_used")]
    outcome = struct(lit(d).alias("d"), status.alias("status"), *result_fields)
    return when(status.isNotNull(), outcome)


def _first_differences(values: Column) -> Column:
    tail = F.slice(values, 2, size(values))
    return transform(tail, lambda value, index: value - get(values, index))
