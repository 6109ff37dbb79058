"""Autocorrelations with Bartlett's significance band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    first,
    get,
    least,
    lit,
    sequence,
    size,
    sqrt,
    when,
)

from shelfscope.functions.distributions import Z_95
from shelfscope.functions.numbers import zero_if_tiny
from shelfscope.operators.series.resampling import is_non_constant

# Maximum lag: three years of months if `freq` is exactly `M`, otherwise one year of weeks.
MONTHLY_LAGS = 36
OTHER_LAGS = 52
_TOLERANCE = 1e-12


def compute_autocorrelations(vectors: DataFrame) -> DataFrame:
    """Compute the `acf` and its 95% significance band per series and `lag`, starting at lag 0.

    `band` is the half-width around 0. Both `acf` and `band` are null for a constant series.
    """
    n = size("values")
    mean = aggregate("values", lit(0.0), lambda acc, x: acc + x) / n
    max_lag = least(n - 1, when(col("freq") == "M", MONTHLY_LAGS).otherwise(OTHER_LAGS))
    lag, t = col("lag"), col("t")
    product = (get("values", t) - col("mean")) * (get("values", t - lag) - col("mean"))
    # Whole-stage codegen generates and sums the products in one loop without materializing the rows.
    covariances = (
        vectors.withColumns({"n": n, "mean": when(is_non_constant(), mean)})
        .withColumn("lag", explode(sequence(lit(0), max_lag)))
        .withColumn("t", explode(sequence(lag, col("n") - 1)))
        .groupBy("series_id", "n", "lag")
        .agg(F.sum(product).alias("covariance"))
    )

    lag_window = Window.partitionBy("series_id").orderBy("lag")
    preceding_window = lag_window.rowsBetween(Window.unboundedPreceding, -1)
    acf = zero_if_tiny(
        col("covariance") / first("covariance").over(lag_window), _TOLERANCE
    )
    # Bartlett's formula, 1 + 2 * (sum from lag 1), equals 2 * (sum from lag 0) - 1 since acf(0) = 1.
    sum_of_squares = F.sum(col("acf") ** 2).over(preceding_window)
    variance = when(lag > 0, (2 * sum_of_squares - 1) / col("n")).otherwise(0.0)
    band = when(col("acf").isNotNull(), Z_95 * sqrt(variance))
    return covariances.withColumn("acf", acf).select(
        "series_id", "lag", "acf", band.alias("band")
    )
