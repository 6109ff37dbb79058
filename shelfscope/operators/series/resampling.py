"""Deduplication and resampling of fetched points into one regular time series per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.window import WindowSpec

PERIOD_KEY = ("series_id", "freq", "period_date")
SERIES_SCHEMA = "series_id BIGINT, period_date DATE, interest DOUBLE, n_points BIGINT"
SERIES_COLUMNS = ("series_id", "period_date", "interest", "n_points")


def is_monthly() -> Column:
    """True for a monthly series, i.e. one whose `freq` starts with `M` or `m`."""
    return substring("freq", 1, 1).isin("M", "m")


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by period date."""
    return Window.partitionBy("series_id").orderBy("period_date")


def get_latest_points(
    points: DataFrame, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Keep the latest fetched point per key and date, even if null; break ties by highest value."""
    return (
        points.groupBy(*keys, "point_date")
        .agg(F.max(struct("fetched_at", "interest")).alias("latest"))
        .select(*keys, "point_date", "latest.*")
    )


def assign_requested_periods(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter points to their request's date range and add `freq` and `period_date`.

    `period_date` is the month end for monthly series and the point's own date otherwise.
    """
    period_date = when(is_monthly(), last_day("point_date")).otherwise(
        col("point_date")
    )
    return (
        points.join(requests, "series_id")
        .filter("point_date >= start_date AND point_date <= end_date")
        .select(*points.columns, "freq", period_date.alias("period_date"))
    )


def average_by_period(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean and count of non-null points per period, plus any `extra_aggs`."""
    return points.groupBy(*PERIOD_KEY).agg(
        avg("interest").alias("interest"),
        count("interest").alias("n_points"),
        *extra_aggs,
    )


def resample_points(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate fetched points and resample them to each request's frequency."""
    # This is the last shuffle: all downstream joins, windows and aggregations are keyed by series.
    latest_points = get_latest_points(points).repartition("series_id")
    return average_by_period(assign_requested_periods(latest_points, requests))


def fill_missing_months(periods: DataFrame) -> DataFrame:
    """Fill gaps in each monthly series with rows that have `n_points` 0 and otherwise null values."""
    months_to_next = months_between(
        lead("period_date").over(series_window()), "period_date"
    )
    n_missing = coalesce(when(is_monthly(), months_to_next.cast("int") - 1), lit(0))
    fill_exprs = dict.fromkeys(periods.drop(*PERIOD_KEY).columns, "NULL")
    fill_exprs |= {
        "period_date": "last_day(add_months(period_date, step))",
        "n_points": "0",
    }
    return (
        periods.withColumn("n_missing", n_missing)
        .withColumn("step", explode(sequence(lit(0), "n_missing")))
        .withColumns(
            {
                name: expr(f"if(step = 0, {name}, {fill})")
                for name, fill in fill_exprs.items()
            }
        )
        .select(periods.columns)
    )


def filter_observed(periods: DataFrame) -> DataFrame:
    """Keep periods with non-null `interest`. Models use only these, so gaps shorten a series."""
    return periods.filter(col("interest").isNotNull())


def differences(periods: DataFrame) -> DataFrame:
    """Return the observed values with their first differences and a 1-based index `t`."""
    previous = lag("interest").over(series_window())
    return filter_observed(periods).select(
        "series_id",
        row_number().over(series_window()).cast("long").alias("t"),
        "period_date",
        "interest",
        previous.alias("previous"),
        (col("interest") - previous).alias("difference"),
        datediff("period_date", lag("period_date").over(series_window())).alias(
            "days_since"
        ),
    )


def to_vectors(periods: DataFrame) -> DataFrame:
    """Collect each series into one row with date-ordered arrays of observed `values` and `dates`."""
    history = sort_array(collect_list(struct("period_date", "interest")))
    return (
        filter_observed(periods)
        .groupBy("series_id", "freq")
        .agg(history.alias("history"))
        .select(
            "series_id",
            "freq",
            col("history.period_date").alias("dates"),
            col("history.interest").alias("values"),
        )
    )


def is_non_constant() -> Column:
    """True for a vector whose `values` are not all equal."""
    return array_min("values") < array_max("values")
