"""Sentiment and rating aggregates by month, competitor and source, and their trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    lag,
    regr_slope,
    stddev_samp,
    substring,
    try_divide,
    when,
)

from shelfscope.functions.labels import LABELS
from shelfscope.functions.numbers import zero_if_tiny
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.sources.review_files import UNKNOWN

COUNT_COLUMNS = ("n_reviews", *(f"n_{label}" for label in LABELS))
SHARE_COLUMNS = tuple(f"share_{label}" for label in LABELS)
# Tallies contain only additive measures, so they can be summed across groups or batches.
TALLY_COLUMNS = (*COUNT_COLUMNS, "n_rated", "rating_sum")
TALLY_SCHEMA = ", ".join(
    [*(f"{name} BIGINT" for name in TALLY_COLUMNS[:-1]), "rating_sum DOUBLE"]
)
DASHBOARD_FILTERS = ("competitor", "source", "month")

_CHANGE_TOLERANCE = 1e-9
_SPREAD_TOLERANCE = 1e-12


def tally(scored: DataFrame, *keys: str) -> DataFrame:
    """Count reviews, sentiments and ratings, and sum ratings, per key. Null keys are excluded."""
    totals = scored.groupBy(*keys).agg(
        count("*").alias("n_reviews"),
        *(count_if(col("sentiment") == label).alias(f"n_{label}") for label in LABELS),
        count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
    )
    return _drop_null_keys(totals, *keys)


def tally_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial `tally` results."""
    return [F.sum(name).alias(name) for name in TALLY_COLUMNS]


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add each sentiment's share and `mean_rating`, which is null without ratings."""
    shares = {
        f"share_{label}": col(f"n_{label}") / col("n_reviews") for label in LABELS
    }
    return totals.withColumns(
        shares | {"mean_rating": try_divide("rating_sum", "n_rated")}
    )


def monthly_shares(scored: DataFrame) -> DataFrame:
    """Compute the count and share of each sentiment per month."""
    return with_ratios(tally(scored, "month")).select(
        "month", *COUNT_COLUMNS, *SHARE_COLUMNS
    )


def monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating per month."""
    monthly_ratings = (
        reviews.filter(col("rating").isNotNull())
        .groupBy("month")
        .agg(count("*").alias("n_rated"), avg("rating").alias("mean_rating"))
    )
    return _drop_null_keys(monthly_ratings, "month")


def build_scorecards(scored: DataFrame) -> DataFrame:
    """Summarize review volume, sentiment mix and mean rating per competitor."""
    return with_ratios(tally(scored, "competitor")).select(
        "competitor", *COUNT_COLUMNS, *SHARE_COLUMNS, "n_rated", "mean_rating"
    )


def build_dashboard_table(scored: DataFrame) -> DataFrame:
    """Compute counts and mean rating per source, competitor and month; null keys become `unknown`."""
    return with_ratios(_tally_at_dashboard_grain(scored)).select(
        "source", "competitor", "month", *COUNT_COLUMNS, "n_rated", "mean_rating"
    )


def build_kpi_cube(scored: DataFrame) -> DataFrame:
    """Compute sentiment shares and mean rating for every combination of the dashboard filters.

    A rolled-up dimension is set to `all`; the `by_` flags distinguish it from an actual value of
    `all`. The cube runs on pre-aggregated rows to avoid expanding each review into eight rows.
    """
    grouping_flags = {f"by_{name}": grouping(name) == 0 for name in DASHBOARD_FILTERS}
    cube = (
        _tally_at_dashboard_grain(scored)
        .cube(*DASHBOARD_FILTERS)
        .agg(
            *(flag.alias(name) for name, flag in grouping_flags.items()),
            *tally_merge_aggregates(),
        )
    )
    return with_ratios(cube.fillna("all")).select(
        *grouping_flags, *DASHBOARD_FILTERS, "n_reviews", *SHARE_COLUMNS, "mean_rating"
    )


def compute_monthly_drift(scored: DataFrame) -> DataFrame:
    """Compute month-over-month changes per competitor, with two warning flags.

    `worsening` flags a higher negative share, and `reputation_risk` a lower rating combined with
    higher volume. If the previous calendar month has no reviews, changes are null and flags false.
    """
    competitor_window = Window.partitionBy("competitor").orderBy("month")
    is_consecutive_month = (
        _month_number() - lag(_month_number()).over(competitor_window) == 1
    )

    def monthly_change(name: str) -> Column:
        return when(is_consecutive_month, col(name) - lag(name).over(competitor_window))

    is_worsening = col("negative_change") > 0
    is_at_risk = (col("rating_change") < 0) & (col("volume_change") > 0)
    return (
        with_ratios(tally(scored, "competitor", "month"))
        .select(
            "competitor",
            "month",
            "n_reviews",
            "share_negative",
            "mean_rating",
            monthly_change("n_reviews").alias("volume_change"),
            zero_if_tiny(monthly_change("share_negative"), _CHANGE_TOLERANCE).alias(
                "negative_change"
            ),
            zero_if_tiny(monthly_change("mean_rating"), _CHANGE_TOLERANCE).alias(
                "rating_change"
            ),
        )
        .withColumns({"worsening": is_worsening, "reputation_risk": is_at_risk})
        .fillna(False)
    )


def compute_stability(scored: DataFrame) -> DataFrame:
    """Compute each competitor's monthly positive-share volatility and negative-share trend.

    All months with reviews are weighted equally; the trend is a regression slope per calendar month.
    """
    volatility = stddev_samp("share_positive")
    trend = regr_slope("share_negative", _month_number())
    return (
        with_ratios(tally(scored, "competitor", "month"))
        .groupBy("competitor")
        .agg(
            count("*").alias("n_months"),
            F.sum("n_reviews").alias("n_reviews"),
            zero_if_tiny(avg("share_positive"), _SPREAD_TOLERANCE).alias(
                "mean_positive_share"
            ),
            zero_if_tiny(volatility, _SPREAD_TOLERANCE).alias("volatility"),
            zero_if_tiny(trend, _SPREAD_TOLERANCE).alias("negative_trend"),
        )
    )


def _tally_at_dashboard_grain(scored: DataFrame) -> DataFrame:
    return tally(scored.fillna(UNKNOWN, DASHBOARD_FILTERS), *DASHBOARD_FILTERS)


def _drop_null_keys(aggregated: DataFrame, *keys: str) -> DataFrame:
    # Filter after aggregating: predicate pushdown would parse every review's month twice.
    pushdown_barrier = with_computed_columns(
        aggregated, **{key: col(key) for key in keys}
    )
    return pushdown_barrier.dropna(subset=keys).select(aggregated.columns)


def _month_number() -> Column:
    return 12 * substring("month", 1, 4).cast("int") + substring("month", 6, 2).cast(
        "int"
    )
