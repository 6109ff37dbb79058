"""Tests for time-series views on small inputs with hand-computed expected results."""

from datetime import date
from math import sqrt

from shelfscope.plans.series import analysis
from tests.support.compare import assert_same_rows, rows
from tests.support.inputs import parse_utc, point, request, weekly_points


def test_monthly_resampling_averages_latest_revisions_and_fills_gaps(
    spark, make_inputs
):
    revised_at = parse_utc("2025-09-01")
    points = [
        point(1, "2023-12-31", 99),
        *(point(1, "2024-01-07", 90), point(1, "2024-01-07", 10, revised_at)),
        *(
            point(1, "2024-01-14", 20),
            point(1, "2024-01-14", 25),
            point(1, "2024-01-14", None),
        ),
        *(point(1, "2024-03-03", 50), point(1, "2024-03-03", None, revised_at)),
        *(
            point(2, "2024-01-07", 5),
            point(2, "2024-03-03", None),
            point(9, "2024-01-07", 1),
        ),
    ]
    requests = [
        request(1, "monthly", start_date=date(2024, 1, 1)),
        request(2),
        request(3),
    ]
    inputs = make_inputs(trend_requests=requests, interest_points=points)
    assert_same_rows(
        rows(analysis.interest_series(spark, inputs)),
        [
            (1, date(2024, 1, 31), 17.5, 2),
            (1, date(2024, 2, 29), None, 0),
            (1, date(2024, 3, 31), None, 0),
            (2, date(2024, 1, 7), 5.0, 1),
            (2, date(2024, 3, 3), None, 0),
        ],
    )


def test_autocorrelation_skips_nulls_and_confidence_band_widens_with_lag(
    spark, make_inputs
):
    points = weekly_points(1, [1, 2, None, 3, 4]) + weekly_points(2, [7, 7])
    inputs = make_inputs(
        trend_requests=[request(1), request(2)], interest_points=points
    )
    # Deviations from the mean are -1.5, -0.5, 0.5 and 1.5, so the sum of squares is 5.
    assert_same_rows(
        rows(analysis.series_autocorrelation(spark, inputs)),
        [
            (1, 0, 1.0, 0.0),
            (1, 1, 0.25, 1.959964 * sqrt(1 / 4)),
            (1, 2, -0.3, 1.959964 * sqrt(1.125 / 4)),
            (1, 3, -0.45, 1.959964 * sqrt(1.305 / 4)),
            (2, 0, None, None),
            (2, 1, None, None),
        ],
    )


def test_max_lag_is_36_only_for_uppercase_m_frequency(spark, make_inputs):
    requests = [request(1, "M"), request(2, "m"), request(3, "W")]
    dates = [
        f"{year}-{month:02d}-01" for year in range(2010, 2015) for month in range(1, 13)
    ]
    points = [
        point(series_id, day, i)
        for series_id in (1, 2, 3)
        for i, day in enumerate(dates)
    ]
    inputs = make_inputs(trend_requests=requests, interest_points=points)
    max_lag_df = (
        analysis.series_autocorrelation(spark, inputs).groupBy("series_id").max("lag")
    )
    assert rows(max_lag_df) == [(1, 36), (2, 52), (3, 52)]


def test_dickey_fuller_matches_hand_computed_statistics(spark, make_inputs):
    series = {1: [1, 3, 2, 4], 2: [1, 5, 2], 3: [1, 2, 3, 4], 4: [5, 5, 5, 9]}
    points = [
        p
        for series_id, values in series.items()
        for p in weekly_points(series_id, values)
    ]
    inputs = make_inputs(
        trend_requests=list(map(request, series)), interest_points=points
    )
    # Regressing diffs 2, -1, 2 on levels 1, 3, 2 gives slope -3/2, RSS 3/2 and 1 degree of freedom.
    assert_same_rows(
        rows(analysis.dickey_fuller_test(spark, inputs)),
        [
            (1, 3, -1.5, sqrt(0.75), -sqrt(3)),
            (2, 2, None, None, None),
            (3, 3, None, None, None),
            (4, 3, None, None, None),
        ],
    )
