"""Compare unit-root tests, model fits and forecasts with their reference implementations."""

import calendar
from collections import defaultdict
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pytest

from shelfscope.plans.series import analysis
from shelfscope.plans.series.study import trend_study
from shelfscope.plans.statements import build_query
from tests.series import textbook
from tests.support import awkward
from tests.support.compare import assert_same_rows, records, rows, run_sql
from tests.support.inputs import request as series_request
from tests.support.inputs import weekly_points, write_inputs

HARD_SERIES = [
    list(range(30)),
    [0] * 25 + [100],
    [100] + [0] * 25,
    [0] * 18 + [1, 100],
    [0] * 10 + [7] + [0] * 30,
    [5, 1, 4, 4],
    [3, 9, 1],
    [(n * n * n) % 89 + n * n for n in range(60)],
    [n**4 + (n * n * n) % 7 for n in range(40)],
]


class History(NamedTuple):
    dates: list[date]
    values: list[float]


@pytest.fixture(scope="module", params=["hard", "sample"])
def inputs(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    cases = list(enumerate(HARD_SERIES, start=100))
    return write_inputs(
        tmp_path_factory.mktemp("series"),
        trend_requests=awkward.REQUESTS
        + [series_request(series_id) for series_id, _ in cases],
        interest_points=awkward.POINTS
        + [p for case in cases for p in weekly_points(*case)],
    )


@pytest.fixture(scope="module")
def histories(inputs):
    history_by_id = defaultdict(lambda: History([], []))
    for row in run_sql(
        f"{build_query('series_differences')} ORDER BY t", inputs
    ).to_pylist():
        history_by_id[row["series_id"]].dates.append(row["period_date"])
        history_by_id[row["series_id"]].values.append(row["interest"])
    return dict(history_by_id)


def _can_be_fitted(values):
    return len(values) >= 8 and len(set(values)) > 1


def test_adf_matches_reference_implementation(spark, inputs, histories):
    expected = [
        (key, len(values), *textbook.adf(values))
        for key, (_, values) in histories.items()
    ]
    assert_same_rows(rows(analysis.adf_test(spark, inputs)), expected, tolerance=1e-6)

    expected_flags = [
        (key, n and stat < textbook.critical_5(n)) for key, *_, n, stat in expected
    ]
    report_df = analysis.stationarity_report(spark, inputs)
    assert_same_rows(rows(report_df, "series_id", "stationary"), expected_flags)
    assert all(
        len({value is None for value in row[1:]}) == 1 for row in rows(report_df)
    )


def test_differencing_stops_when_stationary_or_untestable(spark, inputs, histories):
    def find_order(values):
        for d in range(3):
            lags, nobs, statistic = textbook.adf(np.diff(values, d))
            if statistic is None:
                return d, "untestable", None, None
            if statistic < textbook.critical_5(nobs):
                return d, "stationary", statistic, lags
        return d, "not_stationary", statistic, lags

    expected = [(key, *find_order(values)) for key, (_, values) in histories.items()]
    assert_same_rows(
        rows(analysis.differencing_order(spark, inputs)), expected, tolerance=1e-6
    )


def test_arima_likelihood_matches_or_exceeds_grid_search(spark, inputs, histories):
    fits = rows(analysis.arima_fit(spark, inputs))
    eligible = sorted(
        key for key, (_, values) in histories.items() if _can_be_fitted(values)
    )
    assert [fit[0] for fit in fits] == eligible
    for key, n_values, phi, theta, sigma2, *flags in fits:
        values = histories[key].values
        assert textbook.is_best_fit(values, phi, theta)
        assert sigma2 == pytest.approx(
            textbook.likelihood(values, phi, theta)[1], rel=1e-9
        )
        assert [n_values, *flags] == [len(values), abs(phi) < 1, abs(theta) < 1]


def test_forecasts_match_state_space_recursion(spark, inputs, histories):
    requests = run_sql("SELECT * FROM trend_requests", inputs).to_pylist()
    monthly_ids = {row["series_id"] for row in requests if row["freq"][0] in "Mm"}

    def get_forecast_date(key, h):
        last_date = histories[key].dates[-1]
        year, month = divmod(12 * last_date.year + last_date.month - 1 + h, 12)
        month_end = date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        return month_end if key in monthly_ids else last_date + timedelta(weeks=h)

    expected = [
        (key, h, get_forecast_date(key, h), *step, phi, theta, sigma2)
        for key, _, phi, theta, sigma2, *_ in rows(analysis.arima_fit(spark, inputs))
        for h, step in enumerate(
            textbook.forecast(histories[key].values, phi, theta), start=1
        )
    ]
    assert_same_rows(
        rows(analysis.interest_forecast(spark, inputs)), expected, tolerance=1e-7
    )

    chart_df = analysis.history_with_forecast(spark, inputs)
    history_rows = rows(analysis.interest_series(spark, inputs))
    assert_same_rows(
        rows(chart_df),
        [
            (key, "history", day, value, *[None] * 5)
            for key, day, value, _ in history_rows
        ]
        + [
            (key, "forecast", day, None, *estimates)
            for key, _, day, *estimates, _ in expected
        ],
        tolerance=1e-7,
    )


def test_backtest_forecasts_held_out_values_from_training_window(
    spark, inputs, histories
):
    results = records(analysis.forecast_backtest(spark, inputs))
    eligible = sorted(
        key for key, (_, values) in histories.items() if _can_be_fitted(values[:-10])
    )
    expected_steps = [(key, h) for key in eligible for h in range(1, 11)]
    assert [(row["series_id"], row["h"]) for row in results] == expected_steps
    for row in results:
        dates, values = histories[row["series_id"]]
        train, test_index = values[:-10], row["h"] - 11
        assert row["h"] > 1 or textbook.is_best_fit(train, row["phi"], row["theta"])
        step = textbook.forecast(train, row["phi"], row["theta"])[test_index]
        assert (row["forecast"], row["lower"], row["upper"]) == pytest.approx(step)
        assert (row["period_date"], row["actual"]) == (
            dates[test_index],
            values[test_index],
        )
        assert (row["naive"], row["naive_error"]) == (
            train[-1],
            row["actual"] - train[-1],
        )
        assert row["error"] == row["actual"] - row["forecast"]
        assert row["covered"] == (row["lower"] <= row["actual"] <= row["upper"])


def test_trend_study_matches_individual_analyses(spark, inputs, histories, output_dir):
    def collect_by_id(df, *columns):
        return {key: metrics for key, *metrics in rows(df, "series_id", *columns)}

    acf = collect_by_id(
        analysis.series_autocorrelation(spark, inputs).filter("lag = 1"), "acf"
    )
    report_df = analysis.stationarity_report(spark, inputs)
    adf = collect_by_id(report_df, "adf_stat", "p_value", "lags_used", "nobs")
    last_step_df = analysis.interest_forecast(spark, inputs).filter("h = 10")
    forecasts = collect_by_id(
        last_step_df, "period_date", "phi", "theta", "forecast", "lower", "upper"
    )

    expected = []
    for export in run_sql(build_query("series_export"), inputs).to_pylist():
        key = export["series_id"]
        values = histories[key].values if key in histories else []
        checks = {
            "empty": not values,
            "short": len(values) < 8,
            "constant": len(set(values)) < 2,
        }
        status = next((name for name, applies in checks.items() if applies), "ok")
        metrics = (
            [*acf[key], *adf[key], *forecasts[key]] if status == "ok" else [None] * 11
        )
        expected.append(
            (key, export["file_name"], status, export["n_rows"], len(values), *metrics)
        )
    assert_same_rows(rows(trend_study(spark, inputs, output_dir)), expected)

    empty_series = rows(spark.read.parquet(f"{output_dir}/empty_series"), "series_id")
    assert empty_series == sorted(
        (key,) for key, _, status, *_ in expected if status == "empty"
    )
