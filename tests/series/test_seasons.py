"""Tests that synthetic seasonality is detected and that modeling it improves forecasts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from shelfscope.operators.series.seasons import fit_season
from shelfscope.plans.series import analysis
from tests.support.compare import rows
from tests.support.inputs import point, request, write_inputs

N_MONTHS = 150
PATTERNS = {
    1: [0],
    5: [20, -10, -10, 10, -10],
    12: [-10, -10, -5, 0, 0, -5, -10, 10, 0, -10, 15, 25],
    18: [20] * 6 + [-10] * 12,
}


def _level(period, month):
    return 40 + month / 15 + PATTERNS[period][month % period]


@pytest.fixture(scope="module")
def seasonal_dir(spark, tmp_path_factory):
    noise = np.random.default_rng(2).normal(0, 1.5, N_MONTHS)
    dates = [
        f"{2010 + month // 12}-{month % 12 + 1:02}-01" for month in range(N_MONTHS)
    ]
    points = [
        point(period, dates[month], round(_level(period, month) + noise[month]))
        for period in PATTERNS
        for month in range(N_MONTHS)
        if not 40 <= month < 47
    ]
    tables = {"trend_requests": list(map(request, PATTERNS)), "interest_points": points}
    return write_inputs(tmp_path_factory.mktemp("seasonal"), **tables)


def test_detects_seasonal_periods_despite_missing_months(spark, seasonal_dir):
    periods_df = analysis.interest_seasonality(spark, seasonal_dir).select(
        "series_id", "period"
    )
    assert rows(periods_df.distinct()) == [(period, period) for period in PATTERNS]


def test_single_spike_is_not_detected_as_seasonality():
    values = np.full(72, 10.0)
    values[30] = 100
    assert fit_season(np.arange(72), values)[1].tolist() == [0]


def test_seasonal_backtest_outperforms_baseline_on_seasonal_series(spark, seasonal_dir):
    errors = analysis.seasonal_backtest(spark, seasonal_dir).groupBy(
        "series_id", "period"
    )
    mae_df = errors.agg(
        avg(F.abs("seasonal_error")), avg(F.abs("plain_error")), count("*")
    )
    nonseasonal, *seasonal = rows(mae_df)
    assert nonseasonal == (1, 1, nonseasonal[3], nonseasonal[3], 10)
    assert [row[1] for row in seasonal] == [5, 12, 18]
    assert all(
        seasonal_mae < baseline_mae / 2
        for _, _, seasonal_mae, baseline_mae, _ in seasonal
    )


def test_forecasts_follow_seasonal_pattern(spark, seasonal_dir):
    columns = "series_id", "h", "lower", "forecast", "upper"
    forecasts = rows(analysis.seasonal_forecast(spark, seasonal_dir), *columns)
    assert len(forecasts) == 40
    for period, h, lower, forecast, upper in forecasts:
        assert lower < forecast < upper
        assert forecast == pytest.approx(_level(period, N_MONTHS - 1 + h), abs=8)


@pytest.mark.parametrize(
    "query", [analysis.seasonal_forecast, analysis.seasonal_backtest]
)
def test_handles_short_constant_and_missing_series(
    spark, awkward_dir, empty_dir, query
):
    assert all(h in range(1, 11) for (h,) in rows(query(spark, awkward_dir), "h"))
    assert rows(query(spark, empty_dir)) == []
