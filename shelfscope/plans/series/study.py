"""Jobs that write the resampled series and their analysis results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from shelfscope.operators.series import forecasting, resampling, stationarity
from shelfscope.operators.series.autocorrelation import compute_autocorrelations
from shelfscope.plans.outputs import resolve_output_folder, quarantine_rows
from shelfscope.plans.series.analysis import interest_series
from shelfscope.plans.series.inputs import read_periods
from shelfscope.session import run_concurrently
from shelfscope.sources import series_files
from shelfscope.sources.tables import read_table
from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import materialize, store

SERIES_FOLDER = "series"
OVERVIEW_FOLDER = "overview"


def series_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the resampled series to `series`, read them back and return a summary per request.

    Requests that have no rows to export are also listed in `requests_without_data`.
    """
    requests = series_files.with_file_names(
        read_table(spark, input_dir, "trend_requests")
    )
    series = interest_series(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    path = join_path(folder, SERIES_FOLDER)
    series_files.export_series(series, requests, path)

    export_stats = (
        series_files.read_series(spark, path)
        .groupBy("series_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("interest").isNull()).alias("n_gaps"),
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
        )
    )
    file_names = series_files.with_name_clashes(requests).select(
        "series_id", "slug", "file_name", "name_shared"
    )
    index = store(
        file_names.join(export_stats, "series_id", "left").fillna(0),
        join_path(folder, "index"),
    )
    quarantine_rows(index.filter(col("n_rows") == 0), folder, "requests_without_data")
    return index


def read_exported_series(
    spark: SparkSession, output_dir: str, file_name: str
) -> DataFrame:
    """Read the series previously exported to `output_dir` under `file_name`."""
    return series_files.read_series(
        spark, join_path(output_dir, SERIES_FOLDER), file_name
    )


def trend_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample, export, test and forecast every requested series; return one row per request.

    Writes the CSV export `series` and the Parquet tables `autocorrelations`, `stationarity`,
    `history_and_forecast` and `overview`. Series with status `empty`, `short` or `constant` have
    null metrics. Empty series are also listed in `empty_series`.
    """
    requests = series_files.with_file_names(
        read_table(spark, input_dir, "trend_requests")
    )
    series = materialize(
        resampling.fill_missing_months(read_periods(spark, input_dir)), "series"
    )
    vectors = materialize(resampling.to_vectors(series), "vectors")
    folder = resolve_output_folder(spark, output_dir)

    def write_forecasts() -> DataFrame:
        forecasts = forecasting.generate_forecasts(forecasting.fit_models(vectors))
        history_and_forecast = forecasting.union_history_and_forecasts(
            series, forecasts
        )
        return store(history_and_forecast, join_path(folder, "history_and_forecast"))

    adf_results = stationarity.evaluate_stationarity(
        stationarity.run_augmented_dickey_fuller(vectors)
    )
    *results, _ = run_concurrently(
        spark,
        lambda: store(
            compute_autocorrelations(vectors), join_path(folder, "autocorrelations")
        ),
        lambda: store(adf_results, join_path(folder, "stationarity")),
        write_forecasts,
        lambda: series_files.export_series(
            series, requests, join_path(folder, SERIES_FOLDER)
        ),
    )
    overview = _with_status(requests, series).join(
        _summary_metrics(*results), "series_id", "left"
    )
    overview = store(overview, join_path(folder, OVERVIEW_FOLDER))
    empty_series = overview.filter(col("status") == "empty").select(
        "series_id", "file_name"
    )
    quarantine_rows(empty_series, folder, "empty_series")
    return overview


def _with_status(requests: DataFrame, series: DataFrame) -> DataFrame:
    series_stats = series.groupBy("series_id").agg(
        count("*").alias("n_periods"),
        count("interest").alias("n_values"),
        (F.min("interest") == F.max("interest")).alias("is_constant"),
    )
    status = (
        when(col("n_values") == 0, "empty")
        .when(col("n_values") < forecasting.MIN_VALUES_TO_FIT, "short")
        .when(col("is_constant"), "constant")
        .otherwise("ok")
    )
    joined = requests.join(series_stats, "series_id", "left").fillna(0)
    return joined.select(
        "series_id", "file_name", status.alias("status"), "n_periods", "n_values"
    )


def _summary_metrics(
    acf: DataFrame, adf_results: DataFrame, history_and_forecast: DataFrame
) -> DataFrame:
    """Return summary metrics for each series that has a forecast, i.e. those with status `ok`."""
    step = struct(
        col("period_date").alias("forecast_date"),
        "phi",
        "theta",
        *forecasting.INTERVAL_COLUMNS
    )
    last_steps = (
        history_and_forecast.filter(col("kind") == "forecast")
        .groupBy("series_id")
        .agg(F.max(step).alias("step"))
        .select("series_id", "step.*")
    )
    return (
        acf.filter(col("lag") == 1)
        .select("series_id", col("acf").alias("acf_1"))
        .join(
            adf_results.select("series_id", "adf_stat", "p_value", "lags_used", "nobs"),
            "series_id",
        )
        .join(last_steps, "series_id")
    )
