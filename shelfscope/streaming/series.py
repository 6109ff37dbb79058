"""Streaming job for search-interest points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.series import resampling
from shelfscope.storage.files import join_path
from shelfscope.storage.merge_table import MergeTable
from shelfscope.streaming.runtime import STREAM_LOAD, StreamConfig

_PERIOD_SCHEMA = f"""{resampling.SERIES_SCHEMA}, freq STRING,
    points ARRAY<STRUCT<point_date DATE, fetched_at TIMESTAMP, interest INT>>"""
_POINT_FIELDS = ("point_date", "fetched_at", "interest")


def start_interest_series(
    spark: SparkSession, config: StreamConfig, requests: DataFrame
) -> StreamingQuery:
    """Resample new and revised points for `requests` and upsert them into `periods`.

    A revision must replace its date's value in the monthly mean, so each period stores the latest
    point per date (at most 31). Each micro-batch upserts only the affected periods.
    """
    table = _period_table(spark, config.output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        points = resampling.assign_requested_periods(
            resampling.get_latest_points(batch_df), requests
        )
        single_point_columns = {
            "points": array(struct(*_POINT_FIELDS)),
            "n_points": lit(None),
        }
        table.merge(points.withColumns(single_point_columns), STREAM_LOAD, batch_id)

    return config.start(config.read(spark, "interest_points"), table, process_batch)


def read_interest_series(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the series written so far by `start_interest_series`, including gap-filled months."""
    return _period_table(spark, output_dir).read().select(*resampling.SERIES_COLUMNS)


def _period_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, join_path(output_dir, "periods"), _PERIOD_SCHEMA, _merge_periods
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    points = periods.select(*resampling.PERIOD_KEY, inline("points"))
    latest = resampling.get_latest_points(points, resampling.PERIOD_KEY).repartition(
        "series_id"
    )
    points_agg = collect_list(struct(*_POINT_FIELDS)).alias("points")
    return resampling.fill_missing_months(
        resampling.average_by_period(latest, points_agg)
    )
