"""Input readers for the trend analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscope.operators.series.resampling import to_vectors, resample_points
from shelfscope.sources.tables import read_table


def read_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and resample all requested series, without filling missing months."""
    points = read_table(spark, input_dir, "interest_points")
    return resample_points(points, read_table(spark, input_dir, "trend_requests"))


def read_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the requested series as vectors, one row per non-empty series."""
    return to_vectors(read_periods(spark, input_dir))


def read_monthly_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like `read_vectors`, but resample to monthly regardless of the requested frequency."""
    requests = read_table(spark, input_dir, "trend_requests").withColumn(
        "freq", lit("M")
    )
    return to_vectors(
        resample_points(read_table(spark, input_dir, "interest_points"), requests)
    )
