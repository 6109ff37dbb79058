"""The clean price dataset in storage: as CSV for analysts, and as Parquet split by segment."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.functions.prices import SEGMENTS
from shelfscope.sources.listing import LISTING_SCHEMA
from shelfscope.storage.csv_folders import read_csv
from shelfscope.storage.files import replacing_writer, require_finished

DATASET_SCHEMA = f"{LISTING_SCHEMA}, price_outlier_iqr BOOLEAN, price_segment STRING"
# Defaults that reports use for missing values in the dataset.
REPORT_DEFAULTS = {
    "brand": "",
    "category": "unknown",
    "price_segment": SEGMENTS[0],
    "price_outlier_iqr": False,
}


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset from CSV using its schema, filling missing values with defaults."""
    require_finished(spark, path, "price dataset")
    return read_csv(spark, path, DATASET_SCHEMA).fillna(REPORT_DEFAULTS)


def write_by_segment(dataset: DataFrame, path: str) -> None:
    """Write the dataset as Parquet partitioned by price segment, overwriting existing output.

    Listings are skewed toward one segment, so each task writes its own rows of every segment.
    """
    replacing_writer(dataset, path, ["price_segment"]).format("parquet").save()


def read_slice(
    spark: SparkSession,
    path: str,
    segment: str | None = None,
    outlier: bool | None = None,
    source: str | None = None,
    scraped_from: datetime | None = None,
    scraped_before: datetime | None = None,
) -> DataFrame:
    """Read listings written by `write_by_segment`, applying only the filters that are set.

    `segment` prunes partitions, and the other filters are pushed down to the Parquet scan.
    """
    require_finished(spark, path, "price dataset by segment")
    filters = [
        (segment, col("price_segment") == segment),
        (outlier, col("price_outlier_iqr") == outlier),
        (source, col("source") == source),
        (scraped_from, col("scraped_at") >= scraped_from),
        (scraped_before, col("scraped_at") < scraped_before),
    ]
    listings = spark.read.schema(DATASET_SCHEMA).parquet(path)
    for value, condition in filters:
        if value is not None:
            listings = listings.filter(condition)
    return listings
