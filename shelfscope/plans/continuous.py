"""Streaming job entry points, which are configured from an input folder and await termination.

Each job streams the Parquet files in `landing_dir`, and loads its rates, rules, model or requests
from `input_dir` once at startup. Without `interval` it processes the available files and returns
the stored result. With a trigger interval such as `1 minute`, it polls for new files until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.listings.inputs import read_brand_rules, read_rates
from shelfscope.plans.reviews.inputs import load_model
from shelfscope.sources.tables import read_table
from shelfscope.streaming import listings, reviews, series
from shelfscope.streaming.runtime import FILES_PER_BATCH, StreamConfig


def follow_feed(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Parse, validate and deduplicate feed files as they land."""
    config = StreamConfig(landing_dir, output_dir, files_per_batch, interval)
    rates = read_rates(spark, input_dir)
    brands = read_brand_rules(spark, input_dir)
    listings.start_listing_dedup(spark, config, rates, brands).awaitTermination()
    return listings.read_unique_listings(spark, output_dir)


def follow_daily_segments(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update daily observation counts and prices per segment as feed files land."""
    config = StreamConfig(landing_dir, output_dir, files_per_batch, interval)
    listings.start_daily_segment_mix(
        spark, config, read_rates(spark, input_dir)
    ).awaitTermination()
    return listings.read_daily_segment_mix(spark, output_dir)


def follow_review_responses(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Extract reviews from responses as they land, deduplicating redelivered reviews."""
    config = StreamConfig(landing_dir, output_dir, files_per_batch, interval)
    reviews.start_review_collection(spark, config).awaitTermination()
    return reviews.read_collected_reviews(spark, output_dir)


def follow_reviews(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score review files as they land, and update each competitor's monthly metrics."""
    config = StreamConfig(landing_dir, output_dir, files_per_batch, interval)
    model = load_model(spark, input_dir, model_dir)
    reviews.start_competitor_sentiment(spark, config, model).awaitTermination()
    return reviews.read_competitor_sentiment(spark, output_dir)


def follow_interest_points(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the resampled interest series as new and revised points land."""
    config = StreamConfig(landing_dir, output_dir, files_per_batch, interval)
    requests = read_table(spark, input_dir, "trend_requests")
    series.start_interest_series(spark, config, requests).awaitTermination()
    return series.read_interest_series(spark, output_dir)
