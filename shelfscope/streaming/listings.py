"""Streaming jobs for the marketplace feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.dates import utc_date
from shelfscope.operators.listings.brands import BrandRules
from shelfscope.operators.listings.cleaning import (
    combine_sources,
    is_valid,
    deduplicate_listings,
    with_segment,
)
from shelfscope.session import run_concurrently, clone_session
from shelfscope.sources.feed import listings_from_feed, rejected_lines
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import LISTING_SCHEMA
from shelfscope.storage.files import join_path
from shelfscope.storage.merge_table import MergeTable
from shelfscope.storage.scratch import store
from shelfscope.streaming.runtime import STREAM_LOAD, StreamConfig

_DAY_AND_SEGMENT = ("scrape_date", "price_segment")
_DAILY_SCHEMA = """
    scrape_date DATE, price_segment STRING, n_sightings BIGINT, mean_price_kzt DOUBLE,
    min_price_kzt DOUBLE, max_price_kzt DOUBLE, batch_no BIGINT"""
# Kept low: the state has four rows per day, and every state partition writes files in every batch.
_DAILY_STATE_PARTITIONS = 4


def start_listing_dedup(
    spark: SparkSession,
    config: StreamConfig,
    rates: ExchangeRates,
    brand_rules: BrandRules,
) -> StreamingQuery:
    """Start a stream that deduplicates the feed into the `listings` table.

    The first valid listing per deduplication key is kept, however late a duplicate arrives.
    Lines without a price or with an invalid listing go to `rejected_lines` with their status.
    """
    table = _listing_table(spark, config.output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings = listings_from_feed(
            batch_df, rates, extras=batch_df.drop("scraped_at").columns
        )
        rejected_folder = config.batch_folder("rejected_lines", batch_id)
        run_concurrently(
            spark,
            lambda: table.merge(brand_rules.fill_in(listings), STREAM_LOAD, batch_id),
            lambda: store(_rejected_rows(batch_df, listings), rejected_folder),
        )

    return config.start(config.read(spark, "listing_feed"), table, process_batch)


def read_unique_listings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the listings written so far by `start_listing_dedup` and add their price segment."""
    return with_segment(_listing_table(spark, output_dir).read())


def start_daily_segment_mix(
    spark: SparkSession, config: StreamConfig, rates: ExchangeRates
) -> StreamingQuery:
    """Start a stream that aggregates valid listing observations by UTC day and price segment.

    The counts and price statistics are upserted into the `daily_segments` table.
    """
    table = _daily_table(spark, config.output_dir)
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(_DAILY_STATE_PARTITIONS)}
    )
    valid_listings = listings_from_feed(
        config.read(session, "listing_feed"), rates
    ).filter(is_valid())
    daily_aggregates = (
        with_segment(valid_listings)
        .withColumn("scrape_date", utc_date("scraped_at"))
        .groupBy(*_DAY_AND_SEGMENT)
        .agg(
            count("*").alias("n_sightings"),
            avg("price_kzt").alias("mean_price_kzt"),
            F.min("price_kzt").alias("min_price_kzt"),
            F.max("price_kzt").alias("max_price_kzt"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.withColumn("batch_no", lit(batch_id))
        if not table.merge(versioned_df, STREAM_LOAD, batch_id):
            # Force evaluation of a replayed batch, since Spark only commits state once it is computed.
            batch_df.write.format("noop").mode("append").save()

    return config.start(daily_aggregates, table, process_batch, mode="update")


def read_daily_segment_mix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily aggregates written so far by `start_daily_segment_mix`."""
    return _daily_table(spark, output_dir).read().drop("batch_no")


def _listing_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, join_path(output_dir, "listings"), LISTING_SCHEMA, _deduplicate_listings
    )


def _deduplicate_listings(listings: DataFrame) -> DataFrame:
    return deduplicate_listings(combine_sources(listings))


def _daily_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark,
        join_path(output_dir, "daily_segments"),
        _DAILY_SCHEMA,
        _latest_daily_aggregates,
    )


def _latest_daily_aggregates(days: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*days.columns), "batch_no")
    return (
        days.groupBy(*_DAY_AND_SEGMENT)
        .agg(latest_row.alias("newest"))
        .select("newest.*")
    )


def _rejected_rows(feed: DataFrame, listings: DataFrame) -> DataFrame:
    invalid_listings = listings.filter(~is_valid())
    invalid_feed_rows = invalid_listings.select(
        *feed.columns, lit("invalid_listing").alias("status")
    )
    return rejected_lines(feed).unionByName(invalid_feed_rows)
