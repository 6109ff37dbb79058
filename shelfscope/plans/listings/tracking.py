"""Jobs that track product prices over time and match products across sources."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.listings import matching, price_history
from shelfscope.operators.listings.cleaning import with_source_rank
from shelfscope.operators.listings.price_index import compute_chained_price_index
from shelfscope.plans.listings.inputs import (
    DATASET_SOURCES,
    DatasetInputs,
    kept_listings,
    read_feed,
    read_rates,
)
from shelfscope.sources import catalog, fx
from shelfscope.sources.feed import listings_from_feed, extract_observations
from shelfscope.sources.listing import LISTING_ID
from shelfscope.sources.tables import read_for_parsing, read_table


def historical_fx_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each feed observation's price at both point-in-time and current exchange rates."""
    snapshots = read_table(spark, input_dir, "fx_snapshots")
    return price_history.convert_prices_as_of(
        extract_observations(read_feed(spark, input_dir)),
        fx.valid_snapshots(snapshots),
        fx.current_rates(snapshots),
    )


def price_change_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse each feed product's observations into periods of constant price."""
    return price_history.build_price_periods(
        extract_observations(read_feed(spark, input_dir))
    )


def category_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a monthly like-for-like price index per category to detect price wars."""
    return compute_chained_price_index(
        extract_observations(read_feed(spark, input_dir))
    )


def cross_source_price_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the spread between the latest prices of products matched by name across sources."""
    rates = read_rates(spark, input_dir)
    feed = read_feed(spark, input_dir)
    responses = read_for_parsing(spark, input_dir, "catalog_responses")
    apis = [catalog.CATEGORY_API, catalog.PAGED_API, catalog.FLAT_API]
    api_listings = catalog.listings_from_catalog(responses, rates, apis)
    return matching.compute_price_gaps(
        listings_from_feed(feed, rates).unionByName(api_listings)
    )


def product_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group retitled and relisted offers that refer to the same product."""
    return matching.find_identity_groups(
        DatasetInputs.read(spark, input_dir).combined()
    )


def similar_title_groups(
    spark: SparkSession,
    input_dir: str,
    threshold: float = matching.TITLE_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Group the deduplicated listings by title similarity."""
    listings = kept_listings(spark, input_dir, *LISTING_ID, "brand", "product_name")
    return matching.group_similar_titles(
        with_source_rank(listings, DATASET_SOURCES), threshold
    )
