"""The inputs of the branded price dataset, and the short ways from them to its rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators.core.frames import union_all
from shelfscope.operators.listings.brands import BrandRules
from shelfscope.operators.listings.cleaning import (
    compute_fences,
    flag_and_segment,
    with_source_rank,
    deduplicate_listings,
)
from shelfscope.session import run_concurrently
from shelfscope.sources.catalog import CATEGORY_API, FLAT_API, listings_from_catalog
from shelfscope.sources.feed import FEED_SOURCE, listings_from_feed
from shelfscope.sources.fx import ExchangeRates, current_rates
from shelfscope.sources.listing import LISTING_COLUMNS, LISTING_ID
from shelfscope.sources.tables import (
    repartition_if_needed,
    read_for_parsing,
    read_table,
)
from shelfscope.storage.scratch import materialize

DATASET_APIS = (CATEGORY_API, FLAT_API)
DATASET_SOURCES = (FEED_SOURCE, *DATASET_APIS)
QUICK_FEED_LINES = 400
QUICK_CATEGORIES = ("smartphones", "laptops")


@dataclass(frozen=True)
class DatasetInputs:
    """The feed, catalog responses, exchange rates and brand rules for a single run."""

    feed: DataFrame
    responses: DataFrame
    rates: ExchangeRates
    brands: BrandRules

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str, quick: bool = False) -> Self:
        """Read the input tables, failing if there are no valid exchange rates.

        If `quick` is set, read only a small, deterministic sample for smoke testing the build.
        """
        feed, responses, rates, brands = run_concurrently(
            spark,
            lambda: read_feed(spark, input_dir, quick),
            lambda: read_for_parsing(spark, input_dir, "catalog_responses"),
            lambda: read_rates(spark, input_dir),
            lambda: read_brand_rules(spark, input_dir),
        )
        response_filter = col("api").isin(*DATASET_APIS)
        if quick:
            is_quick_category = col("request_category").isin(*QUICK_CATEGORIES)
            response_filter &= is_quick_category | (col("api") == FLAT_API)
        return cls(feed, responses.filter(response_filter), rates, brands)

    def unbranded(self, feed_extras: Sequence[str] = ()) -> DataFrame:
        """Union all listings and add their source rank, with source-provided brands only."""
        source_listings = run_concurrently(
            self.feed.sparkSession,
            lambda: listings_from_feed(self.feed, self.rates, feed_extras),
            lambda: listings_from_catalog(self.responses, self.rates, DATASET_APIS),
        )
        return with_source_rank(union_all(source_listings), DATASET_SOURCES)

    def combined(self, feed_extras: Sequence[str] = ()) -> DataFrame:
        """Return the listings from all sources with brands filled in, before cleaning."""
        return self.brands.fill_in(self.unbranded(feed_extras)).drop("title")

    def kept(self, *columns: str) -> DataFrame:
        """Return the given columns of the deduplicated listings.

        Brand extraction is the most expensive step and most listings are duplicates, so it is
        deferred until after deduplication, except where the deduplication key needs the brand.
        """
        listings = self.brands.fill_in(self.unbranded(), only_where="product_url = ''")
        if "brand" not in columns:
            return deduplicate_listings(listings, columns)
        required_cols = list(dict.fromkeys([*columns, *LISTING_ID, "title"]))
        return self.brands.fill_in(
            deduplicate_listings(listings, required_cols)
        ).select(*columns)


def read_rates(spark: SparkSession, input_dir: str) -> ExchangeRates:
    """Read the current exchange rates from `input_dir`."""
    return current_rates(read_table(spark, input_dir, "fx_snapshots"))


def read_brand_rules(spark: SparkSession, input_dir: str) -> BrandRules:
    """Read the brand rules from `input_dir`."""
    return BrandRules(read_table(spark, input_dir, "brand_rules"))


def read_feed(spark: SparkSession, input_dir: str, quick: bool = False) -> DataFrame:
    """Read the listing feed, limited to the first `QUICK_FEED_LINES` rows if `quick` is set."""
    feed = read_table(spark, input_dir, "listing_feed")
    return (
        feed.orderBy("row_id").limit(QUICK_FEED_LINES)
        if quick
        else repartition_if_needed(feed)
    )


def kept_listings(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Load the given columns of the deduplicated listings, for single-pass reports."""
    return DatasetInputs.read(spark, input_dir).kept(*columns)


def materialize_listings(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Materialize the result of `kept_listings`, for multi-pass reports."""
    return materialize(kept_listings(spark, input_dir, *columns), "listings")


def load_flagged_dataset(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Load the dataset with outlier flags and price segments; defaults to all listing columns."""
    listings = materialize_listings(spark, input_dir, *(columns or LISTING_COLUMNS))
    return flag_and_segment(listings, compute_fences(listings))
