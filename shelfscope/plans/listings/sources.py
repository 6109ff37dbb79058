"""Per-source jobs for validating a price source before it is added to the dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.plans.listings.inputs import read_brand_rules, read_feed, read_rates
from shelfscope.plans.outputs import resolve_output_folder, quarantine_rows
from shelfscope.session import run_concurrently
from shelfscope.sources import catalog, feed, fx, store_pages
from shelfscope.sources.tables import read_for_parsing, read_table
from shelfscope.storage.scratch import materialize


def fx_current_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current exchange rates used for conversion, one row per currency."""
    return fx.current_rate_table(read_table(spark, input_dir, "fx_snapshots"))


def feed_value_parsing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each feed line's numeric fields; also write unpriced lines to `rejected_lines`."""
    lines = read_feed(spark, input_dir)
    quarantine_rows(
        feed.rejected_lines(lines),
        resolve_output_folder(spark, output_dir),
        "rejected_lines",
    )
    return feed.parse_feed(lines).drop(*lines.columns[1:])


def brand_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the brand from each feed line's name, along with the matching rule number."""
    lines = read_feed(spark, input_dir)
    branded = read_brand_rules(spark, input_dir).with_brand(lines, "name")
    return branded.select("row_id", "brand", "rule_no")


def feed_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each feed line that has a price to a branded listing priced in KZT."""
    lines = read_feed(spark, input_dir)
    rates = read_rates(spark, input_dir)
    brand_rules = read_brand_rules(spark, input_dir)
    return brand_rules.fill_in(feed.listings_from_feed(lines, rates)).drop("title")


def category_api_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load category API listings; quarantine invalid responses in `failed_calls`."""
    listings = _load_api_listings(catalog.CATEGORY_API, spark, input_dir, output_dir)
    return read_brand_rules(spark, input_dir).fill_in(listings).drop("title")


def paged_api_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load paged API electronics listings; quarantine invalid responses in `failed_calls`."""
    return _load_api_listings(catalog.PAGED_API, spark, input_dir, output_dir).drop(
        "title"
    )


def flat_api_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load flat API electronics listings; quarantine invalid responses in `failed_calls`."""
    listings = _load_api_listings(catalog.FLAT_API, spark, input_dir, output_dir)
    return read_brand_rules(spark, input_dir).fill_in(listings).drop("title")


def store_page_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each fetched store page's visible text, which price patterns are matched against."""
    pages = read_for_parsing(spark, input_dir, "store_pages")
    return store_pages.extract_page_texts(pages).select("fetch_id", "url", "page_text")


def store_page_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one listing per watched product and fetch where a price was found.

    Quarantines failed fetches in `failed_calls` and products without a price in `missing_prices`.
    """
    rates = read_rates(spark, input_dir)
    pages = read_for_parsing(spark, input_dir, "store_pages")
    watched_products = read_table(spark, input_dir, "watched_products")
    checks = materialize(
        store_pages.price_checks(pages, watched_products), "price-checks"
    )
    folder = resolve_output_folder(spark, output_dir)
    run_concurrently(
        spark,
        lambda: quarantine_rows(
            store_pages.failed_fetches(pages, checks), folder, "failed_calls"
        ),
        lambda: quarantine_rows(
            store_pages.missing_prices(checks), folder, "missing_prices"
        ),
    )
    return store_pages.listings_from_price_checks(checks, rates).drop("title")


def watched_price_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the price match rate per watched product to identify broken patterns."""
    pages = read_for_parsing(spark, input_dir, "store_pages")
    return store_pages.watch_coverage(
        pages, read_table(spark, input_dir, "watched_products")
    )


def _load_api_listings(
    api: str, spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    rates = read_rates(spark, input_dir)
    responses = read_table(spark, input_dir, "catalog_responses").filter(
        col("api") == api
    )
    failed_calls = catalog.failed_catalog_calls(responses)
    quarantine_rows(
        failed_calls, resolve_output_folder(spark, output_dir), "failed_calls"
    )
    return catalog.listings_from_catalog(responses, rates, [api])
