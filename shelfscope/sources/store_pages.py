"""Extract the prices of watched products from official store pages by pattern matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from shelfscope.functions.pages import extract_first_price, visible_text
from shelfscope.functions.text import stable_id
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.operators.core.skew import two_sided_salted_join
from shelfscope.sources.calls import failed_calls, is_http_ok
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import to_canonical_listings

# Each (fetch, product) pair searches an entire page, so keep the salted join's slices small.
_ROWS_PER_SLICE = 300
_NOT_FOUND = "price_not_found"


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract the visible text of every successful fetch."""
    return pages.filter(is_http_ok()).select(
        "fetch_id", "url", "fetched_at", visible_text("html").alias("page_text")
    )


def price_checks(pages: DataFrame, watched_products: DataFrame) -> DataFrame:
    """Return one row per watched product and successful fetch of its page.

    `price_original` is the price matched by the product's patterns, and `price_found` indicates
    whether it is positive.
    """
    id_columns = "fetch_id", "watch_id"
    pairs = two_sided_salted_join(
        extract_page_texts(pages), watched_products, "url", id_columns, _ROWS_PER_SLICE
    )
    return (
        with_computed_columns(
            pairs, price_original=extract_first_price("page_text", "price_patterns")
        )
        .withColumn("price_found", coalesce(col("price_original") > 0, lit(False)))
        .drop("page_text", "price_patterns")
    )


def listings_from_price_checks(checks: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Build one canonical listing per check that found a price. Store prices are in USD."""
    return to_canonical_listings(
        checks.filter("price_found").withColumn("title", col("product_name")),
        rates.kzt_per_usd,
        origin_id="fetch_id",
        item_no="watch_id",
        product_id=stable_id("LIVE", "url"),
        seller_name=concat("brand", lit(" official store")),
        product_url="url",
        scraped_at="fetched_at",
    )


def missing_prices(checks: DataFrame) -> DataFrame:
    """Return the (watched product, fetch) pairs for which no price was found."""
    return checks.filter(~col("price_found")).select(
        "watch_id", "product_name", "url", "fetch_id", "fetched_at"
    )


def failed_fetches(pages: DataFrame, checks: DataFrame) -> DataFrame:
    """Return fetches that failed or are missing a watched product's price (`price_not_found`)."""
    pages_missing_prices = pages.join(missing_prices(checks), "fetch_id", "left_semi")
    failed = pages.filter(~is_http_ok().eqNullSafe(True)).unionByName(
        pages_missing_prices
    )
    return failed_calls(
        failed, "store_pages", "fetch_id", "fetched_at", lit(_NOT_FOUND), "html"
    )


def watch_coverage(pages: DataFrame, watched_products: DataFrame) -> DataFrame:
    """Return the successful and priced fetch counts and the latest price per watched product.

    `status` describes the latest successful fetch: `priced`, `price_not_found` or `never_fetched`.
    """
    sort_key = struct("fetched_at", "fetch_id")
    priced_sort_key = when(col("price_found"), sort_key)
    fetch_stats = (
        price_checks(pages, watched_products)
        .groupBy("watch_id")
        .agg(
            count("*").alias("n_fetches"),
            count_if("price_found").alias("n_priced"),
            max_by("price_original", priced_sort_key).alias("last_price"),
            F.max(priced_sort_key)["fetched_at"].alias("last_priced_at"),
            when(max_by("price_found", sort_key), "priced")
            .otherwise(_NOT_FOUND)
            .alias("status"),
        )
    )
    return (
        watched_products.select("watch_id", "product_name", "url")
        .join(fetch_stats, "watch_id", "left")
        .fillna({"n_fetches": 0, "n_priced": 0, "status": "never_fetched"})
    )
