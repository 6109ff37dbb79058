"""Parsing of the marketplace feed: one text line per offer observation, priced in INR."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, concat_ws, expr, lit

from shelfscope.functions.numbers import digit_count, plain_decimal, price_amount
from shelfscope.functions.prices import convert_to_kzt
from shelfscope.functions.text import null_if_empty, fill_null, stable_id, trimmed
from shelfscope.operators.core.frames import (
    conform_to_schema,
    union_all,
    with_computed_columns,
)
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import DEFAULT_CATEGORY, to_canonical_listings
from shelfscope.sources.tables import SCHEMAS, require_columns
from shelfscope.storage.csv_exports import PARSE_ERROR_COLUMN, read_layouts
from shelfscope.storage.csv_folders import nullify_missing_markers
from shelfscope.storage.files import require_path
from shelfscope.storage.text_files import ORIGIN_COLUMN

FEED_SOURCE = "feed_csv"


def read_feed_csv(
    spark: SparkSession, path: str, extras: Sequence[str] = ()
) -> DataFrame:
    """Read the feed from CSV, converting missing-value markers to null and keeping other values.

    Raw marketplace exports lack `row_id`, which defaults to null, and `scraped_at`, which defaults
    to the file modification time. `extras` may include `ORIGIN_COLUMN` and `PARSE_ERROR_COLUMN`;
    with the latter, malformed records do not fail the read.
    """
    require_path(spark, path, "marketplace feed")
    schema = SCHEMAS["listing_feed"]
    defaults = {"scraped_at": f"{ORIGIN_COLUMN}.modified_at"}
    exports = [
        layout.typed(schema, PARSE_ERROR_COLUMN in extras)
        for layout in read_layouts(spark, [path])
    ]
    for df in exports:
        require_columns(df, ["name"], f"marketplace feed {path}")
    feed = union_all(conform_to_schema(df, schema, defaults, extras) for df in exports)
    return nullify_missing_markers(feed)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the numeric fields and add a `status` indicating whether each line has a valid price.

    The offer price takes precedence over the list price even when it is 0 (`zero_price`). A line
    with neither is `no_price`. The list price is used as the old price only if an offer price exists.
    """
    parsed = with_computed_columns(
        feed,
        discount_inr=price_amount("discount_price"),
        actual_inr=price_amount("actual_price"),
    )
    status = """CASE sign(coalesce(discount_inr, actual_inr))
        WHEN 1 THEN 'ok' WHEN 0 THEN 'zero_price' ELSE 'no_price' END"""
    return parsed.withColumns(
        {
            "price_inr": coalesce("discount_inr", "actual_inr"),
            "old_price_inr": expr("if(discount_inr IS NULL, NULL, actual_inr)"),
            "rating": plain_decimal("review_rating"),
            "reviews_count": digit_count("no_of_ratings"),
            "status": expr(status),
        }
    )


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the raw lines that have no valid price, with their `status`."""
    return parse_feed(feed).filter("status != 'ok'").select(*feed.columns, "status")


def extract_observations(feed: DataFrame) -> DataFrame:
    """Return parsed lines with a valid price, adding `product_url`, `product_id` and `category`.

    A product is keyed by its link, falling back to its full name if the link is missing.
    """
    url = trimmed(fill_null("link"))
    priced = parse_feed(feed).filter("status = 'ok'").withColumn("product_url", url)
    product_key = expr("coalesce(nullif(product_url, ''), name, '')")
    return priced.withColumns(
        {"product_id": stable_id("CSV", product_key), "category": _category()}
    )


def listings_from_feed(
    feed: DataFrame, rates: ExchangeRates, extras: Sequence[str] = ()
) -> DataFrame:
    """Return one unbranded listing per priced line, appending the parsed columns in `extras`."""
    return to_canonical_listings(
        extract_observations(feed).selectExpr(
            "*", "name AS title", "price_inr AS price_original"
        ),
        rates.kzt_per_inr,
        extras,
        source=lit(FEED_SOURCE),
        origin_id="row_id",
        item_no="0",
        old_price_kzt=convert_to_kzt(col("old_price_inr"), rates.kzt_per_inr),
        currency_original="'INR'",
        seller_name="'Marketplace feed'",
    )


def _category() -> Column:
    category_path = concat_ws(" / ", trimmed("main_category"), trimmed("sub_category"))
    return fill_null(null_if_empty(btrim(category_path, lit(" /"))), DEFAULT_CATEGORY)
