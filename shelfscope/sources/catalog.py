"""Parsers for three product APIs, each with its own JSON schema and prices in USD."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    size,
    try_variant_get,
    when,
)

from shelfscope.functions.json_bodies import (
    parse_json_array,
    parse_json_object,
    parse_variant_number,
    variant_type_name,
)
from shelfscope.functions.numbers import digit_count
from shelfscope.functions.text import null_if_empty, fill_null, trimmed
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.sources.calls import (
    failed_calls,
    invalid_json,
    filter_valid_json_responses,
)
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import DEFAULT_CATEGORY, to_canonical_listings

CATEGORY_API = "category_api"
PAGED_API = "paged_api"
FLAT_API = "flat_api"

_PRODUCT_FIELDS = """id STRING, title STRING, price VARIANT, brand STRING, category VARIANT,
    rating VARIANT, reviews VARIANT"""


def listings_from_catalog(
    responses: DataFrame, rates: ExchangeRates, apis: Sequence[str]
) -> DataFrame:
    """Return one listing per electronics product with a positive price from the given `apis`.

    The responses are scanned once, regardless of how many APIs are requested.
    """
    api = col("api")
    envelope = parse_json_object("body", f"products ARRAY<STRUCT<{_PRODUCT_FIELDS}>>")
    top_level_array = parse_json_array("body", _PRODUCT_FIELDS)
    product_array = when(api == CATEGORY_API, envelope["products"]).otherwise(
        top_level_array
    )
    products = filter_valid_json_responses(responses.filter(api.isin(*apis))).select(
        "*", posexplode(product_array).alias("item_no", "product")
    )
    priced_electronics = (
        with_computed_columns(
            products, price_original=parse_variant_number(col("product.price"))
        )
        .withColumns(_columns_by_api(apis) | {"title": col("product.title")})
        .filter("price_original > 0 AND is_electronics")
    )
    return to_canonical_listings(
        priced_electronics,
        rates.kzt_per_usd,
        source="api",
        origin_id="response_id",
        product_id="concat(id_prefix, '-', coalesce(product.id, ''))",
        currency_original="'USD'",
        product_url="concat(endpoint, '/', coalesce(product.id, ''))",
        scraped_at="fetched_at",
    )


def failed_catalog_calls(responses: DataFrame) -> DataFrame:
    """Return the catalog calls that timed out, had an error status or returned invalid JSON."""
    return failed_calls(
        responses, "catalog_responses", "response_id", "fetched_at", invalid_json()
    )


def _category_api_columns() -> dict[str, Column]:
    """Map the category API's fields. It is queried per category; only some products have brands."""
    reviews = col("product.reviews")
    reviews_type = variant_type_name(reviews)
    array_size = size(reviews.cast("ARRAY<VARIANT>"))
    parsed_count = when(reviews_type != "OBJECT", digit_count(reviews.cast("string")))
    return {
        "id_prefix": lit("DJS"),
        "seller_name": lit("Category catalog"),
        "brand": trimmed(fill_null("product.brand")),
        "is_electronics": lit(True),
        "category": fill_null("request_category", DEFAULT_CATEGORY),
        "rating": parse_variant_number(col("product.rating")),
        "reviews_count": when(reviews_type == "ARRAY", array_size).otherwise(
            parsed_count
        ),
    }


def _paged_api_columns() -> dict[str, Column]:
    """Map the paged API's fields. It returns all categories, identified by name or else by slug."""
    name, slug = (
        try_variant_get("product.category", p, "string") for p in ("$.name", "$.slug")
    )
    category = coalesce(null_if_empty(name), slug)
    return {
        "id_prefix": lit("ESC"),
        "seller_name": lit("Paged catalog"),
        "brand": lit(""),
        "is_electronics": lower(category) == DEFAULT_CATEGORY,
        "category": category,
    }


def _flat_api_columns() -> dict[str, Column]:
    """Map the flat API's fields. It returns all categories (free text) and nests rating/count."""
    return {
        "id_prefix": lit("FSA"),
        "seller_name": lit("Flat catalog"),
        "brand": lit(""),
        "is_electronics": lower(col("product.category").cast("string")).contains(
            "electronic"
        ),
        "category": lit(DEFAULT_CATEGORY),
        "rating": parse_variant_number(
            try_variant_get("product.rating", "$.rate", "variant")
        ),
        "reviews_count": digit_count(
            try_variant_get("product.rating", "$.count", "string")
        ),
    }


def _columns_by_api(apis: Sequence[str]) -> dict[str, Column]:
    """Build column expressions that dispatch on each row's API; fields it lacks are null."""
    column_builders = {
        CATEGORY_API: _category_api_columns,
        PAGED_API: _paged_api_columns,
        FLAT_API: _flat_api_columns,
    }
    branches: dict[str, list[Column]] = {}
    for api in apis:
        matches_api = col("api") == api
        for name, column in column_builders[api]().items():
            branches.setdefault(name, []).append(when(matches_api, column))
    return {name: coalesce(*exprs) for name, exprs in branches.items()}
