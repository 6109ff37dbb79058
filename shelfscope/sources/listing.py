"""The canonical listing schema that every price source is normalized to."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfscope.functions.prices import convert_to_kzt
from shelfscope.operators.core.frames import conform_to_schema

MAX_NAME_LENGTH = 500
DEFAULT_CATEGORY = "electronics"

# `origin_id` identifies the feed line, response or fetch that a listing came from, and `item_no`
# distinguishes listings with the same origin.
LISTING_TYPES = {
    "source": "STRING",
    "origin_id": "BIGINT",
    "item_no": "BIGINT",
    "product_id": "STRING",
    "product_name": "STRING",
    "brand": "STRING",
    "category": "STRING",
    "price_kzt": "DOUBLE",
    "old_price_kzt": "DOUBLE",
    "currency": "STRING",
    "price_original": "DOUBLE",
    "currency_original": "STRING",
    "rating": "DOUBLE",
    "reviews_count": "DOUBLE",
    "seller_name": "STRING",
    "condition": "STRING",
    "product_url": "STRING",
    "scraped_at": "TIMESTAMP",
}
LISTING_COLUMNS = tuple(LISTING_TYPES)
LISTING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LISTING_TYPES.items()
)
LISTING_ID = ("source", "origin_id", "item_no")

_DEFAULTS = {
    "product_name": f"left(coalesce(title, ''), {MAX_NAME_LENGTH})",
    "brand": "''",
    "currency": "'KZT'",
    "condition": "'new'",
}


def to_canonical_listings(
    df: DataFrame,
    kzt_per_unit: float,
    extras: Sequence[str] = (),
    **columns: Column | str,
) -> DataFrame:
    """Project source rows onto the canonical listing schema, converting prices to KZT.

    `df` must contain `price_original` and the product's `title`. Missing canonical columns are
    supplied through `columns`, each as a Column or a SQL expression. Columns absent from both use
    `_DEFAULTS` (such as an empty `brand`) or are null.

    `product_name` is a truncated title, so the full `title` is retained for brand recognition,
    followed by the columns named in `extras`.
    """
    computed = {
        name: value for name, value in columns.items() if isinstance(value, Column)
    }
    computed["price_kzt"] = convert_to_kzt(col("price_original"), kzt_per_unit)
    expressions = {
        name: value for name, value in columns.items() if isinstance(value, str)
    }
    enriched = df.withColumns(computed)
    return conform_to_schema(
        enriched, LISTING_SCHEMA, _DEFAULTS | expressions, ["title", *extras]
    )
