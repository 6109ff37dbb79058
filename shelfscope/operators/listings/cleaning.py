"""Cleaning of multi-source listings: validation, deduplication, outlier flags and segmentation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    substring_index,
    when,
    xxhash64,
)

from shelfscope.functions.prices import fence_columns, is_outside_fences, price_segment
from shelfscope.functions.text import match_key, null_if_empty, fill_null
from shelfscope.operators.core.frames import union_all
from shelfscope.operators.core.quantiles import global_quantiles
from shelfscope.operators.core.skew import salted_join
from shelfscope.sources.listing import DEFAULT_CATEGORY, LISTING_COLUMNS, LISTING_ID

MIN_NAME_LENGTH = 3
# Deterministic sort key for listings, independent of physical row order.
LISTING_ORDER = ("source_rank", "origin_id", "item_no")
# Duplicated keys use a hash join unless they are few enough to broadcast or too many for memory.
MIN_HASHED_KEYS = 100_000
MAX_HASHED_KEYS_PER_TASK = 500_000
_FILL_DEFAULTS = {"brand": "", "category": DEFAULT_CATEGORY, "product_url": ""}


@dataclass(frozen=True)
class Fences:
    """Price quartiles (`None` for an empty dataset) and the IQR fences derived from them."""

    q1: float | None
    q3: float | None

    @cached_property
    def columns(self) -> dict[str, Column]:
        """Constant columns for `q1`, `q3`, `low_fence` and `high_fence`."""
        q1, q3 = (lit(quartile).cast("double") for quartile in (self.q1, self.q3))
        return {"q1": q1, "q3": q3} | fence_columns(q1, q3)

    def is_outlier(self) -> Column:
        """Return whether a listing's price is outside the IQR fences."""
        low = self.columns["low_fence"]
        high = self.columns["high_fence"]
        return is_outside_fences(col("price_kzt"), low, high)


def combine_sources(*sources: DataFrame) -> DataFrame:
    """Union sources, recording their order of precedence in `source_rank`."""
    return union_all(
        source.withColumn("source_rank", lit(rank))
        for rank, source in enumerate(sources)
    )


def with_source_rank(listings: DataFrame, source_names: Sequence[str]) -> DataFrame:
    """Add `source_rank` to already combined listings, following the order of `source_names`."""
    rank = array_position(lit(list(source_names)), col("source")) - 1
    return listings.withColumn("source_rank", rank.cast("int"))


def is_valid() -> Column:
    """Return whether a listing has a name of at least three characters and a positive price."""
    return expr(f"length(product_name) >= {MIN_NAME_LENGTH} AND price_kzt > 0")


def url_key() -> Column:
    """Build a deduplication key from the normalised URL; null if the listing has no URL."""
    return concat(lit("url|"), null_if_empty(match_key("product_url")))


def name_key() -> Column:
    """Build a deduplication key from the name, brand and price."""
    # Hex-encode the brand so it cannot contain the separator and make the key ambiguous.
    brand = F.hex(match_key(fill_null("brand")))
    return concat_ws("|", lit("name"), "price_kzt", brand, match_key("product_name"))


def duplicate_key() -> Column:
    """Build the deduplication key from the URL, falling back to name, brand and price."""
    return coalesce(url_key(), name_key())


def get_first_listing_per_key(
    listings: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Return the first valid listing's `columns` and the valid count (`copies`) per `duplicate_key`.

    Null brands, categories and URLs are filled with defaults. Only `columns` are shuffled, so
    callers should request only the ones they need.
    """
    # Unlike a window, an aggregation reduces hot keys (promoted links) to one row per task before
    # the shuffle. It is sort-based and URLs share a common prefix, so group by the hash first.
    first_listing = expr(
        f"min_by(struct({', '.join(columns)}), struct({', '.join(LISTING_ORDER)}))"
    )
    return _filled(
        _filter_valid_with_duplicate_key(listings)
        .groupBy(xxhash64("duplicate_key"), "duplicate_key")
        .agg(first_listing.alias("first"), count("*").alias("copies"))
        .select("duplicate_key", "copies", "first.*")
    )


def deduplicate_listings(
    listings: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Drop invalid and duplicate listings and return the requested `columns`."""
    return get_first_listing_per_key(listings, columns).drop("duplicate_key", "copies")


def label_duplicates(
    listings: DataFrame, first_listings: DataFrame, n_duplicated_keys: int | None = None
) -> DataFrame:
    """Label each valid listing with a `status` of `kept` or `duplicate`, using a single join.

    `first_listings` comes from `get_first_listing_per_key`; only the ID columns need be requested.
    If `n_duplicated_keys` (the number of keys with duplicates) is given and those keys fit in
    memory, the join avoids sorting full listings by key.
    """
    kept_ids = first_listings.filter("copies > 1").selectExpr(
        "duplicate_key", "copies", *(f"{name} AS kept_{name}" for name in LISTING_ID)
    )
    n_partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = (
        MIN_HASHED_KEYS
        <= (n_duplicated_keys or 0)
        <= n_partitions * MAX_HASHED_KEYS_PER_TASK
    )
    joined = salted_join(
        _filter_valid_with_duplicate_key(listings),
        kept_ids,
        "duplicate_key",
        LISTING_ORDER,
        "left",
        "copies",
        hash_other=use_hash_join,
    )
    is_duplicate = expr(" OR ".join(f"{name} != kept_{name}" for name in LISTING_ID))
    return joined.select(
        *LISTING_COLUMNS,
        substring_index("duplicate_key", "|", 1).alias("matched_on"),
        *kept_ids.columns[2:],
        when(is_duplicate, "duplicate").otherwise("kept").alias("status"),
    )


def filter_kept_listings(labelled: DataFrame) -> DataFrame:
    """Filter `label_duplicates` output to the rows that `deduplicate_listings` would return."""
    return _filled(labelled.filter("status = 'kept'").select(*LISTING_COLUMNS))


def get_removed_duplicates(listings: DataFrame, first_listings: DataFrame) -> DataFrame:
    """Return the valid listings dropped as duplicates, each with the ID of the kept listing."""
    return (
        label_duplicates(listings, first_listings)
        .filter("status = 'duplicate'")
        .drop("status")
    )


def compute_fences(listings: DataFrame) -> Fences:
    """Compute the exact quartiles of `price_kzt`; `listings` should be materialized."""
    return Fences(*global_quantiles(listings, "price_kzt", [0.25, 0.75]))


def with_segment(listings: DataFrame) -> DataFrame:
    """Add `price_segment`."""
    return listings.withColumn("price_segment", price_segment(col("price_kzt")))


def flag_and_segment(listings: DataFrame, fences: Fences) -> DataFrame:
    """Add `price_outlier_iqr` and `price_segment`. Premium prices are valid, so none is clipped."""
    return with_segment(listings.withColumn("price_outlier_iqr", fences.is_outlier()))


def get_price_outliers(listings: DataFrame, fences: Fences) -> DataFrame:
    """Return price outliers with the `side` and value of the IQR fence they fall outside."""
    low = fences.columns["low_fence"]
    high = fences.columns["high_fence"]
    is_low = col("price_kzt") < low
    return listings.filter(fences.is_outlier()).select(
        *LISTING_COLUMNS,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, low).otherwise(high).alias("fence_kzt"),
    )


def _filled(listings: DataFrame) -> DataFrame:
    fill_columns = (name for name in _FILL_DEFAULTS if name in listings.columns)
    return listings.withColumns(
        {name: fill_null(name, _FILL_DEFAULTS[name]) for name in fill_columns}
    )


def _filter_valid_with_duplicate_key(listings: DataFrame) -> DataFrame:
    return listings.filter(is_valid()).withColumn("duplicate_key", duplicate_key())
