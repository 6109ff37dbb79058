"""Normalize responses from three review services, each with its own JSON schema, into one table."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfscope.functions.json_bodies import (
    parse_json_object,
    parse_variant_number,
    variant_to_double,
)
from shelfscope.functions.text import null_if_empty, trimmed
from shelfscope.sources.calls import (
    failed_calls,
    invalid_json,
    filter_valid_json_responses,
)

# `item_no` is a review's position in its response, including skipped elements.
COLLECTED_REVIEW_ID = ("response_id", "item_no")
COLLECTED_REVIEW_SCHEMA = """
    response_id BIGINT, item_no BIGINT, source STRING, competitor STRING, rating DOUBLE,
    text STRING, created_at STRING, url STRING, collected_at TIMESTAMP"""


class _ReviewService(NamedTuple):
    body_fields: str
    reviews_of: Callable[[Column], Column]


def _parse_directory_reviews(body: Column) -> Column:
    """Parse business directory reviews from `result.items`, falling back to top-level `items`."""

    def parse_review(item: Column) -> Column:
        created_at = coalesce(null_if_empty(item.date_created), item.created_at)
        return _review_struct(
            item.text, created_at, parse_variant_number(item.rating), item.url
        )

    nested_items = body["result"]["items"]
    return transform(
        when(size(nested_items) > 0, nested_items).otherwise(body["items"]),
        parse_review,
    )


def _parse_maps_reviews(body: Column) -> Column:
    """Parse map service reviews, which share the place's URL and may have only a relative time."""

    def parse_review(item: Column) -> Column:
        timestamp = when(
            ~variant_to_double(item.time).eqNullSafe(0), item.time.cast("string")
        )
        created_at = coalesce(null_if_empty(timestamp), item.relative_time_description)
        return _review_struct(
            item.text, created_at, parse_variant_number(item.rating), body.result.url
        )

    return transform(body.result.reviews, parse_review)


def _parse_social_reviews(body: Column) -> Column:
    """Parse social search posts, which have no rating or URL."""
    return transform(body.data, lambda post: _review_struct(post.text, post.created_at))


def _review_struct(
    text: Column,
    created_at: Column,
    rating: Column | None = None,
    url: Column | None = None,
) -> Column:
    fields = struct(lit(rating), trimmed(text), created_at, lit(url))
    return fields.cast(
        "STRUCT<rating DOUBLE, text STRING, created_at STRING, url STRING>"
    )


_DIRECTORY_ITEMS_SCHEMA = """items ARRAY<STRUCT<
    text STRING, rating VARIANT, date_created STRING, created_at STRING, url STRING>>"""
_DIRECTORY_BODY_SCHEMA = (
    f"result STRUCT<{_DIRECTORY_ITEMS_SCHEMA}>, {_DIRECTORY_ITEMS_SCHEMA}"
)
_MAPS_BODY_SCHEMA = """result STRUCT<url STRING, reviews ARRAY<STRUCT<
    text STRING, rating VARIANT, time VARIANT, relative_time_description STRING>>>"""
_SOCIAL_BODY_SCHEMA = "data ARRAY<STRUCT<text STRING, created_at STRING>>"
_SERVICES = {
    "directory": _ReviewService(_DIRECTORY_BODY_SCHEMA, _parse_directory_reviews),
    "maps": _ReviewService(_MAPS_BODY_SCHEMA, _parse_maps_reviews),
    "social": _ReviewService(_SOCIAL_BODY_SCHEMA, _parse_social_reviews),
}


def collected_reviews(
    responses: DataFrame, sources: Iterable[str] = tuple(_SERVICES)
) -> DataFrame:
    """Extract reviews with non-empty text for the given `sources` in one pass over the responses.

    Responses are deduplicated by `response_id`. Reviews are not deduplicated across responses, so
    a review appears once for each response that contains it.
    """
    source = col("source")
    services = {name: _SERVICES[name] for name in sources}
    parsed_bodies = {
        name: when(source == name, parse_json_object("body", service.body_fields))
        for name, service in services.items()
    }
    reviews = coalesce(
        *(service.reviews_of(col(name)) for name, service in services.items())
    )
    return (
        filter_valid_json_responses(responses.filter(source.isin(*services)))
        .dropDuplicates(["response_id"])
        .withColumns(parsed_bodies)
        .select("*", posexplode(reviews).alias("position", "review"))
        .filter("review.text != ''")
        .withColumn("item_no", col("position").cast("long"))
        .select(
            *COLLECTED_REVIEW_ID, "source", "competitor", "review.*", "collected_at"
        )
    )


def failed_review_calls(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses that timed out, had an error status or contain invalid JSON."""
    failures = failed_calls(
        responses, "review_responses", "response_id", "collected_at", invalid_json()
    )
    return failures.dropDuplicates(["call_id"])
