"""Validation and failure classification for landed HTTP calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shelfscope.functions.json_bodies import is_whole_json
from shelfscope.operators.core.frames import with_computed_columns

HTTP_OK = 200
FAILED_CALL_SCHEMA = """
    input_table STRING, call_id BIGINT, called_at TIMESTAMP, http_status INT, reason STRING,
    body STRING"""


def is_http_ok() -> Column:
    """Return a predicate matching calls with HTTP status 200."""
    return col("http_status") == HTTP_OK


def filter_valid_json_responses(calls: DataFrame) -> DataFrame:
    """Keep calls with status 200 whose entire body is valid JSON."""
    return calls.filter(is_http_ok() & is_whole_json("body"))


def invalid_json() -> Column:
    """Return `invalid_json` if the response body is malformed, otherwise null."""
    return when(~is_whole_json("body"), "invalid_json")


def failed_calls(
    calls: DataFrame,
    input_table: str,
    id_column: str,
    timestamp_column: str,
    content_error: Column,
    body_column: str = "body",
) -> DataFrame:
    """Return failed calls with the first matching failure reason and the raw response body.

    A timeout is `no_response` and any non-200 status is `http_error`. For the remaining calls,
    `content_error` gives the reason, or null if the content is valid.
    """
    reason = (
        when(col("http_status").isNull(), "no_response")
        .when(~is_http_ok(), "http_error")
        .otherwise(content_error)
    )
    return (
        with_computed_columns(calls, reason=reason)
        .filter(col("reason").isNotNull())
        .select(
            lit(input_table).alias("input_table"),
            col(id_column).alias("call_id"),
            col(timestamp_column).alias("called_at"),
            "http_status",
            "reason",
            col(body_column).alias("body"),
        )
    )
