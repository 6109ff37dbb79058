"""Parse the JSON response bodies of landed API calls.

Fields whose type varies between products or reviews are declared as VARIANT in the payload
schema and read with these helpers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_extract,
    rlike,
    schema_of_variant,
    when,
    xxhash64,
)

from shelfscope.functions.numbers import plain_decimal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_whole_json(body: Column | str) -> Column:
    """Return whether the body is exactly one valid JSON value; null yields false.

    Spark's parser stops after the first value and would accept `{"a": 1} <html>`. Wrapping the
    body in an array, followed by a sentinel that the body cannot contain (its own hash), forces
    the parser to consume the entire input.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(","), sentinel, lit("]"))
    trailing = F.slice(from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 2, 2)
    return trailing.eqNullSafe(array(sentinel))


def parse_json_object(body: Column | str, schema: str) -> Column:
    """Parse a JSON object into a struct with `schema`; other bodies yield null fields."""
    return from_json(body, schema, _STRICT_JSON_OPTIONS)


def parse_json_array(body: Column | str, element_schema: str) -> Column:
    """Parse a JSON array into structs with `element_schema`; other bodies yield null."""
    # Without this check, Spark would parse an error object as a single-element array.
    is_array = rlike(body, lit(r"\A\s*\["))
    return when(
        is_array,
        from_json(body, f"ARRAY<STRUCT<{element_schema}>>", _STRICT_JSON_OPTIONS),
    )


def variant_type_name(value: Column) -> Column:
    """Return a variant's top-level type name, such as `STRING`, `ARRAY` or `OBJECT`."""
    return regexp_extract(schema_of_variant(value), "[A-Z]+", 0)


def variant_to_double(value: Column) -> Column:
    """Cast a JSON number to double; any other type yields null."""
    return when(
        variant_type_name(value).isin("BIGINT", "DECIMAL", "DOUBLE"),
        value.cast("double"),
    )


def parse_variant_number(value: Column) -> Column:
    """Parse a JSON number or plain decimal string as a double; anything else yields null."""
    return coalesce(variant_to_double(value), plain_decimal(value.cast("string")))
