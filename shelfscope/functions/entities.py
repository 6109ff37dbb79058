"""Decode HTML5 character references with native Spark expressions, keeping text in the JVM."""

import html
import json
import sys
import zlib
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    crc32,
    from_json,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

_REFERENCE_PATTERN = r"&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]{1,32}+;?)"
# Eight digits already exceed the Unicode range, so further digits do not change the result.
_LEADING_DIGITS = r"^#[xX]?0*([0-9a-fA-F]{1,8})"
# Spark map lookups are linear scans, so the ~2,000 entity names are hashed into many small maps.
_NAME_BUCKETS = 256
_CONTROLS_AND_NONCHARACTERS = (
    *range(0x20),
    *range(0x7F, 0xA0),
    *range(0xFDD0, 0xFDF0),
    *range(0xFFFE, sys.maxunicode + 1, 0x10000),
    *range(0xFFFF, sys.maxunicode + 1, 0x10000),
)


def decode_entities(text: Column | str) -> Column:
    """Decode named, decimal and hexadecimal references once, exactly as `html.unescape` does."""

    def decode(raw_text: Column) -> Column:
        literals = split(raw_text, _REFERENCE_PATTERN)
        references = regexp_extract_all(raw_text, lit(_REFERENCE_PATTERN), 1)
        characters = transform(references, _decode_reference)
        parts = zip_with(
            literals, characters, lambda plain, char: concat_ws("", plain, char)
        )
        return array_join(parts, "")

    return _evaluate_once(text, decode)


def _decode_reference(reference: Column) -> Column:
    """Decode a single character reference, given without its leading `&`."""
    digits = regexp_extract(reference, _LEADING_DIGITS, 1)
    number = when(lower(reference).startswith("#x"), conv(digits, 16, 10)).otherwise(
        digits
    )
    numeric = _evaluate_once(number.cast("long"), _decode_numeric_reference)
    unchanged = concat(lit("&"), reference)
    named = coalesce(
        _decode_named_reference(reference), _decode_named_prefix(reference), unchanged
    )
    return when(reference.startswith("#"), numeric).otherwise(named)


def _decode_numeric_reference(number: Column) -> Column:
    overrides = {
        code: html.unescape(f"&#{code};") for code in _CONTROLS_AND_NONCHARACTERS
    }
    is_invalid = (number > sys.maxunicode) | number.between(0xD800, 0xDFFF)
    # Prepend a byte-order mark, otherwise U+FEFF itself would be treated as one and stripped.
    encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(number), 8, "0")))
    decoded = when(is_invalid, "\N{REPLACEMENT CHARACTER}").otherwise(
        F.decode(encoded, "UTF-32")
    )
    return coalesce(_json_literal(overrides)[number.cast("string")], decoded)


def _decode_named_reference(reference: Column) -> Column:
    buckets = [{} for _ in range(_NAME_BUCKETS)]
    for name, characters in html5.items():
        buckets[zlib.crc32(name.encode()) % _NAME_BUCKETS][name] = characters
    bucket_id = (crc32(reference.cast("binary")) % _NAME_BUCKETS).cast("int")
    return _json_literal(buckets, "ARRAY<MAP<STRING, STRING>>")[bucket_id][reference]


def _decode_named_prefix(reference: Column) -> Column:
    """Decode a legacy entity that needs no `;` and may prefix other text, as in `&copy2025`."""
    legacy = {
        name: characters for name, characters in html5.items() if not name.endswith(";")
    }
    prefix = regexp_extract(
        reference, f"^({'|'.join(sorted(legacy, key=len, reverse=True))})", 1
    )

    def replace_prefix(name: Column) -> Column:
        return concat(_json_literal(legacy)[name], substr(reference, length(name) + 1))

    return _evaluate_once(prefix, replace_prefix)


def _json_literal(value: dict | list, schema: str = "MAP<STRING, STRING>") -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, avoiding Spark's re-evaluation of `value` around array functions."""
    return transform(array(value), func)[0]
