"""Extract visible text and prices from HTML pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    trim,
    try_reflect,
    when,
)

from shelfscope.functions.entities import decode_entities
from shelfscope.functions.numbers import plain_decimal
from shelfscope.functions.text import fill_null

# Markup to strip, in order: scripts, styles, tags. If one is unclosed, all later ones are too, so
# the capture group preserves the rest of the page in a single match.
_MARKUP_PATTERNS = (
    r"(?isu)<script[^>]*+>.*?</script>|(<script.*+)",
    r"(?isu)<style[^>]*+>.*?</style>|(<style.*+)",
    r"<[^>]++>|(<[^>]++)",
)
_PYTHON_GROUP_NAME = r"(?<=\()\?P<\w+>"


def visible_text(page: Column | str) -> Column:
    """Extract the visible text of an HTML page as one line; null yields an empty string.

    Tags are stripped before entities are decoded, so `&lt;b&gt;` stays visible. This avoids Python
    workers, whose batches are sized by row count and would therefore grow with page length.
    """
    text = fill_null(page)
    for markup_pattern in _MARKUP_PATTERNS:
        text = regexp_replace(text, markup_pattern, "$1 ")
    return trim(regexp_replace(decode_entities(text), r"(?U)\s+", " "))


def extract_first_price(text: Column | str, patterns: Column | str) -> Column:
    """Return the amount captured by the first of `patterns` that finds a number in the text.

    Patterns are case-insensitive Java regular expressions. The amount is the first capture group
    of the leftmost match, with thousands commas removed. Python-style named groups are also
    supported.
    """

    def parse_price(pattern: Column) -> Column:
        captured = call_function(
            "regexp_extract", text, _to_java_regex(pattern), lit(1)
        )
        return plain_decimal(replace(captured, lit(",")))

    initial = lit(None).cast("double")
    return aggregate(
        patterns, initial, lambda acc, pattern: coalesce(acc, parse_price(pattern))
    )


def pattern_problem(pattern: Column) -> Column:
    """Validate a pattern for `extract_first_price`.

    Returns `invalid_pattern`, `groupless_pattern`, or null if the pattern is usable.
    """

    def try_compile(regex: Column) -> Column:
        return try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex)

    # The probe never runs the pattern. Its own group is group 1 only if the pattern has no groups.
    probes = (
        try_compile(
            concat(lit("(?!)(?:"), _to_java_regex(pattern), lit(rf"{closing}|(a)\1"))
        )
        for closing in ("\n)", r"\E)")
    )
    return when(try_compile(_to_java_regex(pattern)).isNull(), "invalid_pattern").when(
        regexp_like(lit("aa"), coalesce(*probes)), "groupless_pattern"
    )


def _to_java_regex(pattern: Column) -> Column:
    return concat(lit("(?iU)"), regexp_replace(pattern, _PYTHON_GROUP_NAME, ""))
