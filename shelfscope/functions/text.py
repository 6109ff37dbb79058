"""Unicode-aware trimming, word splitting and identifiers derived from text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sha2,
    substring,
    try_url_decode,
)

# Every character with the Unicode White_Space property; Spark's `trim` only strips U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ID_HEX_DIGITS = 16


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fill_null(text: Column | str, default: str = "") -> Column:
    """Replace null with `default`."""
    return coalesce(text, lit(default))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def has_content(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return rlike(fill_null(text), lit(r"(?U)\S"))


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes in a path, preserving `+`; malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def match_key(text: Column | str) -> Column:
    """Normalise a name or URL for matching by trimming and lowercasing it."""
    return lower(trimmed(text))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def stable_id(prefix: str, key: Column | str) -> Column:
    """Build a deterministic id from `prefix` and a hash of `key`, stable across runs."""
    return concat(lit(f"{prefix}-"), substring(sha2(key, 256), 1, ID_HEX_DIGITS))


def slug(term: Column | str) -> Column:
    """Convert a search term to a filename slug of Latin and Russian letters, digits and `_`."""
    cleaned = regexp_replace(lower(term), "[^a-z0-9а-яё]+", "_")
    return fill_null(null_if_empty(btrim(cleaned, lit("_"))), "term")
