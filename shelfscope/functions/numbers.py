"""Parse numbers from scraped text. Unparseable input yields null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, when

from shelfscope.functions.text import null_if_empty

_PLAIN_DECIMAL = r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))\s*+\z"


def plain_decimal(text: Column | str) -> Column:
    """Parse an optionally signed decimal; `4,3`, `4.2d`, `1e3` and `NaN` yield null."""
    return null_if_empty(regexp_extract(text, _PLAIN_DECIMAL, 1)).cast("double")


def price_amount(text: Column | str) -> Column:
    """Parse a price using only digits and dots, so `₹1,02,999` is 102999 and `-5` is 5."""
    return null_if_empty(regexp_replace(text, "[^0-9.]+", "")).try_cast("double")


def digit_count(text: Column | str) -> Column:
    """Parse a count, ignoring all non-digit characters: `1,204` is 1204."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", "")).cast("double")


def zero_if_tiny(value: Column, tolerance: float) -> Column:
    """Set values with magnitude below `tolerance` to zero to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
