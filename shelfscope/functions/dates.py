"""Date and month expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_SECONDS = f"{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?"
_TIME = f"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_SECONDS})?|{_MINUTE_OR_SECOND}(?:{_SECONDS})?)?"
_ISO_DATE_TIME = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_TIME}(?:Z|[+-]{_TIME})?)?"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_seconds_to_date(unix_seconds(timestamp))


def format_year_month(date: Column) -> Column:
    """Format a date as `YYYY-MM`."""
    return substring(date.cast("string"), 1, 7)


def written_month(created_at: Column | str) -> Column:
    """Parse the month (`YYYY-MM`) a review was written from its raw source timestamp.

    ISO dates and timestamps keep their local month regardless of offset, so a review posted just
    after local midnight falls in the author's month. `YYYYMMDD` is also parsed as a date, and 10 or
    13 digits as epoch seconds or milliseconds. Anything else, including invalid dates, yields null.
    """

    def matches_format(pattern: str) -> Column:
        return rlike(created_at, lit(rf"(?U)\A\s*+{pattern}\s*+\z"))

    date_token = regexp_extract(created_at, "[0-9-]+", 0)
    iso_date = regexp_replace(date_token, "(....)(..)(..)", "$1-$2-$3")
    date = (
        when(
            matches_format("[0-9]{10}"), _epoch_seconds_to_date(date_token.cast("long"))
        )
        .when(matches_format(_ISO_DATE_TIME), _try_parse_date(date_token))
        .when(
            matches_format("[0-9]{13}"),
            _epoch_seconds_to_date(date_token.cast("long") / 1000),
        )
        .when(matches_format("[0-9]{8}"), _try_parse_date(iso_date))
    )
    return format_year_month(date)


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))


def _try_parse_date(iso_date: Column) -> Column:
    return when(~iso_date.startswith("0000"), iso_date.try_cast("date"))
