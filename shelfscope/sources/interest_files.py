"""Search-interest exports: one small CSV file per series and fetch.

The header is `date`, the search term and, optionally, `isPartial`. The series id and UTC fetch time
appear only in the path, in a file or folder name such as `17_20250801T120000Z` (fractional seconds
are allowed). Each file has its own header, so it is parsed as a single string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    try_to_timestamp,
    when,
)

from shelfscope.functions.text import has_content, percent_decode
from shelfscope.operators.core.frames import with_computed_columns

POINT_COLUMNS = (
    "series_id",
    "term",
    "point_date",
    "interest",
    "is_partial",
    "fetched_at",
)
# Columns stored in addition to the table's declared schema.
EXTRA_COLUMNS = ("term", "export_digest")

_FILE_NAME_PATTERN = r"^.*[/=](-?[0-9]+)_([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?Z)"
_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^,\r\n]*+'
# Skips any BOM; captures the second header field with its comma, the remaining header, and the data.
_EXPORT_PATTERN = (
    rf"(?s)^\ufeff?+(?:{_CELL_PATTERN})(,(?:{_CELL_PATTERN}))?([^\r\n]*)(.*)"
)


def export_key() -> Column:
    """Return an export's composite key: its series id and fetch timestamp."""
    return struct("series_id", "fetched_at").alias("key")


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each `Ledger.scan` file into one row; `problem` holds the rejection reason, or null."""
    second_field, header_rest, data = (
        regexp_extract("text", _EXPORT_PATTERN, group) for group in (1, 2, 3)
    )
    full_path = concat(percent_decode(col("folder")), "path")
    series_id, timestamp = (
        regexp_extract(full_path, _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    exports = with_computed_columns(
        files,
        series_id=series_id.try_cast("long"),
        fetched_at=try_to_timestamp(timestamp, lit(_TIME_FORMAT)),
        second=second_field,
        has_flags=header_rest.contains("isPartial"),
        lines=regexp_extract_all(data, lit(r"[^\r\n]+"), 0),
    )
    raw_term = col("second")
    unquoted = replace(
        substring(raw_term, 3, length(raw_term) - 3), lit('""'), lit('"')
    )
    has_only_flags = get("lines", 0).rlike('(?i)^[^,]*,"?(true|false)"?$')
    reason = (
        when(col("text").isNull(), "not_utf8")
        .when(size("lines") == 0, "empty")
        .when((raw_term == "") | has_only_flags, "no_value_column")
        .when(col("series_id").isNull() | col("fetched_at").isNull(), "unreadable_name")
    )
    term = when(raw_term.startswith(',"'), unquoted).otherwise(substr(raw_term, lit(2)))
    exports = exports.withColumns(
        {"term": term, "problem": reason, "version": col("digest")}
    )
    return exports.select(
        "path", export_key(), "version", "term", "has_flags", "lines", "problem"
    )


def extract_points(exports: DataFrame) -> DataFrame:
    """Parse one point per data `line`, with any rejection reason in `problem`; blanks are null."""
    lines = exports.withColumn("line", explode("lines")).filter(has_content("line"))
    lines = lines.withColumn("cells", split(replace("line", lit('"')), ","))
    date, value, flag = (get("cells", i) for i in range(3))
    number = value.try_cast("double")
    interest = when(number == number.try_cast("int"), number.try_cast("int"))
    reason = (
        when(
            ~date.rlike(r"^\s*\d{4}-") | date.try_cast("date").isNull(),
            "unreadable_date",
        )
        .when(has_content(value) & interest.isNull(), "unreadable_value")
        .when(size("cells") > 2 + col("has_flags").cast("int"), "surplus_cells")
        .when(has_content(flag) & flag.try_cast("boolean").isNull(), "unreadable_flag")
    )
    return lines.select(
        "key.*",
        "term",
        date.try_cast("date").alias("point_date"),
        interest.alias("interest"),
        (col("has_flags") & flag.try_cast("boolean")).alias("is_partial"),
        col("version").alias("export_digest"),
        "path",
        "line",
        reason.alias("problem"),
    )
