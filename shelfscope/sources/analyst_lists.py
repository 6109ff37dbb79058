"""Readers for the lists that analysts maintain manually: watched products and trend requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, lit, transform, when

from shelfscope.errors import MissingColumnError
from shelfscope.functions.pages import pattern_problem
from shelfscope.functions.text import percent_decode, trimmed
from shelfscope.operators.core.frames import union_all
from shelfscope.sources.ledger import missing_column_reason
from shelfscope.sources.tables import column_names
from shelfscope.storage.csv_exports import Layout, read_layouts
from shelfscope.storage.files import require_path
from shelfscope.storage.text_files import ORIGIN_COLUMN, read_json_lines

DEFAULT_CURRENCY = "USD"
WORLDWIDE = ""

_WATCH_ENTRY_SCHEMA = """
    source STRING, brand STRING, product_name STRING, category STRING, url STRING,
    price_patterns ARRAY<STRING>, currency_original STRING"""


def read_watch_list(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read watched products from JSON Lines; `problem` holds the rejection reason, or null."""
    for path in paths:
        require_path(spark, path, "list of watched products")
    entries = read_json_lines(spark, paths, _WATCH_ENTRY_SCHEMA).select("*", "entry.*")
    reason = coalesce(
        when(col("entry").isNull(), "unreadable_line"),
        missing_column_reason(
            "source", "brand", "product_name", "category", "url", "price_patterns"
        ),
        array_max(transform("price_patterns", pattern_problem)),
    )
    return entries.withColumn("problem", reason).fillna(
        {"currency_original": DEFAULT_CURRENCY}
    )


def read_request_list(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read trend requests from CSV, with the raw `line` and any rejection reason in `problem`.

    Strings are preserved as is, so `NA` means Namibia rather than a missing value.
    """
    for path in paths:
        require_path(spark, path, "list of trend requests")
    return union_all(map(_parse_requests, read_layouts(spark, paths)))


def _parse_requests(layout: Layout) -> DataFrame:
    missing = [
        name for name in column_names("trend_requests") if name not in layout.columns
    ]
    if missing_required := [name for name in missing if name != "geo"]:
        raise MissingColumnError(
            f"a list of trend requests with the header '{','.join(layout.columns)}' "
            f"lacks the column(s) {', '.join(missing_required)}"
        )

    def parse_date(name: str) -> Column:
        date_str = trimmed(layout.cell(name))
        return when(
            date_str.rlike(r"^\d{4}-\d\d-\d\d$"), date_str.try_cast("date")
        ).alias(name)

    requests = layout.with_cells().select(
        trimmed(layout.cell("series_id")).try_cast("long").alias("series_id"),
        layout.cell("term").alias("term"),
        (lit(WORLDWIDE) if missing else layout.cell("geo")).alias("geo"),
        parse_date("start_date"),
        parse_date("end_date"),
        layout.cell("freq").alias("freq"),
        percent_decode(col(ORIGIN_COLUMN)["uri"]).alias("path"),
        col("record").alias("line"),
        "fits_header",
    )
    reason = (
        when(~col("fits_header"), "wrong_number_of_cells")
        .when(col("series_id").isNull(), "unreadable_id")
        .when(col("start_date").isNull() | col("end_date").isNull(), "unreadable_date")
    )
    return requests.withColumn("problem", reason).drop("fits_header")
