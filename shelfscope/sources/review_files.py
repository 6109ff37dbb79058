"""Read reviews for scoring from a Parquet table or from CSV exports with varying schemas."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfscope.functions.numbers import plain_decimal
from shelfscope.functions.text import has_content
from shelfscope.operators.core.frames import conform_to_schema, union_all
from shelfscope.session import run_concurrently
from shelfscope.sources.tables import (
    SCHEMAS,
    repartition_if_needed,
    require_columns,
    table_path,
)
from shelfscope.storage.csv_exports import PARSE_ERROR_COLUMN, read_layouts
from shelfscope.storage.csv_folders import nullify_missing_markers
from shelfscope.storage.files import require_path

UNKNOWN = "unknown"
_DEFAULTS = {"source": f"'{UNKNOWN}'", "competitor": f"'{UNKNOWN}'"}


def read_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read reviews with non-blank text from the `raw_reviews` input table."""
    path = table_path(input_dir, "raw_reviews")
    require_path(spark, path, "input table raw_reviews")
    return normalize_reviews(
        repartition_if_needed(spark.read.parquet(path)), "input table raw_reviews"
    )


def read_review_exports(
    spark: SparkSession, paths: Sequence[str], extras: Sequence[str] = ()
) -> DataFrame:
    """Read reviews with non-blank text from CSV files or folders, using each file's own header."""
    exports = run_concurrently(
        spark, *(partial(_read_export, spark, path, extras) for path in paths)
    )
    return union_all(exports)


def normalize_reviews(
    reviews: DataFrame,
    description: str = "the review table",
    extras: Sequence[str] = (),
) -> DataFrame:
    """Conform reviews to the declared schema, parse ratings as numbers and drop blank reviews.

    Only `text` is required. A missing `source` or `competitor` column defaults to `unknown` and
    other missing columns to null; nulls in existing columns are preserved. If `extras` includes
    `PARSE_ERROR_COLUMN`, malformed records are retained regardless of their text.
    """
    require_columns(reviews, ["text"], description)
    conformed = conform_to_schema(reviews, SCHEMAS["raw_reviews"], _DEFAULTS, extras)
    is_malformed = (
        col(PARSE_ERROR_COLUMN).isNotNull()
        if PARSE_ERROR_COLUMN in extras
        else lit(False)
    )
    filtered = conformed.filter(has_content("text") | is_malformed)
    return filtered.withColumn("rating", plain_decimal("rating"))


def _read_export(spark: SparkSession, path: str, extras: Sequence[str]) -> DataFrame:
    require_path(spark, path, "review export")
    layouts = read_layouts(spark, [path])
    exports = (
        layout.typed(SCHEMAS["raw_reviews"], PARSE_ERROR_COLUMN in extras)
        for layout in layouts
    )
    return union_all(
        normalize_reviews(
            nullify_missing_markers(export), f"review export {path}", extras
        )
        for export in exports
    )
