"""Read text files in parallel and recover the original order of their lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    substring_index,
)

from shelfscope.functions.text import has_content, percent_decode
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.operators.core.prefix_sums import with_running_totals
from shelfscope.storage.scratch import materialize

# The column that holds a row's source file and position; see `origin`.
ORIGIN_COLUMN = "_origin"


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read each `line` of the files under `paths`, with its file's `uri` and `modified_at`.

    `split` is the start offset of the line's input split. A byte-order mark is skipped.
    """
    return spark.read.text(
        list(paths), lineSep=line_sep, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the non-blank lines and parse each as JSON into an `entry` column.

    `entry` is null unless the line is exactly one JSON object whose fields match `schema`.
    """
    # The parser ignores anything after the first object, so a sentinel field detects trailing data.
    wrapped = concat(lit('{"entry":'), "line", lit(',"is_complete":true}'))
    wrapper_schema = f"entry STRUCT<{schema}>, is_complete BOOLEAN, misfit STRING"
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "misfit"}
    parsed = from_json(wrapped, wrapper_schema, options)
    lines = with_computed_columns(
        read_lines(spark, paths).filter(has_content("line")), parsed=parsed
    )
    entry = expr("if(parsed.is_complete AND parsed.misfit IS NULL, parsed.entry, NULL)")
    return lines.withColumn("entry", entry).drop("parsed")


def origin(split: Column, row_number: Column) -> Column:
    """Build a struct of a row's source file, starting split and row number within that split."""
    position_columns = split.alias("split"), row_number.alias("number")
    return struct("uri", "modified_at", *position_columns).alias(ORIGIN_COLUMN)


def with_position(df: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based position ordered by file name and then file order, using `ORIGIN_COLUMN`.

    Only one row per split is sorted. Positions have gaps only where a split's row numbers do.
    """
    uri, split, row_number = (
        col(ORIGIN_COLUMN)[field] for field in ("uri", "split", "number")
    )
    keyed_df = df.withColumns({"_uri": uri, "_split": split})
    splits = keyed_df.groupBy("_uri", "_split").agg(
        F.max(row_number).alias("last"),
        (F.max(row_number) - F.min(row_number) + 1).alias("span"),
    )
    path = percent_decode(col("_uri"))
    sort_keys = substring_index(path, "/", -1), path, "_split"
    offsets = with_running_totals(
        splits, sort_keys, {"last_position": "span"}
    ).selectExpr("_uri", "_split", "last_position - last AS _shift")
    joined_df = keyed_df.join(materialize(offsets, "splits"), ["_uri", "_split"])
    return joined_df.withColumn(output_column, row_number + col("_shift")).drop(
        *offsets.columns
    )
