"""Read HTTP calls saved by a collector as UTF-8 text files, in one folder per input table.

`calls` holds JSON Lines files with the table's columns, and `bodies` one response or page per file.
Both are optional. A file named `<id>.<extension>` directly in `bodies` is the body of the call with
that ID. Other files get an ID hashed from their path and content, so distinct files stay separate.

A file with no matching line in `calls` is a standalone call with status 200 and the file's
modification time. Partition folders (`<column>=<value>`, with `/` as `%2F`) supply other columns.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    sha2,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
)

from shelfscope.functions.text import null_if_empty, percent_decode
from shelfscope.operators.core.frames import conform_to_schema, create_literal_frame
from shelfscope.sources.calls import HTTP_OK
from shelfscope.sources.ledger import missing_column_reason, row_version
from shelfscope.sources.tables import SCHEMAS, column_names
from shelfscope.storage.files import exists
from shelfscope.storage.text_files import read_json_lines


class CallColumns(NamedTuple):
    """The names of a call table's ID, timestamp and body columns."""

    call_id: str
    called_at: str
    body: str


CALL_TABLES = {
    "fx_snapshots": CallColumns("snapshot_id", "fetched_at", "body"),
    "catalog_responses": CallColumns("response_id", "fetched_at", "body"),
    "review_responses": CallColumns("response_id", "collected_at", "body"),
    "store_pages": CallColumns("fetch_id", "fetched_at", "html"),
}
# Columns that downstream jobs require in addition to the call's ID and timestamp.
REQUIRED_COLUMNS = {
    "fx_snapshots": (),
    "catalog_responses": ("api", "endpoint"),
    "review_responses": ("source", "competitor"),
    "store_pages": ("url",),
}
CALL_SCHEMA = """
    input_table STRING, call_id BIGINT, called_at TIMESTAMP, http_status INT, api STRING,
    endpoint STRING, request_category STRING, source STRING, competitor STRING, url STRING,
    body STRING"""


def read_listed_calls(
    spark: SparkSession, folder: str, table: str, file_filter: Column
) -> DataFrame:
    """Read lines from the `calls` files matching `file_filter`, with `list_path` and `entry`."""
    if not exists(spark, folder):
        schema = f"list_path STRING, line STRING, entry STRUCT<{SCHEMAS[table]}>"
        return create_literal_frame(spark, [], schema)
    lines = read_json_lines(spark, [folder], SCHEMAS[table]).filter(file_filter)
    return lines.select(percent_decode(col("uri")).alias("list_path"), "line", "entry")


def build_candidate_calls(
    listed: DataFrame, body_files: DataFrame, table: str
) -> DataFrame:
    """Combine listed calls with the `Ledger.scan` of `bodies` into candidate rows for `reconcile`.

    Each row has the table's columns, its source paths and a rejection reason in `problem`, if any.
    """
    call_columns = CALL_TABLES[table]
    filename_id = regexp_extract("path", r"^/(-?[0-9]+)\.\p{Alpha}\w*$", 1).try_cast(
        "long"
    )
    hashed_id = shiftrightunsigned(xxhash64(substr("path", lit(2)), "text"), 1)
    body_files = body_files.withColumn("key", coalesce(filename_id, hashed_id))
    listed = listed.withColumn("key", col("entry")[call_columns.call_id])
    is_listed = col("line").isNotNull()

    unlisted_values = {name: _partition_value(name) for name in column_names(table)}
    unlisted_values |= {
        "http_status": lit(HTTP_OK),
        call_columns.called_at: col("modified_at"),
    }
    columns = {
        name: when(is_listed, col("entry")[name]).otherwise(value)
        for name, value in unlisted_values.items()
    }
    inline_body = col("entry")[call_columns.body]
    columns |= {
        call_columns.call_id: col("key"),
        call_columns.body: coalesce(inline_body, "text"),
    }
    rejection_reason = (
        when(is_listed & col("entry").isNull(), "unreadable_line")
        .when(col("was_read") & col("text").isNull(), "not_utf8")
        .when(sha2(inline_body, 256) != col("digest"), "two_bodies")
        .otherwise(
            missing_column_reason(
                call_columns.call_id, *REQUIRED_COLUMNS[table], call_columns.called_at
            )
        )
    )
    return (
        _join_lines_to_files(listed, body_files)
        .filter(is_listed | ~col("was_imported"))
        .withColumns(columns)
        .withColumn("problem", rejection_reason)
        .select(
            *columns,
            "key",
            _call_version(table, coalesce("digest", sha2(call_columns.body, 256))),
            "problem",
            "path",
            "list_path",
            when(col("problem").isNotNull(), col("line")).alias("line"),
        )
    )


def stored_versions(calls: DataFrame, table: str) -> DataFrame:
    """Return the `key` and `version` of each call in an input table."""
    call_columns = CALL_TABLES[table]
    return calls.select(
        col(call_columns.call_id).alias("key"),
        _call_version(table, sha2(call_columns.body, 256)),
    )


def to_call_schema(calls: DataFrame, table: str) -> DataFrame:
    """Conform rows from any of the `CALL_TABLES` to `CALL_SCHEMA`."""
    column_mapping = CALL_TABLES[table]._asdict() | {"input_table": f"'{table}'"}
    return conform_to_schema(calls, CALL_SCHEMA, column_mapping)


def _join_lines_to_files(listed: DataFrame, body_files: DataFrame) -> DataFrame:
    """Full outer join on `key`, without shuffling lines that cannot match a file."""
    if body_files.isEmpty():
        return listed.unionByName(body_files, allowMissingColumns=True)
    joined = listed.filter("key IS NOT NULL").join(body_files, "key", "full")
    return joined.unionByName(listed.filter("key IS NULL"), allowMissingColumns=True)


def _call_version(table: str, body_digest: Column) -> Column:
    metadata_columns = [
        name for name in column_names(table) if name != CALL_TABLES[table].body
    ]
    return row_version(*metadata_columns, body_digest.alias("body"))


def _partition_value(column: str) -> Column:
    return percent_decode(
        null_if_empty(regexp_extract("path", f"/{column}=([^/]*)/", 1))
    )
