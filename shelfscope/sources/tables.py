"""Schemas and I/O for input tables, each a `<name>.parquet` file or folder in the input folder."""

from collections.abc import Iterable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.errors import MissingColumnError
from shelfscope.operators.core.frames import conform_to_schema, create_literal_frame
from shelfscope.session import run_concurrently
from shelfscope.storage.files import exists, join_path, require_path, total_size

SCHEMAS = {
    "listing_feed": """
        row_id BIGINT, name STRING, main_category STRING, sub_category STRING, link STRING,
        discount_price STRING, actual_price STRING, review_rating STRING, no_of_ratings STRING,
        scraped_at TIMESTAMP""",
    "catalog_responses": """
        response_id BIGINT, api STRING, endpoint STRING, request_category STRING, http_status INT,
        body STRING, fetched_at TIMESTAMP""",
    "watched_products": """
        watch_id BIGINT, source STRING, brand STRING, product_name STRING, category STRING,
        url STRING, price_patterns ARRAY<STRING>, currency_original STRING""",
    "store_pages": """
        fetch_id BIGINT, url STRING, http_status INT, html STRING, fetched_at TIMESTAMP""",
    "fx_snapshots": "snapshot_id BIGINT, http_status INT, body STRING, fetched_at TIMESTAMP",
    "brand_rules": "rule_no BIGINT, brand_pattern STRING, brand STRING",
    "review_responses": """
        response_id BIGINT, source STRING, competitor STRING, http_status INT, body STRING,
        collected_at TIMESTAMP""",
    "raw_reviews": """
        review_id BIGINT, source STRING, competitor STRING, rating STRING, text STRING,
        created_at STRING, url STRING, collected_at TIMESTAMP""",
    "sentiment_weights": "token STRING, w_negative INT, w_neutral INT, w_positive INT",
    "topic_keywords": "topic STRING, keyword STRING",
    "trend_requests": """
        series_id BIGINT, term STRING, geo STRING, start_date DATE, end_date DATE, freq STRING""",
    "interest_points": """
        series_id BIGINT, point_date DATE, interest INT, is_partial BOOLEAN,
        fetched_at TIMESTAMP""",
}
# Below this much compressed input, task startup overhead exceeds the parsing time.
_MIN_BYTES_PER_TASK = 256 * 1024


def column_names(name: str) -> list[str]:
    """Return the declared column names of an input table."""
    return StructType.fromDDL(SCHEMAS[name]).names


def table_path(input_dir: str, name: str) -> str:
    """Return the path of table `name` in an input folder."""
    return join_path(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(input_dir, name)
    require_path(spark, path, f"input table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table whose rows are expensive to parse; see `repartition_if_needed`."""
    return repartition_if_needed(read_table(spark, input_dir, name))


def repartition_if_needed(df: DataFrame, loads: int = 1) -> DataFrame:
    """Repartition a scan by its first column if it has too few file splits to keep the cores busy.

    Parsing text costs far more than shuffling it. Large inputs already have enough splits and are
    returned unchanged. If the scan is processed in several `loads`, each covers only some splits.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = ceil(df.rdd.getNumPartitions() / loads)
    if 2 * n_splits > n_cores:
        return df
    n_tasks = min(
        n_cores, total_size(spark, df.inputFiles()) // (loads * _MIN_BYTES_PER_TASK)
    )
    return df.repartition(n_tasks, df.columns[0]) if n_tasks >= 2 * n_splits > 0 else df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_literal_frame(spark, [], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def read_existing_rows(
    spark: SparkSession, input_dir: str, name: str, extras: Sequence[str] = ()
) -> DataFrame:
    """Read an input table's rows, if any, with its declared columns and string columns `extras`."""
    schema = ", ".join([SCHEMAS[name], *(f"{extra} STRING" for extra in extras)])
    return read_or_empty(spark, table_path(input_dir, name), schema)


def append_to_table(
    df: DataFrame, input_dir: str, name: str, extras: Sequence[str] = ()
) -> DataFrame:
    """Append to an input table that is a folder or does not exist yet, and return all its rows."""
    writer = conform_to_schema(df, SCHEMAS[name], {}, extras).write.mode("append")
    writer.parquet(table_path(input_dir, name))
    return read_existing_rows(df.sparkSession, input_dir, name, extras)


def next_free_id(spark: SparkSession, input_dir: str, name: str) -> int:
    """Return the maximum of a table's first column plus one, or 1 if it has no values."""
    table = read_existing_rows(spark, input_dir, name)
    return (table.agg(F.max(table.columns[0])).first()[0] or 0) + 1


def check_inputs(spark: SparkSession, input_dir: str, names: Iterable[str]) -> None:
    """Validate that each table exists with all its columns, as missing ones would read as null."""
    run_concurrently(
        spark, *(partial(_check_input, spark, input_dir, name) for name in names)
    )


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise `MissingColumnError`, including `description`, if `df` lacks a required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{description} lacks the column(s) {', '.join(missing)}"
        )


def _check_input(spark: SparkSession, input_dir: str, name: str) -> None:
    path = table_path(input_dir, name)
    require_path(spark, path, f"input table {name}")
    require_columns(spark.read.parquet(path), column_names(name), f"input table {name}")
