"""Read and write the CSV dialect used for all files exchanged with analysts.

Files are UTF-8 with a header, escape quotes by doubling them, and may have multiline quoted cells.
A leading byte-order mark is accepted. Spark's defaults would trim cells and use backslash escapes.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from shelfscope.session import run_concurrently
from shelfscope.storage.files import join_path, replacing_writer

# Strings that spreadsheet and DataFrame tools write for a missing value.
MISSING_VALUE_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Limit file size, since `read_csv` reads each file in one task. See `csv_exports` for other files.
ROWS_PER_FILE = 500_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted cells.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}


def write_csv(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as a folder of CSV files, overwriting any previous output."""
    replacing_writer(frame, path, partition_by).format("csv").options(
        **_DIALECT, **_WRITE_OPTIONS
    ).save()


def store_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with `write_csv` and return a scan of the written files."""
    write_csv(frame, path)
    return read_csv(frame.sparkSession, path, frame.schema)


def store_csv_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables concurrently with `store_csv`, each to a subfolder named after it."""
    writes = [
        partial(store_csv, table, join_path(folder, name))
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files whose headers match `schema`; empty cells load as null.

    A header mismatch or malformed record fails the read rather than silently shifting values.
    """
    return spark.read.schema(schema).options(**_DIALECT, **_READ_OPTIONS).csv(path)


def nullify_missing_markers(frame: DataFrame) -> DataFrame:
    """Replace strings that exactly match a missing-value marker with null."""
    string_columns = [name for name, dtype in frame.dtypes if dtype == "string"]
    return frame.withColumns(
        {
            name: when(~frame[name].isin(*MISSING_VALUE_MARKERS), frame[name])
            for name in string_columns
        }
    )
