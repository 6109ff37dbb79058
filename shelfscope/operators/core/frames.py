"""DataFrame helpers shared by all jobs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import StructType


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but each column is computed once per row even if it is filtered on.

    Catalyst pushes a filter below a projection by inlining the column's expression into every
    predicate that references it, which repeats expensive parsing. Wrapping the columns in a
    generator blocks this predicate pushdown. Filters on other columns still reach the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(*other_cols, inline(array(struct(*columns))))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(
    records: Sequence[dict[str, Column | str | int | float | None]],
) -> Column:
    """Return a generator that explodes each row into one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def global_sum(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def create_literal_frame(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records; unlike `createDataFrame`, starts no Python worker."""
    records_array = from_json(lit(json.dumps(records)), f"ARRAY<STRUCT<{schema}>>")
    return spark.tvf.inline(records_array)


def conform_to_schema(
    df: DataFrame,
    schema: str,
    defaults: Mapping[str, str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns to match `schema` exactly, followed by `extra_cols`.

    A missing column is filled with its SQL expression in `defaults`, or null if it has none.
    """
    source_exprs = {**defaults, **{name: name for name in df.columns}}
    cast_exprs = [
        f"CAST({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]
    return df.selectExpr(*cast_exprs, *extra_cols)
