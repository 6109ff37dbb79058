"""Distributed running totals (prefix sums) for tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from shelfscope.operators.core.frames import unique_column_name
from shelfscope.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running totals; `totals` maps each output name to the column to sum.

    Rows that tie in `order` share the same total. Totals restart for each group of the `within`
    columns, which must be non-null. The data is range-partitioned, and each partition's running
    sums are offset by the totals of the preceding partitions, so a task sees at most one row from
    each other partition.
    """
    partition_col = unique_column_name("stretch", df)
    offset_col = unique_column_name("before", df)
    partitioned = df.repartitionByRange(*within, *order).withColumn(
        partition_col, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both passes the same partitions.
    partitioned = materialize(partitioned, "ranges")

    offset_window = Window.partitionBy(*within).orderBy(partition_col)
    offset_exprs = (
        (F.sum(name).over(offset_window) - col(name)).alias(name) for name in totals
    )
    offsets = (
        partitioned.groupBy(*within, partition_col)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(*within, partition_col, struct(*offset_exprs).alias(offset_col))
    )
    local_window = Window.partitionBy(*within, partition_col).orderBy(*order)
    sums = {
        name: col(offset_col)[name] + F.sum(column).over(local_window)
        for name, column in totals.items()
    }
    return (
        partitioned.join(offsets, [*within, partition_col])
        .withColumns(sums)
        .drop(partition_col, offset_col)
    )
