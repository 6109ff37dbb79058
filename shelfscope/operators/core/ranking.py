"""Top-N and ranking helpers that avoid sorting a whole table in one task.

`order` is a list of ascending sort keys; negate a numeric key to sort it in descending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, with a 1-based row number in `place`."""
    return with_row_number(df.orderBy(*order).limit(n), order)


def with_row_number(small_df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based row number as `place`. The input must be small enough to fit in one task."""
    keyed_row = struct(struct(*order).alias("key"), struct("*").alias("row"))
    return (
        small_df.agg(sort_array(collect_list(keyed_row)).alias("rows"))
        .select(posexplode("rows.row").alias("position", "row"))
        .selectExpr("row.*", "position + 1 AS place")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group by `order`, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_row_number_by_count(
    df: DataFrame, count_col: str, tiebreak_col: str
) -> DataFrame:
    """Add a 1-based row number as `place`, by descending `count_col`, to input of any size."""
    position_in_tie = F.row_number().over(
        Window.partitionBy(count_col).orderBy(tiebreak_col)
    )
    row_number = (col("place") + position_in_tie - 1).cast("int")
    return with_rank_by_count(df, count_col).withColumn("place", row_number)


def with_rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add the rank `place`: 1 plus the number of rows with a higher count, so ties share a rank.

    Only the distinct counts are sorted and broadcast. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("tied"))
        .select(
            count_col,
            (coalesce(F.sum("tied").over(preceding_window), lit(0)) + 1).alias("place"),
        )
    )
    return df.join(broadcast(ranks), count_col)
