"""Exact, linearly interpolated quantiles without collecting a group's values in one task.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module counts
values in logarithmic buckets instead. Cumulative counts identify the few buckets that contain the
target ranks, and only those are refined. Null values are ignored.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from shelfscope.operators.core.bins import (
    Bin,
    compute_log_bins,
    log_bucket,
    refine_bins,
)

# Buckets per log unit at each refinement step; powers of two, so that buckets nest.
# One step narrows a quantile to a 0.1% range, which contains few distinct monetary amounts.
# Two steps narrow it to a range with few distinct doubles, which suits computed ratios.
MONEY_RESOLUTIONS = (2**10,)
RATIO_RESOLUTIONS = (2**16, 2**36)

_FIRST_BINS_PER_LOG_UNIT = 2**8
_PIECES_PER_BIN = 2**14


def global_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    weight: Column | int = 1,
) -> list[float | None]:
    """Compute quantiles of a whole column, usually in two passes.

    Each row counts as `weight` occurrences. Every quantile is `None` if the column has no values.
    """
    bins = compute_log_bins(df, value_col, _FIRST_BINS_PER_LOG_UNIT, weight=weight)
    if not bins:
        return [None] * len(probabilities)
    positions = [p * (sum(bin_.count for bin_ in bins) - 1) for p in probabilities]
    ranks = [
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    ]
    while bins_to_refine := {
        bin_ for bin_ in _find_bins_at_ranks(bins, ranks) if bin_.low < bin_.high
    }:
        bins = refine_bins(
            df, value_col, bins, sorted(bins_to_refine), _PIECES_PER_BIN, weight=weight
        )
    values = [bin_.low for bin_ in _find_bins_at_ranks(bins, ranks)]
    return [
        lower if lower == upper else lower + (upper - lower) * (position % 1)
        for position, lower, upper in zip(positions, values[::2], values[1::2])
    ]


def group_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    resolutions: Sequence[int] = MONEY_RESOLUTIONS,
) -> DataFrame:
    """Compute quantiles per non-null `by` group; `quantiles` maps output names to probabilities."""
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, col(value_col).alias("_value"))
        .agg(count("*").alias("_count"))
    )
    # Make the join keys non-nullable, or Spark adds a null filter that prevents reusing `counts`.
    buckets = [
        coalesce(log_bucket("_value", resolution), lit(0)) for resolution in resolutions
    ]
    cell_size = F.sum("_count").alias("_count")

    totals = counts.groupBy(*by, buckets[0].alias("_cell")).agg(cell_size)
    group_size = F.sum("_count").over(Window.partitionBy(*by))
    totals = totals.withColumns({"_n": group_size, "_start": lit(0)})
    target_cells = _filter_cells_by_rank(totals, by, quantiles.values())

    for parent_bucket, child_bucket in pairwise([*buckets, col("_value")]):
        parent_keys = [*by, "_outer"]
        totals = (
            counts.withColumn("_outer", parent_bucket)
            .join(
                target_cells.selectExpr(*by, "_cell AS _outer", "_n", "_start"),
                parent_keys,
            )
            .groupBy(*parent_keys, "_n", "_start", child_bucket.alias("_cell"))
            .agg(cell_size)
        )
        target_cells = _filter_cells_by_rank(totals, parent_keys, quantiles.values())

    return target_cells.groupBy(*by).agg(
        *(_interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def _find_bins_at_ranks(bins: Sequence[Bin], ranks: Iterable[int]) -> list[Bin]:
    cumulative_counts = list(accumulate(bin_.count for bin_ in bins))
    return [bins[bisect_right(cumulative_counts, rank)] for rank in ranks]


def _filter_cells_by_rank(
    totals: DataFrame, parent_keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Shift `_start` from the parent's first rank to the cell's; keep cells with a target rank."""
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*parent_keys).orderBy("_cell")
    )
    ranked_cells = totals.withColumn(
        "_start", expr("_start - _count") + cumulative_count
    )
    predicates = [
        _contains_rank_sql(round_fn, p)
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return ranked_cells.filter(" OR ".join(predicates))


def _quantile_position_sql(probability: float) -> str:
    return f"(_n - 1) * {probability}D"


def _contains_rank_sql(round_fn: str, probability: float) -> str:
    rank = f"{round_fn}({_quantile_position_sql(probability)})"
    return f"({rank} >= _start AND {rank} < _start + _count)"


def _interpolate_quantile(probability: float) -> Column:
    lower = f"max(_cell) FILTER (WHERE {_contains_rank_sql('floor', probability)})"
    upper = f"max(_cell) FILTER (WHERE {_contains_rank_sql('ceil', probability)})"
    fraction = f"max({_quantile_position_sql(probability)} % 1)"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )
