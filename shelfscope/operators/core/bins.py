"""Bounded-size histograms of a numeric column, with selective bin refinement."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, when


class Bin(NamedTuple):
    """A histogram bin: the observed minimum and maximum, the count, and any extra aggregates."""

    low: float
    high: float
    count: int
    measures: tuple[float, ...]


def log_bucket(value_col: str, bins_per_log_unit: int) -> Column:
    """Return a non-decreasing log-scale bucket id. Buckets widen with the value's magnitude."""
    return expr(
        f"floor(sign({value_col}) * log1p(abs({value_col})) * {bins_per_log_unit})"
    )


def compute_log_bins(
    df: DataFrame,
    value_col: str,
    bins_per_log_unit: int,
    measures: Sequence[Column] = (),
    weight: Column | int = 1,
) -> list[Bin]:
    """Return the non-empty `log_bucket` bins in ascending order.

    Values from 0 to a trillion produce at most 28 * `bins_per_log_unit` bins. Each row contributes
    `weight` to its bin's count.
    """
    return _collect_bins(
        df, value_col, log_bucket(value_col, bins_per_log_unit), measures, weight
    )


def refine_bins(
    df: DataFrame,
    value_col: str,
    bins: Sequence[Bin],
    bins_to_split: Sequence[Bin],
    n_sub_bins: int,
    measures: Sequence[Column] = (),
    weight: Column | int = 1,
) -> list[Bin]:
    """Return `bins` with each of `bins_to_split` divided into `n_sub_bins` sub-bins.

    Each bin to split must contain more than one distinct value.
    """
    value = col(value_col)
    # A bin's maximum gets its own sub-bin, so even a bin with an infinite upper bound shrinks.
    sub_bin_ids = [
        when(value == high, (2 * index + 1) * n_sub_bins + 1).when(
            value.between(low, high),
            floor((2 * index + (value - low) / (high - low)) * n_sub_bins),
        )
        for index, (low, high, *_) in enumerate(bins_to_split)
    ]
    sub_bins = _collect_bins(df, value_col, coalesce(*sub_bin_ids), measures, weight)
    return sorted([*(bin_ for bin_ in bins if bin_ not in bins_to_split), *sub_bins])


def _collect_bins(
    df: DataFrame,
    value_col: str,
    bin_id: Column,
    measures: Sequence[Column],
    weight: Column | int,
) -> list[Bin]:
    bins = (
        df.filter(bin_id.isNotNull())
        .groupBy(bin_id)
        .agg(F.min(value_col), F.max(value_col), F.sum(lit(weight)), *measures)
        .collect()
    )
    return sorted(
        Bin(low, high, count, tuple(rest)) for _, low, high, count, *rest in bins
    )
