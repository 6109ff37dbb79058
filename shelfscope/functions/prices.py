"""Tenge prices: conversion, market segments and outlier fences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Price segments in ascending order, and the boundaries between them in tenge.
SEGMENTS = ("low-priced", "middle-priced", "high-priced", "luxury")
SEGMENT_LIMITS_KZT = (80_000, 250_000, 600_000)

FENCE_FACTOR = 1.5
# A price is an outlier only if it is beyond a fence by more than this tolerance, so that
# floating-point error cannot flag a price that lies exactly on the fence.
FENCE_MARGIN_KZT = 0.001


def convert_to_kzt(amount: Column, kzt_per_unit: Column | float) -> Column:
    """Convert an amount to tenge, rounded to two decimal places."""
    return F.round(amount * kzt_per_unit, 2)


def price_segment(price_kzt: Column) -> Column:
    """Return the segment of a price; a price on a boundary belongs to the upper segment."""
    below_limit = [
        when(price_kzt < limit, segment)
        for segment, limit in zip(SEGMENTS, SEGMENT_LIMITS_KZT)
    ]
    return coalesce(*below_limit, lit(SEGMENTS[-1]))


def fence_columns(q1: Column, q3: Column) -> dict[str, Column]:
    """Compute Tukey's `low_fence` (clamped at zero) and `high_fence` from the quartiles."""
    scaled_iqr = FENCE_FACTOR * (q3 - q1)
    low = q1 - scaled_iqr
    return {
        "low_fence": when(low < 0, 0.0).otherwise(low),
        "high_fence": q3 + scaled_iqr,
    }


def is_outside_fences(
    price_kzt: Column, low_fence: Column, high_fence: Column
) -> Column:
    """Return whether a price is strictly outside the fences."""
    return (low_fence - price_kzt > FENCE_MARGIN_KZT) | (
        price_kzt - high_fence > FENCE_MARGIN_KZT
    )
