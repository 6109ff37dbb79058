"""Price tiers learned from the data using one-dimensional k-means on log price.

Spark aggregates prices into a few thousand narrow bins, and dynamic programming finds the optimal
split of those bins. The within-bin variance bounds the error relative to the optimal split of the
raw prices; bins are refined until that bound is within the target approximation ratio.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, log, var_pop

from shelfscope.operators.core.bins import Bin, compute_log_bins, refine_bins
from shelfscope.operators.core.frames import create_literal_frame

TIERS = 4
# Maximum ratio of the returned split's squared error to the optimum.
MAX_APPROXIMATION_RATIO = 1.04
TIER_SCHEMA = """
    tier INT, min_price_kzt DOUBLE, max_price_kzt DOUBLE, n_listings BIGINT,
    typical_price_kzt DOUBLE"""

_BINS_PER_LOG_UNIT = 64
_BINS_TO_REFINE = 16
_SUB_BINS_PER_BIN = 64


def discover_tiers(listings: DataFrame, n_tiers: int = TIERS) -> DataFrame:
    """Cluster listings into contiguous price ranges, minimizing within-tier log-price variance.

    With fewer than `n_tiers` distinct prices, each price gets its own tier. A tier's typical price
    is its geometric mean. Realistic price distributions need only one pass over `listings`.
    """
    log_price = log("price_kzt")
    measures = [avg(log_price), var_pop(log_price)]
    bins = compute_log_bins(listings, "price_kzt", _BINS_PER_LOG_UNIT, measures)
    while True:
        boundaries, cost_between_bins = _find_best_split(bins, min(n_tiers, len(bins)))
        bins_to_refine = sorted(filter(_within_bin_cost, bins), key=_within_bin_cost)[
            -_BINS_TO_REFINE:
        ]
        if not bins_to_refine or _is_near_optimal(
            cost_between_bins, sum(map(_within_bin_cost, bins))
        ):
            break
        bins = refine_bins(
            listings, "price_kzt", bins, bins_to_refine, _SUB_BINS_PER_BIN, measures
        )

    records = [
        _summarize_tier(tier_no, bins[start:end])
        for tier_no, (start, end) in enumerate(pairwise(boundaries), start=1)
    ]
    return create_literal_frame(listings.sparkSession, records, TIER_SCHEMA)


def _mean_log_price(one: Bin) -> float:
    return one.measures[0]


def _within_bin_cost(one: Bin) -> float:
    return one.count * one.measures[1] if one.low < one.high else 0.0


def _summarize_tier(tier_no: int, bins: Sequence[Bin]) -> dict[str, float]:
    n_listings = sum(bin_.count for bin_ in bins)
    return {
        "tier": tier_no,
        "min_price_kzt": bins[0].low,
        "max_price_kzt": bins[-1].high,
        "n_listings": n_listings,
        "typical_price_kzt": math.exp(
            sum(bin_.count * _mean_log_price(bin_) for bin_ in bins) / n_listings
        ),
    }


def _find_best_split(bins: Sequence[Bin], n_tiers: int) -> tuple[list[int], float]:
    """Return the optimal tier boundaries as indices into `bins`, and the cost using bin means."""
    means = np.array([_mean_log_price(bin_) for bin_ in bins])
    counts = np.array([bin_.count for bin_ in bins], dtype=float)
    # min_cost[k, start] is the minimum cost of splitting bins[start:] into k tiers.
    min_cost = np.full((n_tiers + 1, len(bins) + 1), np.inf)
    min_cost[0, -1] = 0.0
    next_start = np.zeros(min_cost.shape, dtype=int)
    for start in reversed(range(len(bins))):
        offsets = means[start:] - means[start]
        weights = counts[start:]
        prefix_sums = np.cumsum(weights * offsets)
        first_tier_costs = np.cumsum(
            weights * offsets**2
        ) - prefix_sums**2 / np.cumsum(weights)
        candidate_costs = np.maximum(first_tier_costs, 0.0) + min_cost[:-1, start + 1 :]
        min_cost[1:, start] = candidate_costs.min(axis=1)
        next_start[1:, start] = start + 1 + candidate_costs.argmin(axis=1)

    boundaries = [0]
    for remaining in range(n_tiers, 0, -1):
        boundaries.append(next_start[remaining, boundaries[-1]])
    return boundaries, min_cost[n_tiers, 0]


def _is_near_optimal(cost_between_bins: float, cost_within_bins: float) -> bool:
    # Replacing each price with its bin mean changes the square root of any split's cost by at most
    # sqrt(cost_within_bins), which gives a lower bound on the optimal cost.
    lower_bound = (
        max(math.sqrt(cost_between_bins) - math.sqrt(cost_within_bins), 0.0) ** 2
    )
    return cost_between_bins + cost_within_bins <= MAX_APPROXIMATION_RATIO * lower_bound
