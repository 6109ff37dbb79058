"""Change point detection on each competitor's monthly share of negative reviews.

Each monthly series is segmented into phases by optimal partitioning (Jackson et al., 2005). A
phase's cost is its binomial deviance plus a penalty that guards against fitting noise. Spark
aggregates reviews to counts per competitor and month. The search uses only those counts, so its
runtime depends on the number of months rather than the number of reviews.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    get,
    posexplode,
    sort_array,
    struct,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The penalty per phase is this value plus the log of the competitor's review count.
PHASE_PENALTY = 6.0

_TIE_TOLERANCE = 1e-6
_PHASES_SCHEMA = (
    "ARRAY<STRUCT<first: BIGINT, last: BIGINT, n_reviews: BIGINT, n_negative: BIGINT>>"
)


def detect_reputation_phases(
    scored: DataFrame, penalty: float = PHASE_PENALTY
) -> DataFrame:
    """Return one row per competitor and phase, with its negative share and phase-over-phase change.

    Reviews with a null competitor or month are dropped, and months without reviews are skipped.
    """
    monthly_counts = (
        scored.dropna(subset=["competitor", "month"])
        .groupBy("competitor", "month")
        .agg(count("*").alias("n"), count_if(col("sentiment") == "negative").alias("k"))
        .groupBy("competitor")
        .agg(sort_array(collect_list(struct("month", "n", "k"))).alias("months"))
    )

    @arrow_udf(_PHASES_SCHEMA)
    def detect_phases(n_reviews: pa.Array, n_negative: pa.Array) -> pa.Array:
        counts = zip(n_reviews.to_pylist(), n_negative.to_pylist())
        return pa.array([_split_into_phases(n, k, penalty) for n, k in counts])

    phase = col("phase")
    previous_phase = get("phases", col("no") - 1)
    share, previous_share = (
        p["n_negative"] / p["n_reviews"] for p in (phase, previous_phase)
    )
    # Mark the UDF nondeterministic so that Catalyst does not rerun it to filter out empty arrays.
    segmented = monthly_counts.withColumn(
        "phases", detect_phases.asNondeterministic()("months.n", "months.k")
    )
    return segmented.select("*", posexplode("phases").alias("no", "phase")).select(
        "competitor",
        (col("no") + 1).alias("phase_no"),
        col("months.month")[phase["first"]].alias("first_month"),
        col("months.month")[phase["last"]].alias("last_month"),
        "phase.n_reviews",
        "phase.n_negative",
        share.alias("share_negative"),
        (share - previous_share).alias("share_change"),
    )


def find_phase_boundaries(
    n_reviews: list[int], n_negative: list[int], penalty: float
) -> list[int]:
    """Return each phase's start index in the optimal split, followed by the exclusive end index.

    Splits within 1e-6 of the minimum cost are tied. Ties are broken by fewest phases, then by the
    earlier boundary at the first position where the splits differ.
    """
    n_months = len(n_reviews)
    cum_reviews = np.cumsum([0, *n_reviews])
    cum_negative = np.cumsum([0, *n_negative])

    def compute_phase_costs(start: int) -> np.ndarray:
        """Return the cost of a phase from `start` to each possible end."""
        reviews = cum_reviews[start + 1 :] - cum_reviews[start]
        negative = cum_negative[start + 1 :] - cum_negative[start]
        class_counts = np.stack([negative, reviews - negative])
        return (
            penalty
            + np.log(cum_reviews[-1])
            - 2 * (class_counts * np.log(class_counts.clip(1) / reviews)).sum(axis=0)
        )

    min_cost = np.zeros(n_months + 1)
    for start in reversed(range(n_months)):
        min_cost[start] = (compute_phase_costs(start) + min_cost[start + 1 :]).min()

    # suffix_costs[p][start] is the minimum cost of the months from `start` on in exactly p phases.
    suffix_costs = [np.append(np.full(n_months, np.inf), 0.0)]
    while suffix_costs[-1][0] > min_cost[0] + _TIE_TOLERANCE:
        next_costs = [
            (compute_phase_costs(start) + suffix_costs[-1][start + 1 :]).min()
            for start in range(n_months)
        ]
        suffix_costs.append(np.append(next_costs, np.inf))

    boundaries = [0]
    cost_budget = min_cost[0] + _TIE_TOLERANCE
    for suffix_cost in reversed(suffix_costs[:-1]):
        phase_costs = compute_phase_costs(boundaries[-1])
        total_costs = phase_costs + suffix_cost[boundaries[-1] + 1 :]
        end_offset = int(np.argmax(total_costs <= max(cost_budget, total_costs.min())))
        cost_budget -= phase_costs[end_offset]
        boundaries.append(boundaries[-1] + end_offset + 1)
    return boundaries


def _split_into_phases(n: list[int], k: list[int], penalty: float) -> list[dict]:
    return [
        {
            "first": start,
            "last": end - 1,
            "n_reviews": sum(n[start:end]),
            "n_negative": sum(k[start:end]),
        }
        for start, end in pairwise(find_phase_boundaries(n, k, penalty))
    ]
