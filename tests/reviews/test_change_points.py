"""Tests for competitor reputation change points, using brute-force search and synthetic shifts."""

import random
from itertools import combinations, pairwise
from math import log

from shelfscope.operators.reviews.change_points import (
    find_phase_boundaries,
    detect_reputation_phases,
)
from shelfscope.plans.reviews.reports import reputation_change_points
from shelfscope.plans.statements import build_query
from tests.support.compare import assert_same_rows, records, rows, run_sql
from tests.support.inputs import make_df

SCORED_SCHEMA = "competitor STRING, month STRING, sentiment STRING"


def _brute_force_change_points(n, k, penalty):
    def segment_cost(start, end):
        n_reviews = sum(n[start:end])
        n_negative = sum(k[start:end])
        log_likelihood = sum(
            count * log(count / n_reviews)
            for count in (n_negative, n_reviews - n_negative)
            if count
        )
        return penalty + log(sum(n)) - 2 * log_likelihood

    candidates = range(1, len(n))
    segmentations = [
        [0, *points, len(n)]
        for size in range(len(n))
        for points in combinations(candidates, size)
    ]
    costs = [
        sum(segment_cost(*segment) for segment in pairwise(boundaries))
        for boundaries in segmentations
    ]
    min_cost = min(costs)
    return next(
        boundaries
        for boundaries, cost in zip(segmentations, costs)
        if cost <= min_cost + 1e-6
    )


def test_phase_boundaries_match_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.choices((1, 2, 10, 40), k=rng.randint(1, 8))
        k = [rng.choice((0, size // 2, size, rng.randint(0, size))) for size in n]
        penalty = rng.choice((6, -log(sum(n))))
        assert find_phase_boundaries(n, k, penalty) == _brute_force_change_points(
            n, k, penalty
        )


def test_breaks_ties_by_earliest_boundary():
    assert find_phase_boundaries([50, 2, 50], [0, 1, 50], 6) == [0, 1, 3]


def test_detects_injected_shifts_and_ignores_noise(spark):
    rng = random.Random(9)
    months = [f"{year}-{month:02}" for year in (2023, 2025) for month in range(1, 13)]
    negative_rates = {f"steady {i}": [0.3] * 24 for i in range(10)}
    negative_rates["shifted"] = [0.1] * 8 + [0.7] * 9 + [0.2] * 7
    reviews = [
        (competitor, month, "negative" if rng.random() < rate else "positive")
        for competitor in negative_rates
        for month, rate in zip(months, negative_rates[competitor])
        for _ in range(80)
    ]
    reviews += [(None, "2023-01", "negative"), ("undated", None, "negative")]
    phases = records(detect_reputation_phases(make_df(spark, SCORED_SCHEMA, reviews)))
    phases.sort(key=lambda row: (row["competitor"], row["phase_no"]))
    assert [
        (row["phase_no"], row["first_month"], row["last_month"]) for row in phases
    ] == [
        (1, "2023-01", "2023-08"),
        (2, "2023-09", "2025-05"),
        (3, "2025-06", "2025-12"),
        *[(1, "2023-01", "2025-12")] * 10,
    ]
    rate_before, rate_after = (
        row["n_negative"] / row["n_reviews"] for row in phases[:2]
    )
    assert [row["share_change"] for row in phases[:2]] == [
        None,
        rate_after - rate_before,
    ]


def test_sample_phases_count_each_dated_review_once(spark, sample_dir, empty_dir):
    monthly_sql = build_query("competitor_months")
    sql = f"SELECT competitor, sum(n_reviews)::INT FROM ({monthly_sql}) GROUP BY competitor"
    expected_totals = run_sql(sql, sample_dir)
    totals_df = (
        reputation_change_points(spark, sample_dir)
        .groupBy("competitor")
        .sum("n_reviews")
    )
    assert_same_rows(rows(totals_df), zip(*expected_totals.to_pydict().values()))
    assert rows(reputation_change_points(spark, empty_dir)) == []
