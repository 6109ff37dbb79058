"""Tests for histogram edge cases, price tiers against brute force, and sketch error bounds."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfscope.operators.listings.feed_quality import find_frequent_links
from shelfscope.operators.listings.price_levels import compute_histograms
from shelfscope.operators.listings.price_tiers import (
    MAX_APPROXIMATION_RATIO,
    discover_tiers,
)
from shelfscope.plans.listings import feed_audit, market
from shelfscope.plans.statements import build_query
from tests.support.compare import records, rows, run_sql
from tests.support.inputs import make_df


def _listings(spark, prices):
    return make_df(spark, "price_kzt DOUBLE", [(float(price),) for price in prices])


@pytest.mark.parametrize("prices", [[500, 500], list(range(10, 131)), [2e6, 3e6, 9e6]])
def test_histograms_match_numpy(spark, prices):
    counts, edges = np.histogram(prices, bins=60)
    actual = compute_histograms(_listings(spark, prices))
    bins = rows(actual.filter("scope = 'all'"), "bin_no", "bin_low", "n_listings")
    assert [count for *_, count in bins] == list(counts)
    assert [low for _, low, _ in bins] == pytest.approx(edges[:-1])
    assert actual.count() == (120 if min(prices) <= 1e6 else 60)


def _cost(groups):
    return sum(np.var(np.log(group)) * len(group) for group in groups)


@pytest.mark.parametrize(
    "prices",
    [
        [round(random.Random(n).lognormvariate(9, 1.5), 2) for n in range(30)]
        + [499.0] * 200,
        [1e6 + cents / 100 for cents in (0, 1, 2, 50, 51, 52, 200, 203)] + [5.0],
        [100.0, 100.01, 100.01, 100.02],
        [7.0],
    ],
    ids=[
        "spread with a hot price",
        "clusters inside one bin",
        "three prices",
        "one price",
    ],
)
def test_tier_cost_is_within_approximation_ratio_of_optimum(spark, prices):
    distinct_prices = sorted(set(prices))
    n_tiers = min(4, len(distinct_prices))
    optimal_cost = min(
        _cost(
            [p for p in prices if low <= p < high]
            for low, high in pairwise([0, *cuts, np.inf])
        )
        for cuts in combinations(distinct_prices[1:], n_tiers - 1)
    )
    tiers = rows(discover_tiers(_listings(spark, prices)))
    groups = [[p for p in prices if low <= p <= high] for _, low, high, _, _ in tiers]
    assert [tier[0] for tier in tiers] == list(range(1, n_tiers + 1))
    assert [p for group in groups for p in sorted(group)] == sorted(prices)
    assert [tier[3] for tier in tiers] == [len(group) for group in groups]
    assert [tier[4] for tier in tiers] == pytest.approx(
        [np.exp(np.log(g).mean()) for g in groups]
    )
    assert _cost(groups) <= MAX_APPROXIMATION_RATIO * optimal_cost


def test_approx_quartiles_are_within_rank_error_bound(spark, sample_dir):
    groups = defaultdict(list)
    for listing in run_sql(
        build_query("listing_dataset_build"), sample_dir
    ).to_pylist():
        groups["all", ""].append(listing["price_kzt"])
        groups["category", listing["category"]].append(listing["price_kzt"])
    estimates = records(market.approx_price_quartiles(spark, sample_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = np.array(groups[row["scope"], row["category"]])
        n = row["n_listings"]
        assert n == len(prices)
        assert row["high_fence"] == pytest.approx(2.5 * row["q3"] - 1.5 * row["q1"])
        for name, p in [("q1", 0.25), ("median_price", 0.5), ("q3", 0.75)]:
            assert (prices < row[name]).sum() <= (p + 0.001) * n + 1
            assert (prices <= row[name]).sum() >= (p - 0.001) * n - 1


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    inputs = request.getfixturevalue(folder)
    exact_sql = f"""
        SELECT coalesce(strftime(scraped_at, '%Y-%m'), 'all') AS label, count(*),
            count(DISTINCT product_id), count(DISTINCT brand), count(DISTINCT category)
        FROM ({build_query("feed_listings")}) GROUP BY ROLLUP (strftime(scraped_at, '%Y-%m'))
        ORDER BY label"""
    expected = [tuple(row.values()) for row in run_sql(exact_sql, inputs).to_pylist()]
    actual = rows(feed_audit.approx_distinct_counts(spark, inputs))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05) for row in expected
    ]


def test_finds_frequent_links_when_cardinality_exceeds_sketch_capacity(spark):
    link_expr = """CASE WHEN id % 3 = 0 THEN if(id % 2 = 0, ' HOT ', 'hot')
        WHEN id % 3 = 1 THEN concat('rare ', id)
        WHEN id % 100 = 2 THEN if(id % 200 = 2, ' ', NULL)
        ELSE concat('warm ', floor(sqrt(id))) END"""
    feed = spark.range(0, 300_000, numPartitions=7).select(
        expr(link_expr).alias("link")
    )
    counts = Counter(
        link.strip().lower() for link in feed.toArrow()["link"].to_pylist() if link
    )
    del counts[""]
    total = counts.total()
    actual = rows(find_frequent_links(feed))
    assert {key for key, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for key, estimate, n_total in actual:
        assert n_total == total
        assert counts[key] >= 0.0005 * total
        assert abs(estimate - counts[key]) <= 0.0005 * total


@pytest.mark.parametrize(
    "query",
    [
        market.price_tier_discovery,
        market.approx_price_quartiles,
        feed_audit.approx_distinct_counts,
        feed_audit.approx_repeated_links,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
