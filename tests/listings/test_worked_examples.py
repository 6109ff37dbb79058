"""Test the price views against hand-calculated results on small inputs (1 INR = 5 KZT)."""

from itertools import count

import pytest

from shelfscope.plans.listings import feed_audit, market, tracking
from shelfscope.plans.study.overview import brand_market_overview
from tests.support.compare import assert_same_rows, rows
from tests.support.inputs import (
    parse_utc,
    catalog_call,
    line,
    request,
    review,
    snapshot,
    weekly_points,
)

# Synthetic brands, one per letter.
RULES = [(idx, rf"\b{brand}\b", brand) for idx, brand in enumerate("ABCDEFGHIJKLMN")]


def make_listings(brand, *prices, category="audio", **overrides):
    """Build one listing per price for a brand. Pass "none" for unbranded listings."""
    overrides |= {"name": f"{brand} item", "main_category": category}
    return [(price, overrides) for price in prices]


@pytest.fixture
def view(spark, make_inputs):
    """Return a function that runs a view on `make_listings` groups and collects its rows."""

    def run(query, *groups):
        ids = count()
        feed = [
            line(next(ids), price, **overrides)
            for group in groups
            for price, overrides in group
        ]
        return rows(query(spark, make_inputs(listing_feed=feed, brand_rules=RULES)))

    return run


def test_top_twelve_limit_applies_before_unknown_brand_filter(view):
    single_listings = (make_listings(brand, 1) for brand in "ABCDEFGHIJKLM")
    actual = view(
        market.top_known_brands,
        make_listings("none", 1, 1, 1),
        make_listings("N", 1, 1),
        *single_listings,
    )
    assert actual == [*zip("ABCDEFGHIJ", range(2, 12), [1] * 10), ("N", 1, 2)]


def test_priciest_brands_require_three_listings_and_break_ties_by_name(view):
    too_few = make_listings("A", 900, 900)
    unbranded = make_listings("none", 900, 900, 900)
    qualified = (
        make_listings("C", 1, 2, 3),
        make_listings("B", 2, 2, 2, 2),
        make_listings("D", 1, 1, 100),
    )
    assert view(market.priciest_brands, too_few, unbranded, *qualified) == [
        ("B", 2, 10, 4),
        ("C", 3, 10, 3),
        ("D", 1, 170, 3),
    ]


def test_tied_brands_share_a_rank(view):
    brand_a = make_listings("A", 1, category="tv") + make_listings("A", 1)
    others = (
        make_listings("B", 1, 1),
        make_listings("C", 1),
        make_listings("none", 1, 1, 1),
    )
    assert view(market.brand_positions, brand_a, *others) == [
        ("A", 1, 2, 0.25, 2, "audio", 0.5),
        ("B", 1, 2, 0.25, 1, "audio", 1),
        ("C", 3, 1, 0.125, 1, "audio", 1),
    ]


def test_segment_leaders_are_top_five_and_share_denominator_includes_unbranded(view):
    rated = make_listings("F", 2, review_rating="4.5") + make_listings("F", 4)
    others = [
        *(make_listings(brand, 1) for brand in "ABCDE"),
        make_listings("none", 1, 200_000),
    ]
    assert view(
        market.segment_brand_leaders, rated, make_listings("A", 16_000), *others
    ) == [
        ("low-priced", 1, "F", 2, 0.25, 15, 4.5),
        *(
            ("low-priced", rank, brand, 1, 0.125, 5, None)
            for rank, brand in enumerate("ABCD", 2)
        ),
        ("middle-priced", 1, "A", 1, 1, 80_000, None),
    ]


def test_niche_concentration_includes_empty_and_unbranded_niches(view):
    brands = [make_listings(brand, 1) for brand in "AABCDEF"]
    assert view(
        market.niche_concentration, *brands, make_listings("none", 1, 120_000)
    ) == [
        ("audio", "low-priced", 8, 6, 0.75),
        ("audio", "luxury", 1, 0, 0),
        ("audio", "high-priced", 0, 0, None),
        ("audio", "middle-priced", 0, 0, None),
    ]


def test_only_prices_below_list_price_count_as_discounts(view):
    listed_at_100 = make_listings("A", 90, 80, 60, 10, 100, 120, actual_price="100")
    assert_same_rows(
        view(market.brand_discount_depth, listed_at_100, make_listings("none", 5)),
        [
            ("A", "low-priced", 6, 4, 0.4, 0.3),
            ("Unknown", "low-priced", 1, 0, None, None),
        ],
    )


def test_outlier_fences_are_computed_per_category(view):
    # Across all ten prices the quartiles are 32.5 and 1,000, so only 10,000 is a global outlier.
    cables = make_listings("A", 2, 4, 6, 8, 15, category="cables")
    tvs = make_listings("A", 200, 200, 200, 200, category="tv")
    audio = make_listings("A", 2000)
    assert view(market.category_price_fences, cables, tvs, audio) == [
        ("audio", 1, 10_000, 10_000, 10_000, 10_000, 10_000, 0, 1),
        ("cables", 5, 20, 30, 40, 0, 70, 1, 0),
        ("tv", 4, 1000, 1000, 1000, 1000, 1000, 0, 0),
    ]


def test_brand_candidates_are_leading_words_of_unbranded_names(view):
    zeta_prefixed = make_listings("Zeta zeta", 1) + make_listings(
        "(ZETA)", 1, category="tv"
    )
    others = (
        make_listings("2025 Zeta", 1),
        make_listings("for zeta_x", 1),
        make_listings("Zeta A", 1),
    )
    assert_same_rows(
        view(market.unknown_brand_candidates, zeta_prefixed, *others),
        [("zeta", 2, 2, 3, 2 / 3, 0.6), ("for", 1, 1, 1, 1.0, 0.2)],
    )


def test_feed_profile_distinguishes_missing_from_unparseable_values(spark, make_inputs):
    feed = [
        line(1, "₹0", name="a", review_rating="4,3", no_of_ratings="1,204"),
        line(2, "N/A", name="A", review_rating="4.3", no_of_ratings="many"),
        line(3, "\xa0", name="a", link=""),
        line(4, None, name=None, actual_price="0"),
    ]
    assert rows(
        feed_audit.feed_quality_profile(spark, make_inputs(listing_feed=feed))
    ) == [
        ("actual_price", 4, 3, 0.75, 0, 1, 1),
        ("discount_price", 4, 2, 0.5, 1, 1, 2),
        ("link", 4, 1, 0.25, 0, 0, 3),
        ("main_category", 4, 0, 0, 0, 0, 1),
        ("name", 4, 1, 0.25, 0, 0, 2),
        ("no_of_ratings", 4, 2, 0.5, 1, 0, 2),
        ("review_rating", 4, 2, 0.5, 1, 0, 2),
        ("sub_category", 4, 4, 1, 0, 0, 0),
    ]


def test_earlier_brand_rule_shadows_later_rule(spark, make_inputs):
    feed = [
        line(idx, name=name) for idx, name in enumerate(["b for a", "B", "ab", None])
    ]
    inputs = make_inputs(listing_feed=feed, brand_rules=RULES[:3])
    assert rows(feed_audit.brand_rule_coverage(spark, inputs)) == [
        (0, "A", 1, 1, 0, 0.25),
        (1, "B", 2, 1, 1, 0.25),
        (2, "C", 0, 0, 0, 0),
    ]


def test_price_gaps_compare_latest_listing_per_source(spark, make_inputs):
    feed = [
        line(1, 50, name=" Desk Fan"),
        line(2, 400, name="desk fan"),
        line(3, 1, name="desk fan", scraped_at=parse_utc("2025-07-01")),
        line(4, 100, name="Lamp"),
        line(5, 100, name="Only here"),
    ]
    products = [
        {"id": 1, "title": "DESK FAN", "price": 1},
        {"id": 2, "title": "lamp", "price": 1},
    ]
    calls = [
        catalog_call(1, "category_api", {"products": products}, request_category="home")
    ]
    inputs = make_inputs(listing_feed=feed, catalog_responses=calls)
    assert rows(tracking.cross_source_price_gaps(spark, inputs)) == [
        ("desk fan", 2, 500, 2000, "category_api", "feed_csv", 4),
        ("lamp", 2, 500, 500, "category_api", "category_api", 1),
    ]


def test_historical_prices_use_latest_valid_fx_rates_as_of_scrape_time(
    spark, make_inputs
):
    snapshots = [
        snapshot(1, "2025-07-10", rates={"KZT": 300, "INR": 100}),
        snapshot(2, "2025-07-10", rates={"KZT": 400, "INR": 100}),
        snapshot(3, "2025-07-20", rates={"KZT": 900}),
        snapshot(4, "2025-09-01"),
    ]
    days = ["2025-07-09T23:59", "2025-07-10", "2025-08-31", "2025-12-01"]
    feed = [line(idx, scraped_at=parse_utc(day)) for idx, day in enumerate(days)]
    inputs = make_inputs(listing_feed=feed, fx_snapshots=snapshots)
    prices_df = tracking.historical_fx_prices(spark, inputs)
    assert rows(prices_df.drop("scraped_at", "price_inr")) == [
        (1, 2, 400, 500, 1.25),
        (2, 2, 400, 500, 1.25),
        (3, 4, 500, 500, 1),
        (0, None, None, 500, None),
    ]


def test_reverted_price_starts_a_new_period(spark, make_inputs):
    day1, day2, day3 = (parse_utc(f"2025-07-0{day}") for day in (1, 2, 3))
    observations = [(10, day2), (20, day3), (10, day3), (10, day1), (0, day2)]
    feed = [
        line(idx, price, link="same", scraped_at=day)
        for idx, (price, day) in enumerate(observations)
    ]
    periods_df = tracking.price_change_history(spark, make_inputs(listing_feed=feed))
    assert_same_rows(
        rows(periods_df.drop("product_id")),
        [
            (1, 10.0, None, day1, day3, 2),
            (2, 20.0, 10.0, day3, day3, 1),
            (3, 10.0, 20.0, day3, None, 1),
        ],
    )


def test_price_index_uses_only_products_present_in_consecutive_months(
    spark, make_inputs
):
    prices = {
        "cut": {"07-01": 999, "07-31": 100, "08-01": 25, "10-01": 25, "11-01": 250},
        "steady": {"07-01": 10, "08-01": 10},
        "misread": {"07-01": 10, "08-01": 101},
        "newcomer": {"08-01": 5000},
    }
    observations = [
        (link, day, price)
        for link, history in prices.items()
        for day, price in history.items()
    ]
    feed = [
        line(idx, price, link=link, scraped_at=parse_utc(f"2025-{day}T23:00"))
        for idx, (link, day, price) in enumerate(observations)
    ]
    assert_same_rows(
        rows(tracking.category_price_index(spark, make_inputs(listing_feed=feed))),
        [
            ("audio", "2025-07", 3, 0, 0, 0, None, 100.0),
            ("audio", "2025-08", 4, 2, 1, 0, 0.5, 50.0),
            ("audio", "2025-10", 1, 0, 0, 0, None, 50.0),
            ("audio", "2025-11", 1, 1, 0, 1, 10.0, 500.0),
        ],
    )


def test_brand_overview_aggregates_listings_reviews_and_trends_independently(
    spark, make_inputs
):
    reviews = ("good", 5), ("good", None), ("good", 5), ("no", 2)
    inputs = make_inputs(
        brand_rules=[*RULES[:2], (9, "alias", "A")],
        listing_feed=[line(1, 10, name="A item"), line(2, 30, name="alias")],
        sentiment_weights=[("good", 0, 0, 1000)],
        raw_reviews=[
            review(idx, *fields, competitor="a store")
            for idx, fields in enumerate(reviews)
        ],
        trend_requests=[
            request(request_id, term="a phone") for request_id in (1, 2, 3)
        ],
        interest_points=weekly_points(1, [90, 20, None]) + weekly_points(2, [50]),
    )
    assert rows(brand_market_overview(spark, inputs)) == [
        ("A", 2, 100, 4, 0.25, 4, 2, 35),
        ("B", 0, None, 0, None, None, 0, None),
    ]
