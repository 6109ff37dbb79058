"""Tests for review views on small synthetic inputs with hand-computed expected results."""

import pytest

from shelfscope.plans.reviews import collection, reports
from tests.support.compare import assert_same_rows, rows
from tests.support.inputs import social_response, review, review_call

WEIGHTS = [("bad", 1000, 0, 0), ("fine", 0, 1000, 0), ("good", 0, 0, 1000)]
REVIEW_FIELDS = ("response_id", "item_no", "rating", "text", "created_at", "url")


@pytest.fixture
def view(spark, make_inputs):
    """Return a function that runs a view on reviews given as (text, rating, month of 2025)."""

    def run_view(query, *review_specs, **tables):
        reviews = [
            review(review_id, text, rating, created_at=month and f"2025-{month:02d}-10")
            for review_id, (text, rating, month) in enumerate(review_specs)
        ]
        return query(
            spark, make_inputs(raw_reviews=reviews, sentiment_weights=WEIGHTS, **tables)
        )

    return run_view


def test_directory_reviews_use_nested_items_or_fall_back_to_top_level(
    spark, make_inputs
):
    nested = [
        {"text": " "},
        {
            "text": " first\xa0",
            "rating": " 4.5",
            "date_created": "",
            "created_at": "",
            "url": "u",
        },
    ]
    top_level = [
        {"text": "second", "rating": "five", "date_created": "d", "created_at": "c"}
    ]
    call = review_call(
        1, "directory", {"result": {"items": nested}, "items": top_level}
    )
    calls = [
        call,
        call,
        review_call(2, "directory", {"result": {"items": []}, "items": top_level}),
    ]
    calls.append(review_call(3, "directory", {"items": top_level}, http_status=500))
    reviews_df = collection.directory_reviews(
        spark, make_inputs(review_responses=calls)
    )
    assert rows(reviews_df, *REVIEW_FIELDS) == [
        (1, 1, 4.5, "first", "", "u"),
        (2, 0, None, "second", "d", None),
    ]


def test_maps_reviews_inherit_place_url_but_not_place_rating(spark, make_inputs):
    relative_time = {"relative_time_description": "a week ago"}
    items = [
        {"text": "a", "rating": 2, "time": 1700000000} | relative_time,
        {"text": "b", "time": 0} | relative_time,
        {"text": "c", "time": "0"} | relative_time,
        {"text": "d", "time": ""},
    ]
    call = review_call(
        1, "maps", {"result": {"url": "place", "rating": 5, "reviews": items}}
    )
    reviews_df = collection.maps_reviews(spark, make_inputs(review_responses=[call]))
    assert rows(reviews_df, *REVIEW_FIELDS) == [
        (1, 0, 2, "a", "1700000000", "place"),
        (1, 1, None, "b", "a week ago", "place"),
        (1, 2, None, "c", "0", "place"),
        (1, 3, None, "d", None, "place"),
    ]


def test_dashboard_keeps_competitor_with_empty_name(spark, make_inputs):
    inputs = make_inputs(review_responses=[social_response(1, "good", competitor="")])
    assert rows(collection.review_dashboard_refresh(spark, inputs), "competitor") == [
        ("",)
    ]


def test_drift_is_measured_against_previous_calendar_month(view):
    reviews = (
        ("good", 5, 1),
        ("good", 5, 2),
        ("bad", 1, 2),
        ("good", None, 3),
        ("bad", 1, 5),
    )
    assert rows(view(reports.reputation_drift, *reviews).drop("competitor")) == [
        ("2025-02", 2, 0.5, 3, 1, 0.5, -2, True, True),
        ("2025-01", 1, 0, 5, None, None, None, False, False),
        ("2025-05", 1, 1, 1, None, None, None, False, False),
        ("2025-03", 1, 0, None, -1, -0.5, None, False, False),
    ]


def test_stability_weights_months_equally_and_accounts_for_gaps(view):
    # Negative shares are 0, 1/2 and 1 in months 1, 2 and 6, so the slope is Sxy / Sxx = 2.5 / 14.
    reviews = (
        ("good", 5, 1),
        ("good", 5, 2),
        ("bad", 1, 2),
        ("bad", 1, 6),
        ("bad", 1, None),
    )
    actual = rows(view(reports.competitor_stability, *reviews))
    assert_same_rows(actual, [("Acme Store", 3, 4, 0.5, 0.5, 2.5 / 14)])


def test_kpi_slices_cover_all_filter_combinations(view):
    reviews = ("good", 5, 1), ("bad", 2, 1), ("fine", None, None), ("fine", None, None)
    metrics_by_month = {
        "all": (4, 0.25, 0.5, 0.25, 3.5),
        "2025-01": (2, 0.5, 0.0, 0.5, 3.5),
        "unknown": (2, 0.0, 1.0, 0.0, None),
    }
    assert_same_rows(
        rows(view(reports.sentiment_kpi_slices, *reviews)),
        [
            (
                shop != "all",
                source != "all",
                month != "all",
                shop,
                source,
                month,
                *metrics,
            )
            for shop in ("all", "Acme Store")
            for source in ("all", "maps")
            for month, metrics in metrics_by_month.items()
        ],
    )


def test_review_is_counted_once_per_topic(view):
    keywords = [
        ("price", "COST"),
        ("price", "pric"),
        ("delivery", "late"),
        ("warranty", "a.b"),
    ]
    texts = "bad: overPRICED, costly", "bad, late", "bad a-b", "bad", "good price"
    reviews = ((text, 1, 1) for text in texts)
    topics_df = view(reports.negative_review_topics, *reviews, topic_keywords=keywords)
    assert rows(topics_df.drop("competitor")) == [
        ("delivery", 1, 1, 4, 0.25),
        ("price", 2, 1, 4, 0.25),
        ("warranty", 3, 0, 4, 0),
    ]


def test_returns_top_ten_terms_overrepresented_in_negative_reviews(view):
    texts = "Bad, BAD shop", "bad shop: l k j i h g f e d c b a", "good shop", "good a"
    terms_df = view(reports.negative_review_terms, *((text, 1, 1) for text in texts))
    assert rows(terms_df.drop("competitor")) == [
        (1, "bad", 2, 0),
        *((rank, term, 1, 0) for rank, term in enumerate("bcdefghij", start=2)),
    ]
