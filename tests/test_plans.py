"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest

from shelfscope.plans.listings import market, sources, tracking
from shelfscope.plans.listings.dataset import listing_segment_slice
from shelfscope.plans.reviews import reports
from shelfscope.plans.reviews.inputs import scored_reviews
from shelfscope.plans.series import analysis, study
from shelfscope.sources.review_calls import collected_reviews
from shelfscope.sources.tables import read_table
from tests.support.compare import rows
from tests.support.inputs import request, weekly_points


@pytest.fixture
def plan_of(capsys):
    """Return a helper that captures the formatted physical plan of a DataFrame."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def _columns_read(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("query", [sources.feed_listings, scored_reviews])
def test_brand_matching_and_scoring_use_no_shuffle_join_or_udf(
    spark, awkward_dir, plan_of, query
):
    operators = set(_operators(plan_of(query(spark, awkward_dir))))
    assert operators <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


def test_report_prunes_columns_pushes_down_filters_and_parses_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(market.segment_mix(spark, awkward_dir))
    assert _columns_read(plan) == [
        {"row_id", "name", "link", "discount_price", "actual_price"},
        {"response_id", "api", "endpoint", "http_status", "body"},
    ]
    assert "EqualTo(http_status,200)" in plan
    assert plan.count("regexp_replace(discount_price") == 1
    assert "partial_min_by" in plan
    assert "Window" not in _operators(plan)


def test_review_responses_are_scanned_once_for_all_services(
    spark, awkward_dir, plan_of
):
    reviews_df = collected_reviews(read_table(spark, awkward_dir, "review_responses"))
    assert _operators(plan_of(reviews_df)).count("Scan") == 1


def test_as_of_join_does_not_shuffle_or_sort_feed(spark, awkward_dir, plan_of):
    operators = _operators(plan_of(tracking.historical_fx_prices(spark, awkward_dir)))
    feed_operators = operators[: operators.index("Scan", 1)]
    assert "BroadcastHashJoin" in operators
    assert not {"Exchange", "Sort"} & set(feed_operators)


@pytest.mark.parametrize(
    "query", [reports.negative_review_terms, market.niche_concentration]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, awkward_dir, plan_of, query
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.series_autocorrelation,
        analysis.dickey_fuller_test,
        analysis.differencing_order,
    ],
)
def test_series_are_shuffled_only_to_deduplicate_and_group(
    spark, awkward_dir, plan_of, query
):
    assert _operators(plan_of(query(spark, awkward_dir))).count("Exchange") == 2


def test_segment_slice_uses_partition_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(listing_segment_slice(spark, awkward_dir, source="feed_csv"))
    assert re.search(r"PartitionFilters: .*price_segment#\d+ = low-priced", plan)
    assert "EqualTo(source,feed_csv)" in plan


def test_exported_series_lookup_reads_single_shard(spark, make_inputs, output_dir):
    input_dir = make_inputs(
        trend_requests=[request(n) for n in range(250)],
        interest_points=[point for n in range(250) for point in weekly_points(n, [n])],
    )
    study.series_export(spark, input_dir, output_dir)
    series_df = study.read_exported_series(spark, output_dir, "trends_term_77_KZ.csv")
    assert rows(series_df, "series_id", "interest") == [(77, 77)]
    assert (
        len({re.search(r"shard=\d+", path)[0] for path in series_df.inputFiles()}) == 1
    )
