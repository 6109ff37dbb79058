"""Cross-source reports: the brand market overview and the log of failed calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, max_by

from shelfscope.operators.core.frames import union_all
from shelfscope.operators.core.quantiles import group_quantiles
from shelfscope.operators.listings.assortment import count_by
from shelfscope.operators.listings.brands import BrandRules
from shelfscope.operators.reviews import reputation
from shelfscope.operators.series.resampling import filter_observed
from shelfscope.plans.listings.inputs import DatasetInputs
from shelfscope.plans.outputs import resolve_output_folder, quarantine_rows
from shelfscope.plans.reviews.inputs import scored_reviews
from shelfscope.plans.series.inputs import read_periods
from shelfscope.session import run_concurrently
from shelfscope.sources.catalog import failed_catalog_calls
from shelfscope.sources.fx import failed_snapshots
from shelfscope.sources.review_calls import failed_review_calls
from shelfscope.sources.store_pages import failed_fetches, price_checks
from shelfscope.sources.tables import read_for_parsing, read_table
from shelfscope.storage.scratch import materialize


def brand_market_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the listing count, median price, review sentiment and search interest per brand.

    Brand rules match reviews by competitor name and series by search term. Each input is
    aggregated to one row per brand before the join, so fan-out cannot distort the metrics.
    """
    inputs = DatasetInputs.read(spark, input_dir)
    requests = read_table(spark, input_dir, "trend_requests")
    brand_aggregates = run_concurrently(
        spark,
        lambda: _prices_by_brand(
            materialize(inputs.kept("brand", "price_kzt"), "listings")
        ),
        lambda: _reviews_by_brand(scored_reviews(spark, input_dir), inputs.brands),
        lambda: _interest_by_brand(
            read_periods(spark, input_dir), requests, inputs.brands
        ),
    )
    overview = read_table(spark, input_dir, "brand_rules").select("brand").distinct()
    for aggregate in brand_aggregates:
        overview = overview.join(aggregate, "brand", "left")
    return overview.fillna(0, ["n_listings", "n_reviews", "n_series"])


def source_failure_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all failed calls with their reasons; write them with raw bodies to `quarantine`."""
    pages = read_for_parsing(spark, input_dir, "store_pages")
    watched_products = read_table(spark, input_dir, "watched_products")
    failures = [
        failed_catalog_calls(read_table(spark, input_dir, "catalog_responses")),
        failed_review_calls(read_table(spark, input_dir, "review_responses")),
        failed_snapshots(read_table(spark, input_dir, "fx_snapshots")),
        failed_fetches(pages, price_checks(pages, watched_products)),
    ]
    quarantined = quarantine_rows(
        union_all(failures), resolve_output_folder(spark, output_dir), "quarantine"
    )
    return quarantined.drop("body")


def _prices_by_brand(listings: DataFrame) -> DataFrame:
    medians = group_quantiles(
        listings, "price_kzt", {"median_price_kzt": 0.5}, by=["brand"]
    )
    return count_by(listings, "brand").join(medians, "brand")


def _reviews_by_brand(reviews: DataFrame, brands: BrandRules) -> DataFrame:
    competitor_totals = reputation.tally(reviews, "competitor")
    branded = brands.with_brand(competitor_totals, "competitor")
    brand_totals = branded.groupBy("brand").agg(*reputation.tally_merge_aggregates())
    return reputation.with_ratios(brand_totals).select(
        "brand", "n_reviews", "share_negative", "mean_rating"
    )


def _interest_by_brand(
    periods: DataFrame, requests: DataFrame, brands: BrandRules
) -> DataFrame:
    latest_interest = max_by("interest", "period_date").alias("interest")
    latest_by_series = (
        filter_observed(periods).groupBy("series_id").agg(latest_interest)
    )
    return (
        latest_by_series.join(brands.with_brand(requests, "term"), "series_id")
        .groupBy("brand")
        .agg(count("*").alias("n_series"), avg("interest").alias("latest_interest"))
    )
