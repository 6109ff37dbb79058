"""Jobs that publish the market report or compute individual market views from the inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.listings import assortment, price_levels
from shelfscope.operators.listings.cleaning import with_segment
from shelfscope.operators.listings.misspellings import suggest_brands
from shelfscope.operators.listings.price_tiers import discover_tiers
from shelfscope.plans.listings.build import DATASET_FOLDER
from shelfscope.plans.listings.inputs import (
    load_flagged_dataset,
    kept_listings,
    materialize_listings,
)
from shelfscope.plans.outputs import resolve_output_folder
from shelfscope.session import run_concurrently
from shelfscope.sources.dataset_files import read_dataset_csv
from shelfscope.sources.listing import LISTING_ID
from shelfscope.sources.tables import read_table
from shelfscope.storage.csv_folders import store_csv, store_csv_tables, write_csv
from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import materialize

SUMMARY_FOLDER = "summary"


def publish_market_report(
    spark: SparkSession, dataset_dir: str, report_dir: str
) -> DataFrame:
    """Read a saved dataset and write the `summary` and each chart's table as CSV.

    Returns the summary. Fails before writing anything if the dataset is missing.
    """
    groups, prices = assortment.pre_aggregate_listings(
        read_dataset_csv(spark, dataset_dir)
    )
    builders = {
        SUMMARY_FOLDER: lambda: assortment.build_market_summary(groups, prices),
        "segments": lambda: assortment.compute_segment_shares(groups),
        "brands": lambda: assortment.get_top_brands(groups),
        "categories": lambda: assortment.get_top_categories(groups),
        "histograms": lambda: price_levels.compute_histograms(prices),
        "outlier_share": lambda: price_levels.outlier_share(groups),
        "priciest_brands": lambda: price_levels.get_most_expensive_brands(groups),
    }

    def publish_table(name: str) -> DataFrame:
        return store_csv(builders[name](), join_path(report_dir, name))

    return run_concurrently(
        spark, *(partial(publish_table, name) for name in builders)
    )[0]


def publish_market_analysis(
    spark: SparkSession, dataset_dir: str, report_dir: str
) -> DataFrame:
    """Read a saved dataset and write the detailed brand, niche and price level tables as CSV.

    Returns the `brand_positions` table.
    """
    columns = ["brand", "category", "rating", "price_kzt", "old_price_kzt"]
    csv_df = read_dataset_csv(spark, dataset_dir)
    # Each table scans the dataset, so materialize it to avoid the cost of reparsing the CSV.
    dataset = materialize(
        csv_df.select(*columns, "price_outlier_iqr", "price_segment"), "dataset"
    )
    tables = {
        "brand_positions": assortment.rank_brands(dataset),
        "segment_brand_leaders": assortment.get_top_brands_by_segment(dataset),
        "niche_concentration": assortment.compute_niche_concentration(dataset),
        "brand_discount_depth": price_levels.compute_discount_depth(dataset),
        "category_price_fences": price_levels.compute_fences_by_category(dataset),
        "price_tiers": discover_tiers(dataset),
    }
    return store_csv_tables(spark, report_dir, tables)["brand_positions"]


def market_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write `dataset` from the inputs, then publish `report` from it."""
    dataset = load_flagged_dataset(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    dataset_dir = join_path(folder, DATASET_FOLDER)
    write_csv(dataset, dataset_dir)
    return publish_market_report(spark, dataset_dir, join_path(folder, "report"))


def segment_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of listings in each of the four price segments."""
    return assortment.compute_segment_shares(
        with_segment(kept_listings(spark, input_dir, "price_kzt"))
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each source's share of the deduplicated listings."""
    return assortment.compute_source_shares(
        materialize_listings(spark, input_dir, "source")
    )


def top_known_brands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 12 brands by listing count, with the unknown brand filtered out."""
    return assortment.get_top_brands(kept_listings(spark, input_dir, "brand"))


def top_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 12 product categories by listing count."""
    return assortment.get_top_categories(
        materialize_listings(spark, input_dir, "category")
    )


def price_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 60-bin histograms of all prices and of prices up to 1,000,000 KZT."""
    return price_levels.compute_histograms(
        materialize_listings(spark, input_dir, "price_kzt")
    )


def priciest_brands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 12 brands by mean price."""
    return price_levels.get_most_expensive_brands(
        kept_listings(spark, input_dir, "brand", "price_kzt")
    )


def brand_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each brand's rank, share of all listings and main category."""
    return assortment.rank_brands(
        materialize_listings(spark, input_dir, "brand", "category")
    )


def unknown_brand_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find candidates for new brand rules from the first words of unbranded product names."""
    listings = materialize_listings(
        spark, input_dir, "brand", "category", "product_name"
    )
    return assortment.find_brand_candidates(listings)


def misspelt_brand_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest known brands for unbranded listings by fuzzy matching their titles."""
    listings = materialize_listings(
        spark, input_dir, *LISTING_ID, "brand", "product_name"
    )
    return suggest_brands(listings, read_table(spark, input_dir, "brand_rules"))


def segment_brand_leaders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 5 brands in each price segment."""
    listings = materialize_listings(spark, input_dir, "brand", "price_kzt", "rating")
    return assortment.get_top_brands_by_segment(with_segment(listings))


def niche_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute brand concentration by category and price segment to find low-competition niches."""
    listings = materialize_listings(spark, input_dir, "category", "brand", "price_kzt")
    return assortment.compute_niche_concentration(with_segment(listings))


def brand_discount_depth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute discount frequency and depth by brand and price segment."""
    listings = materialize_listings(
        spark, input_dir, "brand", "price_kzt", "old_price_kzt"
    )
    return price_levels.compute_discount_depth(with_segment(listings))


def category_price_fences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute IQR outlier fences per category, since price ranges vary between categories."""
    dataset = load_flagged_dataset(spark, input_dir, "category", "price_kzt")
    return price_levels.compute_fences_by_category(dataset)


def approx_price_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate price quartiles and IQR fences, overall and per category, in a single pass."""
    return price_levels.estimate_fences(
        kept_listings(spark, input_dir, "category", "price_kzt")
    )


def price_tier_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster prices into four tiers to validate the fixed segment boundaries."""
    return discover_tiers(materialize_listings(spark, input_dir, "price_kzt"))
