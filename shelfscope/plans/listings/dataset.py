"""Building the clean price dataset, and the by-products that explain it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from shelfscope.operators.listings import audit, cleaning
from shelfscope.operators.listings.price_levels import summarize_fences
from shelfscope.plans.listings.build import DATASET_FOLDER, Build
from shelfscope.plans.listings.inputs import (
    DATASET_APIS,
    DatasetInputs,
    load_flagged_dataset,
    read_feed,
    read_rates,
    materialize_listings,
)
from shelfscope.plans.outputs import resolve_output_folder, quarantine_rows
from shelfscope.session import run_concurrently
from shelfscope.sources import catalog, dataset_files, store_pages
from shelfscope.sources.feed import listings_from_feed
from shelfscope.sources.listing import LISTING_COLUMNS, LISTING_ID
from shelfscope.sources.tables import read_for_parsing, read_table
from shelfscope.storage.csv_folders import write_csv
from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import materialize, store

QUICK_API_LISTINGS = 60
QUICK_WATCHED_PRODUCTS = 5
# Metric names for the per-source listing counts in the cleaning log, in source order.
_CATALOG_SOURCE_COUNTS = ("feed_priced", "category_api_rows", "flat_api_rows")
_STORE_SOURCE_COUNTS = ("feed_priced", "paged_api_rows", "store_page_rows")
_LOGGED_COLUMNS = (
    *LISTING_ID,
    "product_name",
    "product_url",
    "brand",
    "category",
    "price_kzt",
)


def listing_dataset_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quick: bool = False,
) -> DataFrame:
    """Build the branded price dataset from the marketplace feed and two catalog APIs.

    Writes `dataset`, `outliers` and `cleaning_log` as CSV. The removed duplicates go to
    `listings/status=duplicate`, beside the kept listings, and these and the `failed_calls` are
    Parquet. With `quick`, only the development sample is built.
    """
    inputs = DatasetInputs.read(spark, input_dir, quick)
    return _build_and_publish(inputs, resolve_output_folder(spark, output_dir), quick)[
        0
    ]


def dataset_run_journal(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `listing_dataset_build`, and write and return the `journal` of that run.

    The journal has one timestamped event for the rate snapshot, each stage count and each failed
    call.
    """
    inputs = DatasetInputs.read(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    _, metrics = _build_and_publish(inputs, folder, quick=False)
    calls = (inputs.responses.filter(col("api") == api) for api in DATASET_APIS)
    failures = dict(
        zip(_CATALOG_SOURCE_COUNTS, [None, *map(catalog.failed_catalog_calls, calls)])
    )
    return store(
        audit.build_run_journal(metrics, failures), join_path(folder, "journal")
    )


def quick_dataset_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `listing_dataset_build` on the first 400 feed lines and two API categories."""
    return listing_dataset_build(spark, input_dir, output_dir, quick=True)


def store_dataset_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quick: bool = False,
) -> DataFrame:
    """Build the price dataset from the unbranded feed, the paged API and official store pages.

    Writes what `listing_dataset_build` writes, and `missing_prices` for the watched products.
    With `quick`, only the first 400 feed lines, 60 API listings and 5 watched products are used.
    """
    rates = read_rates(spark, input_dir)
    feed = read_feed(spark, input_dir, quick)
    pages = read_for_parsing(spark, input_dir, "store_pages")
    watched = read_table(spark, input_dir, "watched_products")
    responses = read_table(spark, input_dir, "catalog_responses")
    responses = responses.filter(col("api") == catalog.PAGED_API)
    api_listings = catalog.listings_from_catalog(responses, rates, [catalog.PAGED_API])
    if quick:
        api_listings = api_listings.orderBy("origin_id", "item_no").limit(
            QUICK_API_LISTINGS
        )
        watched = watched.orderBy("watch_id").limit(QUICK_WATCHED_PRODUCTS)
        pages = pages.join(broadcast(watched), "url", "left_semi")

    checks = materialize(store_pages.price_checks(pages, watched), "price-checks")
    page_listings = store_pages.listings_from_price_checks(checks, rates)
    sources = [listings_from_feed(feed, rates), api_listings, page_listings]
    combined = cleaning.combine_sources(*sources).drop("title")
    failed_fetches = store_pages.failed_fetches(pages, checks)
    failures = catalog.failed_catalog_calls(responses).unionByName(failed_fetches)
    folder = resolve_output_folder(spark, output_dir)
    (dataset, _), *_ = run_concurrently(
        spark,
        lambda: Build.run(feed, combined, _STORE_SOURCE_COUNTS, rates, quick).publish(
            folder
        ),
        lambda: quarantine_rows(failures, folder, "failed_calls"),
        lambda: quarantine_rows(
            store_pages.missing_prices(checks), folder, "missing_prices"
        ),
    )
    return dataset


def cleaning_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row with the rates and stage counts of `listing_dataset_build`.

    Writes the full log to `cleaning_log`, but not the dataset. A low row count logs a warning
    rather than failing the job.
    """
    build = _run_catalog_build(
        DatasetInputs.read(spark, input_dir), _LOGGED_COLUMNS, quick=False
    )
    folder = resolve_output_folder(spark, output_dir)
    metrics, _ = run_concurrently(
        spark, lambda: build.log_figures(folder), lambda: build.log_breakdowns(folder)
    )
    return metrics.drop(*build.fences.columns, *audit.RUN_COLUMNS)


def duplicate_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing removed by deduplication, with the listing retained in its place."""
    combined = materialize(DatasetInputs.read(spark, input_dir).combined(), "combined")
    return cleaning.get_removed_duplicates(
        combined, cleaning.get_first_listing_per_key(combined, LISTING_ID)
    )


def price_fences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dataset's exact price quartiles, outlier fences and share of outliers."""
    prices = materialize_listings(spark, input_dir, "price_kzt")
    return summarize_fences(prices, cleaning.compute_fences(prices))


def price_outlier_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the price outliers for review, each with the fence it crossed."""
    listings = materialize_listings(spark, input_dir, *LISTING_COLUMNS)
    return cleaning.get_price_outliers(listings, cleaning.compute_fences(listings))


def dataset_csv_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dataset to `dataset` as CSV, and read it back the way analyst reports do."""
    dataset = load_flagged_dataset(spark, input_dir)
    path = join_path(resolve_output_folder(spark, output_dir), DATASET_FOLDER)
    write_csv(dataset, path)
    return dataset_files.read_dataset_csv(spark, path)


def listing_segment_slice(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segment: str | None = "low-priced",
    outlier: bool | None = None,
    source: str | None = None,
    scraped_from: datetime | None = None,
    scraped_before: datetime | None = None,
) -> DataFrame:
    """Store the whole dataset in `dataset_by_segment`, and serve one slice of it from there."""
    dataset = load_flagged_dataset(spark, input_dir)
    path = join_path(resolve_output_folder(spark, output_dir), "dataset_by_segment")
    dataset_files.write_by_segment(dataset, path)
    return dataset_files.read_slice(
        spark, path, segment, outlier, source, scraped_from, scraped_before
    )


def _build_and_publish(
    inputs: DatasetInputs, folder: str, quick: bool
) -> tuple[DataFrame, DataFrame]:
    published, _ = run_concurrently(
        inputs.feed.sparkSession,
        lambda: _run_catalog_build(inputs, LISTING_COLUMNS, quick).publish(folder),
        lambda: quarantine_rows(
            catalog.failed_catalog_calls(inputs.responses), folder, "failed_calls"
        ),
    )
    return published


def _run_catalog_build(
    inputs: DatasetInputs, columns: Sequence[str], quick: bool
) -> Build:
    combined = inputs.combined().select(*columns, "source_rank")
    return Build.run(inputs.feed, combined, _CATALOG_SOURCE_COUNTS, inputs.rates, quick)
