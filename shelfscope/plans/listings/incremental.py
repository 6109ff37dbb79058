"""Incremental loads of stored price tables from append-only input tables.

Rerun a job on the same output folder to resume after an interruption or to ingest new data. A rerun
either matches a full rebuild or raises `ChangedInputError` before modifying anything.
"""

from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from shelfscope.errors import ChangedInputError
from shelfscope.functions.dates import format_year_month, utc_date
from shelfscope.functions.prices import convert_to_kzt
from shelfscope.operators.listings import cleaning, price_history
from shelfscope.plans.listings.build import DATASET_FOLDER
from shelfscope.plans.listings.inputs import DatasetInputs, read_brand_rules, read_rates
from shelfscope.plans.outputs import resolve_output_folder
from shelfscope.sources.feed import extract_observations
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import LISTING_COLUMNS, LISTING_SCHEMA
from shelfscope.sources.tables import repartition_if_needed, read_table
from shelfscope.storage.files import join_path
from shelfscope.storage.merge_table import MergeTable
from shelfscope.storage.scratch import store

_KEPT_SCHEMA = f"{LISTING_SCHEMA}, old_price_inr DOUBLE, source_rank INT"
_REBUILD_HINT = "rebuild it in a new output folder"


def dataset_incremental_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each pending month of landed data, then refresh the stored `dataset`.

    The first listing per deduplication key is stored in `kept_listings`, so merged months need not
    be reparsed. Each month is recorded with its input row count; late-arriving rows trigger an
    idempotent re-merge of that month. Outlier flags depend on all prices, so they are computed
    once per run, after the last merge. New exchange rates are applied to all listings. Changed
    brand rules are rejected because brands have already determined which listings were duplicates.
    """
    inputs = DatasetInputs.read(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    deduplicate = partial(_reprice_and_deduplicate, rates=inputs.rates)
    table = MergeTable(
        spark, join_path(folder, "kept_listings"), _KEPT_SCHEMA, deduplicate
    )
    rules_digest = inputs.brands.digest()
    if table.basis.get("brand_rules", rules_digest) != rules_digest:
        raise ChangedInputError(
            f"{table.path} was built with other brand rules; {_REBUILD_HINT}"
        )
    feed = read_table(spark, input_dir, "listing_feed")
    months = _list_landed_months(feed, inputs.responses)
    inputs = replace(
        inputs, feed=repartition_if_needed(feed, loads=max(len(months), 1))
    )
    combined = inputs.combined(feed_extras=["old_price_inr"])
    for month in months:
        time_range = [
            timestamp_micros(lit(bound)) for bound in (month.earliest, month.latest)
        ]
        batch = combined.filter(col("scraped_at").between(*time_range))
        table.merge(batch, month.name, month.n_rows, brand_rules=rules_digest)

    table.compact()
    listings = _reprice(table.read(), inputs.rates).select(*LISTING_COLUMNS)
    dataset = cleaning.flag_and_segment(listings, cleaning.compute_fences(listings))
    return store(dataset, join_path(folder, DATASET_FOLDER))


def current_price_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert feed lines above the `row_id` watermark into `current_prices`, and return the table.

    New lines are applied in `loads` ascending ranges, so an interruption loses at most one range.
    The table stores names and INR prices; current rates and brand rules are applied on read. Raises
    `ChangedInputError` if the number of feed lines at or below the watermark has changed.
    """
    feed = read_table(spark, input_dir, "listing_feed")
    row_id = col("row_id")
    rates = read_rates(spark, input_dir)
    brands = read_brand_rules(spark, input_dir)
    path = join_path(resolve_output_folder(spark, output_dir), "current_prices")
    table = MergeTable(
        spark, path, price_history.PRICE_RECORD_SCHEMA, price_history.latest_prices
    )
    watermark = table.positions.get("feed")
    n_lines = table.basis.get("n_lines", 0)
    if watermark is not None and feed.filter(row_id <= watermark).count() != n_lines:
        raise ChangedInputError(
            f"the feed no longer has the {n_lines} lines up to row_id {watermark} that {path} holds; "
            f"{_REBUILD_HINT}"
        )
    records = price_history.to_price_records(
        extract_observations(repartition_if_needed(feed, loads))
    )
    for first_id, last_id in _find_new_line_ranges(feed, watermark, loads):
        n_lines += feed.filter(row_id.between(first_id, last_id)).count()
        table.merge(
            records.filter(row_id.between(first_id, last_id)),
            "feed",
            last_id,
            n_lines=n_lines,
        )
    return price_history.enrich_price_records(table.read(), rates, brands)


def _list_landed_months(feed: DataFrame, responses: DataFrame) -> list[Row]:
    scraped_at_micros = unix_micros("scraped_at")
    months = (
        feed.select("scraped_at")
        .union(responses.select("fetched_at"))
        .groupBy(format_year_month(utc_date("scraped_at")).alias("name"))
        .agg(
            count("*").alias("n_rows"),
            F.min(scraped_at_micros).alias("earliest"),
            F.max(scraped_at_micros).alias("latest"),
        )
    )
    return sorted(months.collect())


def _find_new_line_ranges(
    feed: DataFrame, watermark: int | None, loads: int
) -> list[tuple[int, int]]:
    new_lines = feed if watermark is None else feed.filter(col("row_id") > watermark)
    ((min_id, max_id),) = new_lines.agg(F.min("row_id"), F.max("row_id")).collect()
    if min_id is None:
        return []
    boundaries = {
        min_id + (max_id + 1 - min_id) * index // loads for index in range(loads + 1)
    }
    return [
        (start, next_start - 1) for start, next_start in pairwise(sorted(boundaries))
    ]


def _reprice_and_deduplicate(listings: DataFrame, rates: ExchangeRates) -> DataFrame:
    return cleaning.deduplicate_listings(_reprice(listings, rates), listings.columns)


def _reprice(listings: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Recompute KZT prices so that stored listings are compared and reported at current rates."""
    is_inr = col("currency_original") == "INR"
    rate = when(is_inr, rates.kzt_per_inr).otherwise(rates.kzt_per_usd)
    return listings.withColumns(
        {
            "price_kzt": convert_to_kzt(col("price_original"), rate),
            "old_price_kzt": convert_to_kzt(col("old_price_inr"), rates.kzt_per_inr),
        }
    )
