"""Price history: constant-price periods, latest prices and as-of currency conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lag,
    lead,
    least,
    left,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfscope.functions.dates import utc_date
from shelfscope.functions.prices import convert_to_kzt
from shelfscope.functions.text import fill_null
from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.listings.brands import BrandRules
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import MAX_NAME_LENGTH
from shelfscope.storage.scratch import materialize

PERIOD_COLUMNS = (
    "product_id",
    "period_no",
    "price_inr",
    "previous_price_inr",
    "valid_from",
    "valid_to",
    "n_sightings",
)
# Records contain only feed data, so changes to rates or brand rules never make them stale.
PRICE_RECORD_SCHEMA = """
    product_id STRING, row_id BIGINT, name STRING, price_inr DOUBLE, old_price_inr DOUBLE,
    first_seen TIMESTAMP, last_seen TIMESTAMP, n_sightings BIGINT"""
MAX_BROADCAST_RATE_DAYS = 1_000_000
ROWS_PER_BLOCK = 50_000
# Caps the size of the broadcast block metadata; past this limit, blocks get larger instead.
MAX_BLOCK_BOUNDARIES = 50_000


def build_price_periods(
    sightings: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Collapse each product's consecutive same-price sightings into periods numbered in time order.

    A per-product window would be skewed, with one task handling a promoted product's full history.
    Instead, one in `rows_per_block` sightings is sampled by hash as a block boundary. Runs are
    computed per block, then merged across blocks for the products that were split.
    """
    sort_key = struct("scraped_at", "row_id")
    row_hash = xxhash64("row_id")
    sampled = (
        sightings.filter(row_hash % rows_per_block == 0)
        .orderBy(row_hash)
        .limit(MAX_BLOCK_BOUNDARIES)
    )
    boundaries = sampled.groupBy("product_id").agg(
        sort_array(collect_list(sort_key)).alias("cuts")
    )
    with_blocks = sightings.join(broadcast(boundaries), "product_id", "left").select(
        "product_id",
        "scraped_at",
        "row_id",
        "price_inr",
        when(col("cuts").isNotNull(), _count_boundaries_up_to(sort_key)).alias("block"),
    )
    runs = materialize(_find_runs_per_block(with_blocks), "runs")
    unsplit_periods = runs.filter("block IS NULL").select(*PERIOD_COLUMNS)
    return unsplit_periods.unionByName(
        _merge_runs_across_blocks(runs.filter("block IS NOT NULL"))
    )


def to_price_records(sightings: DataFrame) -> DataFrame:
    """Convert each sighting to a price record with `n_sightings` set to 1."""
    scraped_at = col("scraped_at")
    return sightings.withColumns(
        {"first_seen": scraped_at, "last_seen": scraped_at, "n_sightings": lit(1)}
    )


def latest_prices(records: DataFrame) -> DataFrame:
    """Merge price records per product; late-arriving ones are counted but never set the price."""
    latest = max_by(
        struct("row_id", "name", "price_inr", "old_price_inr"),
        struct("last_seen", "row_id"),
    )
    return (
        records.groupBy("product_id")
        .agg(
            latest.alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_sightings").alias("n_sightings"),
        )
        .select("product_id", "latest.*", "first_seen", "last_seen", "n_sightings")
    )


def enrich_price_records(
    records: DataFrame, rates: ExchangeRates, brand_rules: BrandRules
) -> DataFrame:
    """Add brands to price records and convert their prices to KZT."""
    return brand_rules.with_brand(records, "name").select(
        "product_id",
        col("row_id").alias("origin_id"),
        left(fill_null("name"), lit(MAX_NAME_LENGTH)).alias("product_name"),
        "brand",
        convert_to_kzt(col("price_inr"), rates.kzt_per_inr).alias("price_kzt"),
        convert_to_kzt(col("old_price_inr"), rates.kzt_per_inr).alias("old_price_kzt"),
        "first_seen",
        "last_seen",
        "n_sightings",
    )


def convert_prices_as_of(
    sightings: DataFrame,
    valid_snapshots: DataFrame,
    current_rates: ExchangeRates,
    max_broadcast_rows: int = MAX_BROADCAST_RATE_DAYS,
) -> DataFrame:
    """Convert each sighting's price to KZT at the rates as of `scraped_at` and at `current_rates`.

    The as-of join runs as an equi-join on the day: each snapshot is expanded to every day on which
    it was the latest, so sightings are compared only with that day's snapshots and need no sort.
    """
    (stats,) = valid_snapshots.agg(
        count("*").alias("snapshots"),
        F.min(utc_date("fetched_at")).alias("first_day"),
        F.max(utc_date("fetched_at")).alias("last_day"),
    ).collect()
    daily_rates = _expand_rates_by_day(valid_snapshots)
    with_day = sightings.select(
        "row_id",
        "scraped_at",
        "price_inr",
        least(utc_date("scraped_at"), lit(stats.last_day)).alias("day"),
    )
    if stats.snapshots + (stats.last_day - stats.first_day).days <= max_broadcast_rows:
        joined = with_day.join(broadcast(daily_rates), "day", "left")
    else:
        joined = salted_join(with_day, daily_rates, "day", ["row_id"], how="left")

    available_snapshots = F.filter(
        "snapshots", lambda snapshot: snapshot.fetched_at <= col("scraped_at")
    )
    price = col("price_inr")
    as_of_rate = col("then.kzt_per_inr")
    return joined.withColumn("then", array_max(available_snapshots)).select(
        "row_id",
        "scraped_at",
        price,
        "then.snapshot_id",
        convert_to_kzt(price, as_of_rate).alias("price_kzt_then"),
        convert_to_kzt(price, current_rates.kzt_per_inr).alias("price_kzt_now"),
        (current_rates.kzt_per_inr / as_of_rate).alias("rate_ratio"),
    )


def _expand_rates_by_day(valid_snapshots: DataFrame) -> DataFrame:
    """Return one row per day with the snapshots fetched that day and the latest earlier one."""
    cross_rate = col("rates.KZT") / col("rates.INR")
    snapshot = struct("fetched_at", "snapshot_id", cross_rate.alias("kzt_per_inr"))
    fetch_days = valid_snapshots.groupBy(utc_date("fetched_at").alias("fetch_day")).agg(
        collect_list(snapshot).alias("own"), array(F.max(snapshot)).alias("closing")
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    day_window = Window.orderBy("fetch_day")
    end_day = coalesce(lead("fetch_day").over(day_window) - 1, "fetch_day")
    previous_closing = coalesce(lag("closing").over(day_window), array())
    fetch_day_snapshots = when(col("day") == col("fetch_day"), concat("opening", "own"))
    return (
        fetch_days.withColumns({"until": end_day, "opening": previous_closing})
        .withColumn("day", explode(sequence("fetch_day", "until")))
        .select("day", fetch_day_snapshots.otherwise(col("closing")).alias("snapshots"))
    )


def _count_boundaries_up_to(sort_key: Column) -> Column:
    """Count the boundaries at or before `sort_key` by binary search of the sorted `cuts` array."""

    def advance(index: Column, step: Column) -> Column:
        return when(get("cuts", index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(MAX_BLOCK_BOUNDARIES.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _find_runs_per_block(sightings: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("block", "product_id")
    ordered_window = block_window.orderBy("scraped_at", "row_id")
    run_starts = sightings.withColumns(
        {
            "position": row_number().over(ordered_window),
            "end_position": count("*").over(block_window) + 1,
            "previous_price_inr": lag("price_inr").over(ordered_window),
        }
    ).filter(~col("price_inr").eqNullSafe(col("previous_price_inr")))
    next_position = coalesce(lead("position").over(ordered_window), "end_position")
    return run_starts.withColumns(
        {
            "period_no": row_number().over(ordered_window).cast("long"),
            "valid_from": col("scraped_at"),
            "valid_to": lead("scraped_at").over(ordered_window),
            "n_sightings": next_position - col("position"),
        }
    ).select("block", *PERIOD_COLUMNS)


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    """Renumber runs across blocks, merging adjacent same-price runs at block boundaries."""
    block_stats = runs.groupBy("product_id", "block").agg(
        count("*").alias("n_runs"),
        F.min("valid_from").alias("opened_at"),
        min_by("price_inr", "period_no").alias("opening_price"),
        max_by("price_inr", "period_no").alias("closing_price"),
    )
    product_window = Window.partitionBy("product_id").orderBy("block")
    is_continuation = col("opening_price").eqNullSafe(col("price_before")).cast("int")
    boundaries = (
        block_stats.withColumn(
            "price_before", lag("closing_price").over(product_window)
        )
        .withColumn("next_opened_at", lead("opened_at").over(product_window))
        .withColumn(
            "offset",
            F.sum(col("n_runs") - is_continuation).over(product_window) - col("n_runs"),
        )
    )
    adjusted_columns = {
        "period_no": col("period_no") + col("offset"),
        "previous_price_inr": coalesce("previous_price_inr", "price_before"),
        "valid_to": coalesce("valid_to", "next_opened_at"),
    }
    return (
        runs.join(broadcast(boundaries), ["product_id", "block"])
        .withColumns(adjusted_columns)
        .groupBy("product_id", "period_no", "price_inr")
        .agg(
            min_by("previous_price_inr", "block").alias("previous_price_inr"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "block").alias("valid_to"),
            F.sum("n_sightings").alias("n_sightings"),
        )
    )
