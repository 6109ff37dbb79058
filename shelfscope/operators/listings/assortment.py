"""Assortment metrics: listing counts by price segment, brand, category and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from shelfscope.functions.prices import SEGMENTS
from shelfscope.operators.core.frames import (
    create_literal_frame,
    explode_records,
    global_sum,
    union_all,
)
from shelfscope.operators.core.quantiles import global_quantiles
from shelfscope.operators.core.ranking import (
    with_row_number,
    with_row_number_by_count,
    top_n,
    top_n_per_group,
    with_rank_by_count,
)
from shelfscope.session import run_concurrently
from shelfscope.storage.scratch import materialize

UNKNOWN_BRAND = "Unknown"
CHART_SIZE = 12
SUMMARY_BRANDS = 15
TOP_BRANDS_PER_SEGMENT = 5
_METRIC_SCHEMA = "section STRING, label STRING, place INT, value DOUBLE"
_WORD_PATTERN = r"[\p{L}\p{Nd}_]+"


def brand_label() -> Column:
    """Return the brand's display name for reports, or `Unknown` for unbranded listings."""
    return (
        when(col("brand") == "", UNKNOWN_BRAND).otherwise(col("brand")).alias("brand")
    )


def listings_per_row(listings: DataFrame) -> Column:
    """Return the row weight: `n_listings` for `pre_aggregate_listings` output, otherwise 1."""
    return col("n_listings") if "n_listings" in listings.columns else lit(1)


def count_listings(listings: DataFrame, condition: Column | bool = True) -> Column:
    """Return an aggregate expression that counts the listings matching `condition`."""
    return coalesce(F.sum(when(lit(condition), listings_per_row(listings))), lit(0))


def count_by(listings: DataFrame, *keys: Column | str) -> DataFrame:
    """Count listings grouped by `keys`, as `n_listings`."""
    return listings.groupBy(*keys).agg(count_listings(listings).alias("n_listings"))


def pre_aggregate_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the market report inputs in one pass: `n_listings` per group and per price.

    Groups are keyed by source, brand, category, segment and outlier flag; `price_kzt` is the mean.
    """
    group_cols = ["source", "brand", "category", "price_segment", "price_outlier_iqr"]
    grouped = listings.withColumn("price", col("price_kzt")).groupingSets(
        [group_cols, ["price"]], *group_cols, "price"
    )
    totals = grouped.agg(
        (grouping("price") == 0).alias("is_price"),
        count("*").alias("n_listings"),
        avg("price_kzt").alias("price_kzt"),
    )
    totals = materialize(totals, "report-totals")
    prices = totals.filter("is_price").selectExpr("price AS price_kzt", "n_listings")
    return (
        totals.filter("NOT is_price").select(*group_cols, "price_kzt", "n_listings"),
        prices,
    )


def compute_segment_shares(listings: DataFrame) -> DataFrame:
    """Return the listing count and percentage for all four segments, in ascending price order."""
    counts = listings.agg(
        count_listings(listings).alias("total"),
        *(
            count_listings(listings, col("price_segment") == name).alias(name)
            for name in SEGMENTS
        ),
    )
    records = [
        {"price_segment": segment, "place": position, "n_listings": counts[segment]}
        for position, segment in enumerate(SEGMENTS, start=1)
    ]
    share = F.round(try_divide(100 * col("n_listings"), "total"), 1)
    return (
        counts.select(explode_records(records), "total")
        .withColumn("share_pct", share)
        .drop("total")
    )


def get_top_brands(listings: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """Return the top `n` brands by listing count, dropping `Unknown` after applying the limit."""
    order = _order_by_count_desc("brand")
    top_brands = count_by(listings, brand_label()).orderBy(*order).limit(n)
    known_brands = top_brands.filter(col("brand") != UNKNOWN_BRAND)
    return with_row_number(known_brands, order).select("brand", "place", "n_listings")


def get_top_categories(listings: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """Return the top `n` categories by listing count, with their share of all listings."""
    counts = count_by(listings, "category")
    return top_n(counts, _order_by_count_desc("category"), n).select(
        "category", "place", "n_listings", _share_of_total(counts)
    )


def compute_source_shares(listings: DataFrame) -> DataFrame:
    """Return each source's listing count and share of all listings."""
    counts = count_by(listings, "source")
    return counts.select("source", "n_listings", _share_of_total(counts))


def rank_brands(listings: DataFrame) -> DataFrame:
    """Rank known brands by listing count, with their share of all listings and top category."""
    brand_category_counts = count_by(listings, "brand", "category")
    category_sort_key = struct(*_order_by_count_desc("category"))
    brands = (
        brand_category_counts.filter(col("brand") != "")
        .groupBy("brand")
        .agg(
            F.sum("n_listings").alias("n_listings"),
            count("*").alias("n_categories"),
            min_by("category", category_sort_key).alias("main_category"),
            (F.max("n_listings") / F.sum("n_listings")).alias("main_category_share"),
        )
    )
    return with_rank_by_count(brands, "n_listings").select(
        "brand",
        "place",
        "n_listings",
        _share_of_total(count_by(listings)),
        "n_categories",
        "main_category",
        "main_category_share",
    )


def get_top_brands_by_segment(
    listings: DataFrame, n: int = TOP_BRANDS_PER_SEGMENT
) -> DataFrame:
    """Return the top `n` known brands per segment by listing count, with mean price and rating."""
    brands = (
        listings.filter(col("brand") != "")
        .groupBy("price_segment", "brand")
        .agg(
            count("*").alias("n_listings"),
            avg("price_kzt").alias("mean_price_kzt"),
            avg("rating").alias("mean_rating"),
        )
    )
    segment_sizes = count_by(listings, "price_segment").withColumnRenamed(
        "n_listings", "segment_size"
    )
    top_brands = top_n_per_group(
        brands, ["price_segment"], _order_by_count_desc("brand"), n
    )
    return top_brands.join(segment_sizes, "price_segment").select(
        "price_segment",
        "place",
        "brand",
        "n_listings",
        (col("n_listings") / col("segment_size")).alias("segment_share"),
        "mean_price_kzt",
        "mean_rating",
    )


def compute_niche_concentration(listings: DataFrame) -> DataFrame:
    """Return the listing count, brand count and share of the top five brands for each niche.

    A niche is a (category, price segment) pair. Empty niches are included.
    """
    niche_cols = ["category", "price_segment"]
    is_branded = col("brand") != ""
    counts = count_by(listings, *niche_cols, "brand")
    top_brands = top_n_per_group(
        counts.filter(is_branded),
        niche_cols,
        _order_by_count_desc("brand"),
        TOP_BRANDS_PER_SEGMENT,
    )
    all_niches = counts.select(
        "category", explode(lit(list(SEGMENTS))).alias("price_segment")
    )
    contributions = union_all(
        [
            all_niches,
            counts.select(
                *niche_cols, "n_listings", is_branded.cast("long").alias("n_brands")
            ),
            top_brands.select(*niche_cols, col("n_listings").alias("n_leading")),
        ]
    )
    return (
        contributions.fillna(0)
        .groupBy(*niche_cols)
        .agg(
            F.sum("n_listings").alias("n_listings"),
            F.sum("n_brands").alias("n_brands"),
            try_divide(F.sum("n_leading"), F.sum("n_listings")).alias("top5_share"),
        )
    )


def name_words() -> Column:
    """Tokenize `product_name` into distinct lowercase words, preserving their order."""
    return array_distinct(
        regexp_extract_all(lower("product_name"), lit(_WORD_PATTERN), 0)
    )


def find_brand_candidates(listings: DataFrame) -> DataFrame:
    """Return first words of unbranded names and how many listings a rule for each would match.

    Unlike ordinary words, a brand comes first in most names that contain it (`lead_share`).
    """
    is_first_word = col("position") == 0
    return (
        listings.filter(col("brand") == "")
        .select("category", posexplode(name_words()).alias("position", "candidate"))
        .groupBy("candidate")
        .agg(
            count_if(is_first_word).alias("n_leading"),
            count_distinct(when(is_first_word, col("category"))).alias("n_categories"),
            count("*").alias("n_containing"),
        )
        .filter((col("n_leading") > 0) & col("candidate").rlike(r"\p{L}"))
        .withColumn("lead_share", col("n_leading") / col("n_containing"))
        .withColumn("coverage_gain", col("n_containing") / count_by(listings).scalar())
    )


def build_breakdowns(listings: DataFrame) -> DataFrame:
    """Count listings by segment, top brand, top category and source, as sections of one table."""
    brands = count_by(listings, brand_label().alias("label"))
    categories = count_by(listings, col("category").alias("label"))
    sources = count_by(listings, col("source").alias("label"))
    order = _order_by_count_desc("label")
    sections = {
        "segment": compute_segment_shares(listings).withColumnRenamed(
            "price_segment", "label"
        ),
        "brand": top_n(brands, order, SUMMARY_BRANDS),
        "category": top_n(categories, order, CHART_SIZE),
        "source": with_row_number_by_count(sources, "n_listings", "label"),
    }
    return union_all(
        df.select(lit(section).alias("section"), "label", "place", "n_listings")
        for section, df in sections.items()
    )


def build_market_summary(groups: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one table of market metrics and breakdowns from `pre_aggregate_listings` output."""
    spark = groups.sparkSession
    counts = groups.agg(
        count_listings(groups).alias("listings"),
        count_distinct(brand_label()).alias("brands"),
        count_distinct("category").alias("categories"),
        count_listings(groups, col("price_outlier_iqr")).alias("outliers"),
    )
    totals, quantiles, breakdowns = run_concurrently(
        spark,
        counts.first,
        lambda: global_quantiles(
            prices, "price_kzt", [0, 1, 0.5], listings_per_row(prices)
        ),
        lambda: materialize(build_breakdowns(groups), "breakdowns"),
    )
    metrics = totals.asDict() | dict(
        zip(("min_price", "max_price", "median_price"), quantiles)
    )
    records = [
        {"section": "summary", "label": label, "place": position, "value": value}
        for position, (label, value) in enumerate(metrics.items(), start=1)
    ]
    summary = create_literal_frame(spark, records, _METRIC_SCHEMA)
    value = col("n_listings").cast("double")
    share = try_divide(100 * value, lit(totals.listings))
    breakdowns = breakdowns.withColumns({"value": value, "share_pct": share})
    return union_all([summary, breakdowns.drop("n_listings")])


def _order_by_count_desc(tiebreak_col: str) -> Sequence[Column]:
    return [-col("n_listings"), col(tiebreak_col)]


def _share_of_total(counts: DataFrame) -> Column:
    return (col("n_listings") / global_sum(counts, "n_listings")).alias("share")
