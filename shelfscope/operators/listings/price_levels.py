"""Price distribution statistics: IQR fences, histograms, brand means and discounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping,
    least,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from shelfscope.functions.prices import fence_columns, is_outside_fences
from shelfscope.operators.core.quantiles import RATIO_RESOLUTIONS, group_quantiles
from shelfscope.operators.core.ranking import top_n
from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.listings.assortment import (
    CHART_SIZE,
    brand_label,
    count_listings,
    listings_per_row,
)
from shelfscope.operators.listings.cleaning import Fences

HISTOGRAM_BINS = 60
MASS_MARKET_LIMIT_KZT = 1_000_000
MIN_LISTINGS_FOR_MEAN = 3
QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def outlier_share(dataset: DataFrame) -> DataFrame:
    """Return one row with the outlier and non-outlier listing counts and the outlier share."""
    n_total = count_listings(dataset)
    n_outliers = count_listings(dataset, col("price_outlier_iqr"))
    return dataset.agg(
        (n_total - n_outliers).alias("n_normal"),
        n_outliers.alias("n_outliers"),
        try_divide(n_outliers, n_total).alias("outlier_share"),
    )


def summarize_fences(listings: DataFrame, fences: Fences) -> DataFrame:
    """Return one row with the quartiles, IQR fences and resulting outlier counts and share."""
    bound_columns = [bound.alias(name) for name, bound in fences.columns.items()]
    flagged = listings.withColumn("price_outlier_iqr", fences.is_outlier())
    return outlier_share(flagged).select(*bound_columns, "*")


def compute_fences_by_category(dataset: DataFrame) -> DataFrame:
    """Compute each category's quartiles, IQR fences, and category-level and global outlier counts.

    `dataset` is scanned several times and should be materialized.
    """
    fences = group_quantiles(
        dataset, "price_kzt", QUARTILES, by=["category"]
    ).withColumns(fence_columns(col("q1"), col("q3")))
    price_counts = dataset.groupBy("category", "price_kzt").agg(
        count("*").alias("n_listings"), count_if("price_outlier_iqr").alias("n_flagged")
    )
    is_outlier = is_outside_fences(
        col("price_kzt"), col("low_fence"), col("high_fence")
    )
    return (
        salted_join(price_counts, fences, "category", spread_by=["price_kzt"])
        .groupBy("category")
        .agg(
            F.sum("n_listings").alias("n_listings"),
            *(any_value(name).alias(name) for name in fences.columns[1:]),
            F.sum(when(is_outlier, col("n_listings")).otherwise(0)).alias("n_outliers"),
            F.sum("n_flagged").alias("n_global_outliers"),
        )
    )


def estimate_fences(listings: DataFrame) -> DataFrame:
    """Approximate the quartiles and IQR fences, overall and per category, in a single pass."""
    approx_quartiles = percentile_approx(
        "price_kzt", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    scope = when(grouping("category") == 1, "all").otherwise("category")
    group_stats = listings.rollup("category").agg(
        scope.alias("scope"),
        count("*").alias("n_listings"),
        approx_quartiles.alias("estimates"),
    )
    return group_stats.select(
        "scope",
        coalesce("category", lit("")).alias("category"),
        "n_listings",
        *(col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)),
    ).withColumns(fence_columns(col("q1"), col("q3")))


def compute_histograms(listings: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width price histograms for the `all` and `up_to_1m` scopes, keeping empty bins.

    Each bin includes its lower edge; the last bin also includes the maximum price.
    """
    price = col("price_kzt")
    scopes = when(price <= MASS_MARKET_LIMIT_KZT, lit(["all", "up_to_1m"]))
    prices = listings.withColumn("scope", explode(scopes.otherwise(lit(["all"]))))
    padding = when(F.min(price) == F.max(price), 0.5).otherwise(0.0)
    ranges = prices.groupBy("scope").agg(
        (F.min(price) - padding).alias("lo"), (F.max(price) + padding).alias("hi")
    )
    lo, span = col("lo"), col("hi") - col("lo")

    def bin_edge(bin_no: Column) -> Column:
        return lo + bin_no * span / n_bins

    # Floating-point division can misplace a price on a bin edge, so compare with the edge itself.
    nearest_edge = floor(try_divide((price - lo) * n_bins, span) + 0.5)
    price_bin = least(
        nearest_edge - (price < bin_edge(nearest_edge)).cast("int"), lit(n_bins - 1)
    )
    counts = (
        prices.join(broadcast(ranges), "scope")
        .groupBy("scope", price_bin.cast("int").alias("bin_no"))
        .agg(count_listings(listings).alias("n_listings"))
    )
    bin_no = col("bin_no")
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
    return all_bins.join(broadcast(counts), ["scope", "bin_no"], "left").select(
        "scope",
        bin_no,
        bin_edge(bin_no).alias("bin_low"),
        bin_edge(bin_no + 1).alias("bin_high"),
        coalesce("n_listings", lit(0)).alias("n_listings"),
    )


def get_most_expensive_brands(dataset: DataFrame, limit: int = CHART_SIZE) -> DataFrame:
    """Return the top `limit` known brands by mean price, requiring at least three listings each."""
    n_listings = count_listings(dataset)
    mean_price = F.sum(col("price_kzt") * listings_per_row(dataset)) / n_listings
    brand_means = (
        dataset.filter(col("brand") != "")
        .groupBy("brand")
        .agg(mean_price.alias("mean_price_kzt"), n_listings.alias("n_listings"))
        .filter(col("n_listings") >= MIN_LISTINGS_FOR_MEAN)
    )
    # Round so that floating-point error from summation order does not break ties.
    order_by = [-F.round("mean_price_kzt", 6), "brand"]
    return top_n(brand_means, order_by, limit).select(
        "brand", "place", "mean_price_kzt", "n_listings"
    )


def compute_discount_depth(dataset: DataFrame) -> DataFrame:
    """Compute the discounted listing count and mean and median discount per brand and segment.

    `dataset` is scanned several times and should be materialized.
    """
    group_keys = ["brand", "price_segment"]
    price = col("price_kzt")
    old_price = col("old_price_kzt")
    discount = when(old_price > price, 1 - price / old_price)
    discounts = dataset.select(brand_label(), "price_segment", discount.alias("depth"))
    medians = group_quantiles(
        discounts, "depth", {"median_depth": 0.5}, group_keys, RATIO_RESOLUTIONS
    )
    return (
        discounts.groupBy(*group_keys)
        .agg(
            count("*").alias("n_listings"),
            count("depth").alias("n_discounted"),
            avg("depth").alias("mean_depth"),
        )
        .join(medians, group_keys, "left")
    )
