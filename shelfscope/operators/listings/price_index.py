"""A chained like-for-like price index per category, used to detect price wars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    product,
    struct,
    trunc,
    when,
)

from shelfscope.functions.dates import format_year_month, utc_date

# Month-over-month price changes beyond this factor are treated as parsing errors.
MAX_PRICE_FACTOR = 10


def compute_chained_price_index(sightings: DataFrame) -> DataFrame:
    """Compute price changes per category and UTC month for products also seen the previous month.

    A product's category and INR price come from its last sighting of the month, so neither exchange
    rates nor product churn affect the index. `price_ratio` is the geometric mean of current over
    previous prices, and `price_index` chains these ratios from a base of 100.
    """
    latest = max_by(struct("category", "price_inr"), struct("scraped_at", "row_id"))
    monthly_prices = (
        sightings.groupBy(
            "product_id", trunc(utc_date("scraped_at"), "month").alias("month")
        )
        .agg(latest.alias("latest"))
        .select("product_id", "month", "latest.*")
    )
    # In both windows, each partition has only one row per month.
    product_window, category_window = (
        Window.partitionBy(key).orderBy("month") for key in ("product_id", "category")
    )
    price = col("price_inr")
    previous_price = lag("price_inr").over(product_window)
    base_price = col("old")
    is_matched = (add_months(lag("month").over(product_window), 1) == col("month")) & (
        greatest(price, previous_price)
        <= MAX_PRICE_FACTOR * least(price, previous_price)
    )
    cumulative_ratio = coalesce(product("price_ratio").over(category_window), lit(1.0))
    return (
        monthly_prices.withColumn("old", when(is_matched, previous_price))
        .groupBy("category", format_year_month(col("month")).alias("month"))
        .agg(
            count("*").alias("n_products"),
            count(base_price).alias("n_matched"),
            count_if(price < base_price).alias("n_cut"),
            count_if(price > base_price).alias("n_raised"),
            exp(avg(log(price / base_price))).alias("price_ratio"),
        )
        .withColumn("price_index", 100 * cumulative_ratio)
    )
