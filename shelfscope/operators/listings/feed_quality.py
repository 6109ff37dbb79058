"""Profiling of the raw marketplace feed: data quality, coverage and frequent links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from shelfscope.functions.dates import format_year_month, utc_date
from shelfscope.functions.numbers import digit_count, plain_decimal, price_amount
from shelfscope.functions.text import has_content, match_key
from shelfscope.operators.core.frames import with_computed_columns

TEXT_COLUMNS = ("name", "main_category", "sub_category", "link")
PRICE_COLUMNS = ("discount_price", "actual_price")
PROFILED_COLUMNS = (*TEXT_COLUMNS, *PRICE_COLUMNS, "review_rating", "no_of_ratings")

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# A frequent-items sketch of this size overcounts by less than 0.025% of all rows and never
# undercounts, so a 0.08% threshold reports every link at 0.1% or above and none below 0.05%.
_MAX_TRACKED_LINKS = 10_000
_MIN_REPORTED_SHARE = 0.0008
_MAX_REPORTED_LINKS = 2_000
_SKETCHES_PER_MERGE = 1_000


def profile_columns(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable, zero and distinct values for each string column of the feed.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    column_name = col("column_name")
    value = col("value")
    count = col("count")
    value_counts = (
        feed.unpivot([], PROFILED_COLUMNS, "column_name", "value")
        .groupBy(column_name, value)
        .count()
    )
    number = (
        when(column_name.isin(*PRICE_COLUMNS), price_amount(value))
        .when(column_name == "review_rating", plain_decimal(value))
        .when(column_name == "no_of_ratings", digit_count(value))
    )
    parsed = value_counts.withColumns({"present": has_content(value), "number": number})
    is_present = col("present")
    number = col("number")
    is_unparseable = is_present & number.isNull() & ~column_name.isin(*TEXT_COLUMNS)
    profile = parsed.groupBy(column_name).agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(~is_present, count)).alias("n_missing"),
        F.sum(when(is_unparseable, count)).alias("n_unreadable"),
        F.sum(when(column_name.isin(*PRICE_COLUMNS) & (number == 0), count)).alias(
            "n_zero"
        ),
        count_if(is_present).alias("n_distinct"),
    )
    all_columns = feed.sparkSession.tvf.explode(lit(list(PROFILED_COLUMNS))).toDF(
        "column_name"
    )
    full_profile = all_columns.join(broadcast(profile), "column_name", "left").fillna(0)
    return full_profile.select(
        column_name,
        "n_rows",
        "n_missing",
        try_divide("n_missing", "n_rows").alias("missing_share"),
        "n_unreadable",
        "n_zero",
        "n_distinct",
    )


def estimate_coverage(branded_sightings: DataFrame) -> DataFrame:
    """Count sightings and estimate distinct products, brands and categories, monthly and overall.

    Only HLL sketches are shuffled. The overall (`all`) row is the union of the monthly sketches.
    """
    metric_columns = {
        "n_products": "product_id",
        "n_brands": "brand",
        "n_categories": "category",
    }
    monthly_sketches = branded_sightings.groupBy(
        format_year_month(utc_date("scraped_at")).alias("month")
    ).agg(
        F.count("*").alias("n_sightings"),
        # Hash first, because the sketch would skip the empty string used for unbranded listings.
        *(
            hll_sketch_agg(xxhash64(column), _HLL_LOG_SIZE).alias(metric)
            for metric, column in metric_columns.items()
        ),
    )
    return (
        monthly_sketches.withColumn("month", explode(array("month", lit("all"))))
        .groupBy("month")
        .agg(
            F.sum("n_sightings").alias("n_sightings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def find_frequent_links(feed: DataFrame) -> DataFrame:
    """Return links found in about 0.1% or more of the rows with a link, with estimated counts.

    A single pass builds a frequent-items sketch per task, so the raw links are never shuffled.
    """
    links = with_computed_columns(feed, link_key=match_key("link")).filter(
        col("link_key") != ""
    )
    max_tracked = lit(_MAX_TRACKED_LINKS)
    # Merge sketches in two levels so that no single task merges all the sketches of a large scan.
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    sketch = (
        links.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "link_key", max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_total"),
        )
        # Group by a constant so a feed without links yields no rows instead of an invalid sketch.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("n_total").alias("n_total"),
        )
    )
    return (
        sketch.select(inline(_estimate_top_k("sketch")), "n_total")
        .toDF("link_key", "n_estimated", "n_total")
        .filter(col("n_estimated") >= _MIN_REPORTED_SHARE * col("n_total"))
    )


def _estimate_top_k(sketch_col: str) -> Column:
    return call_function("approx_top_k_estimate", sketch_col, lit(_MAX_REPORTED_LINKS))
