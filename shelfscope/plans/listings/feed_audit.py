"""Data quality checks on the raw feed and the brand rules applied to it."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.listings import feed_quality
from shelfscope.plans.listings.inputs import read_brand_rules, read_feed
from shelfscope.sources.feed import extract_observations
from shelfscope.sources.tables import read_table


def feed_quality_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values in each text column of the feed."""
    return feed_quality.profile_columns(read_table(spark, input_dir, "listing_feed"))


def brand_rule_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the feed names per brand rule: matched, assigned, and shadowed by an earlier rule."""
    feed = read_feed(spark, input_dir)
    return read_brand_rules(spark, input_dir).coverage(feed, "name")


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the feed's distinct product, brand and category counts, per month and overall."""
    observations = extract_observations(read_feed(spark, input_dir))
    branded = read_brand_rules(spark, input_dir).with_brand(observations, "name")
    return feed_quality.estimate_coverage(branded)


def approx_repeated_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the frequent links that account for most of the feed's duplicates."""
    return feed_quality.find_frequent_links(
        read_table(spark, input_dir, "listing_feed")
    )
