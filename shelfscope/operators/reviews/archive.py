"""An archive of reviews, deduplicated across polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex

from shelfscope.operators.core.frames import union_all
from shelfscope.operators.reviews.scoring import SentimentModel, score_reviews
from shelfscope.sources.review_calls import COLLECTED_REVIEW_ID
from shelfscope.storage.scratch import materialize

REVIEW_KEY = ("source", "competitor", "text", "created_at")
ARCHIVE_SCHEMA = """
    response_id BIGINT, item_no BIGINT, source STRING, competitor STRING, text STRING,
    created_at STRING, rating DOUBLE, url STRING, first_collected TIMESTAMP,
    last_collected TIMESTAMP, n_sightings BIGINT, sentiment STRING"""


def merged_entries(entries: DataFrame) -> DataFrame:
    """Merge archive entries into one row per review, keeping the latest ID, rating and URL."""
    latest = F.max(struct("last_collected", *COLLECTED_REVIEW_ID, "rating", "url"))
    return (
        entries.groupBy(*REVIEW_KEY)
        .agg(
            latest.alias("latest"),
            F.min("first_collected").alias("first_collected"),
            F.sum("n_sightings").alias("n_sightings"),
            F.max("sentiment").alias("sentiment"),
        )
        .select("*", "latest.*")
        .drop("latest")
    )


def build_archive_entries(
    reviews: DataFrame, archive: DataFrame, model: SentimentModel
) -> DataFrame:
    """Build archive entries for collected reviews, scoring only those not already in `archive`."""
    collected_at = col("collected_at")
    raw_entries = reviews.withColumns(
        {
            "first_collected": collected_at,
            "last_collected": collected_at,
            "n_sightings": lit(1),
            "sentiment": lit(None),
        }
    )
    # Join on a hash of the key to avoid shuffling archived text and to make the match null-safe.
    key_hash = unhex(sha2(to_json(struct(*REVIEW_KEY)), 256)).alias("identity")
    archived_keys = (
        archive.select(key_hash).distinct().withColumn("is_archived", lit(True))
    )
    entries = (
        merged_entries(raw_entries)
        .select("*", key_hash)
        .join(archived_keys, "identity", "left")
    )
    entries = materialize(entries.drop("identity", "sentiment"), "review-entries")

    is_new = col("is_archived").isNull()
    scored = score_reviews(entries.filter(is_new), model)
    return union_all([scored, entries.filter(~is_new)])
