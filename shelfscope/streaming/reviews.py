"""Streaming jobs for review responses and the review file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.reviews import reputation
from shelfscope.operators.reviews.scoring import (
    SentimentModel,
    prepare_reviews,
    score_reviews,
)
from shelfscope.session import run_concurrently
from shelfscope.sources.calls import FAILED_CALL_SCHEMA
from shelfscope.sources.review_calls import (
    COLLECTED_REVIEW_SCHEMA,
    collected_reviews,
    failed_review_calls,
)
from shelfscope.sources.review_files import normalize_reviews
from shelfscope.storage.files import join_path
from shelfscope.storage.merge_table import MergeTable
from shelfscope.storage.scratch import store
from shelfscope.streaming.runtime import STREAM_LOAD, StreamConfig

_COMPETITOR_MONTH = ("competitor", "month")


def start_review_collection(
    spark: SparkSession, config: StreamConfig
) -> StreamingQuery:
    """Ingest reviews into `reviews` and failed responses into `failed_calls`, exactly once.

    Redelivered responses are deduplicated by ID, so stored text is never compared or shuffled.
    """
    review_table = _review_table(spark, config.output_dir)
    failure_table = _failure_table(spark, config.output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_reviews = collected_reviews(
            _exclude_existing_keys(review_table, batch_df, "response_id")
        )
        new_failures = _exclude_existing_keys(
            failure_table, failed_review_calls(batch_df), "call_id"
        )
        run_concurrently(
            spark,
            lambda: review_table.merge(new_reviews, STREAM_LOAD, batch_id),
            lambda: failure_table.merge(new_failures, STREAM_LOAD, batch_id),
        )

    return config.start(
        config.read(spark, "review_responses"), review_table, process_batch
    )


def read_collected_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the reviews written so far by `start_review_collection`."""
    return _review_table(spark, output_dir).read()


def read_failed_calls(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses quarantined so far by `start_review_collection`, with failure reasons."""
    return _failure_table(spark, output_dir).read()


def start_competitor_sentiment(
    spark: SparkSession, config: StreamConfig, model: SentimentModel
) -> StreamingQuery:
    """Score incoming reviews into `scored_reviews` and aggregate them into `competitor_months`."""
    month_table = _month_table(spark, config.output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_dir = config.batch_folder("scored_reviews", batch_id)
        scored = store(score_reviews(batch_df, model), partition_dir)
        month_table.merge(
            reputation.tally(scored, *_COMPETITOR_MONTH), STREAM_LOAD, batch_id
        )

    review_stream = normalize_reviews(config.read(spark, "raw_reviews"))
    return config.start(prepare_reviews(review_stream), month_table, process_batch)


def read_competitor_sentiment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read monthly sentiment and rating per competitor for the reviews scored so far."""
    return reputation.with_ratios(_month_table(spark, output_dir).read()).select(
        *_COMPETITOR_MONTH, *reputation.COUNT_COLUMNS, "share_negative", "mean_rating"
    )


def _review_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, join_path(output_dir, "reviews"), COLLECTED_REVIEW_SCHEMA, _identity
    )


def _failure_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, join_path(output_dir, "failed_calls"), FAILED_CALL_SCHEMA, _identity
    )


def _month_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark,
        join_path(output_dir, "competitor_months"),
        f"competitor STRING, month STRING, {reputation.TALLY_SCHEMA}",
        lambda df: df.groupBy(*_COMPETITOR_MONTH).agg(
            *reputation.tally_merge_aggregates()
        ),
    )


def _exclude_existing_keys(table: MergeTable, rows: DataFrame, key: str) -> DataFrame:
    return rows.join(table.read_uncombined().select(key).distinct(), key, "left_anti")


def _identity(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, since loads with disjoint keys need no combine step."""
    return rows
