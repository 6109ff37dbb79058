"""Jobs that ingest raw review service responses into review tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from shelfscope.functions.dates import utc_date
from shelfscope.operators.reviews import archive
from shelfscope.operators.reviews.reputation import build_dashboard_table
from shelfscope.operators.reviews.scoring import (
    SentimentModel,
    score_reviews,
    with_month,
)
from shelfscope.plans.outputs import resolve_output_folder, quarantine_rows
from shelfscope.plans.reviews.inputs import load_model
from shelfscope.plans.reviews.scoring import SCORED_FOLDER
from shelfscope.session import run_concurrently
from shelfscope.sources import review_calls
from shelfscope.sources.tables import read_table
from shelfscope.storage.csv_folders import write_csv
from shelfscope.storage.files import join_path
from shelfscope.storage.merge_table import MergeTable
from shelfscope.storage.scratch import materialize, store

logger = logging.getLogger(__name__)

REVIEWS_FOLDER = "reviews"


def directory_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract reviews from the business directory responses."""
    return _load_source_reviews("directory", spark, input_dir)


def maps_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract reviews from the map service responses."""
    return _load_source_reviews("maps", spark, input_dir)


def social_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract posts from the social search responses as reviews."""
    return _load_source_reviews("social", spark, input_dir)


def review_collection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reviews from all three services to `reviews` as CSV, and return them.

    Invalid responses are quarantined in `failed_calls`. If no reviews were collected, the previous
    run's reviews are not overwritten.
    """
    responses = read_table(spark, input_dir, "review_responses")
    folder = resolve_output_folder(spark, output_dir)
    reviews, _ = run_concurrently(
        spark,
        lambda: materialize(review_calls.collected_reviews(responses), "reviews"),
        lambda: quarantine_rows(
            review_calls.failed_review_calls(responses), folder, "failed_calls"
        ),
    )
    if reviews.isEmpty():
        logger.warning("no reviews were collected, so none are written")
    else:
        write_csv(reviews, join_path(folder, REVIEWS_FOLDER))
    return reviews


def review_dashboard_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Collect, score and aggregate reviews, overwriting the output of each step.

    `collected_reviews` and `scored_reviews` are Parquet and `dashboard` is CSV. Each step reads
    the previous step's stored output, so the model runs only once per review.
    """
    responses = read_table(spark, input_dir, "review_responses")
    model = load_model(spark, input_dir, model_dir)
    folder = resolve_output_folder(spark, output_dir)
    extracted = review_calls.collected_reviews(responses)
    reviews = store(extracted, join_path(folder, "collected_reviews"))
    scored = score_reviews(with_month(reviews), model)
    stored_scores = store(scored, join_path(folder, SCORED_FOLDER))
    dashboard = build_dashboard_table(stored_scores)
    write_csv(dashboard, join_path(folder, "dashboard"))
    return dashboard


def review_archive_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Incrementally merge reviews into the scored `archive` by collection year, and return it.

    Each year is checkpointed with its response count, and the processed response IDs are stored in
    `merged_responses`. A rerun on the same folder therefore skips unchanged years and processes
    only the new responses of the others.
    """
    responses = read_table(spark, input_dir, "review_responses")
    model = load_model(spark, input_dir, model_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = MergeTable(
        spark,
        join_path(folder, "archive"),
        archive.ARCHIVE_SCHEMA,
        archive.merged_entries,
    )
    df = responses.withColumn("year", F.year(utc_date("collected_at")).cast("string"))
    yearly_counts = sorted(
        df.groupBy("year").agg(count_distinct("response_id")).collect()
    )
    for year, n_responses in yearly_counts:
        if not table.has_merged(year, n_responses):
            checkpoint_dir = join_path(folder, "merged_responses", year)
            _merge_year(
                df.filter(df.year == year),
                year,
                n_responses,
                checkpoint_dir,
                table,
                model,
            )
    return table.read()


def _load_source_reviews(source: str, spark: SparkSession, input_dir: str) -> DataFrame:
    responses = read_table(spark, input_dir, "review_responses")
    return review_calls.collected_reviews(responses, [source])


def _merge_year(
    responses: DataFrame,
    year: str,
    n_responses: int,
    checkpoint_dir: str,
    table: MergeTable,
    model: SentimentModel,
) -> None:
    """Merge the reviews from one year's unprocessed responses into the archive.

    Response ID checkpoints are named by response count, so the count in the archive's commit
    determines which checkpoint is active.
    """
    spark = responses.sparkSession
    new_responses = responses
    if n_merged := table.positions.get(year):
        merged_ids = spark.read.parquet(join_path(checkpoint_dir, str(n_merged)))
        new_responses = responses.join(merged_ids, "response_id", "left_anti")
    reviews = review_calls.collected_reviews(new_responses)
    entries, _ = run_concurrently(
        spark,
        lambda: archive.build_archive_entries(reviews, table.read_uncombined(), model),
        lambda: store(
            responses.select("response_id"), join_path(checkpoint_dir, str(n_responses))
        ),
    )
    table.merge(entries, year, n_responses)
