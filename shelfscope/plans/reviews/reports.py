"""Jobs that build the competitor analysis from stored scores or individual views from inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.reviews import complaints, evaluation, reputation, themes
from shelfscope.operators.reviews.change_points import (
    PHASE_PENALTY,
    detect_reputation_phases,
)
from shelfscope.operators.reviews.ranking_quality import compute_ranking_metrics
from shelfscope.plans.reviews.inputs import scored_reviews
from shelfscope.plans.reviews.scoring import review_preparation
from shelfscope.sources.tables import read_table
from shelfscope.storage.csv_folders import store_csv_tables
from shelfscope.storage.files import require_finished


def publish_competitor_analysis(
    spark: SparkSession, input_dir: str, scored_dir: str, report_dir: str
) -> DataFrame:
    """Write the competitor tables as CSV from stored `scored_reviews`, without rescoring.

    Only the topic keywords are read from `input_dir`. Returns the `competitor_stability` table.
    """
    require_finished(spark, scored_dir, "scored reviews")
    scored = spark.read.parquet(scored_dir)
    keywords = read_table(spark, input_dir, "topic_keywords")
    tables = {
        "competitor_stability": reputation.compute_stability(scored),
        "sentiment_kpi_slices": reputation.build_kpi_cube(scored),
        "reputation_drift": reputation.compute_monthly_drift(scored),
        "reputation_change_points": detect_reputation_phases(scored),
        "negative_review_topics": complaints.count_topic_mentions(scored, keywords),
        "negative_review_terms": complaints.find_distinctive_terms(scored),
        "complaint_themes": themes.compute_theme_mix(scored),
    }
    return store_csv_tables(spark, report_dir, tables)["competitor_stability"]


def sentiment_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted sentiment against rating-based labels."""
    return evaluation.confusion_matrix(scored_reviews(spark, input_dir))


def sentiment_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the model's precision, recall, F1 and accuracy against rating-based labels."""
    return evaluation.quality_report(sentiment_confusion_matrix(spark, input_dir))


def sentiment_ranking_quality(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-class ROC AUC and precision-recall AUC with 95% confidence intervals."""
    return compute_ranking_metrics(scored_reviews(spark, input_dir, model_dir))


def sentiment_share_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute counts and shares of negative, neutral and positive reviews by month."""
    return reputation.monthly_shares(scored_reviews(spark, input_dir))


def rating_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean star rating by month."""
    return reputation.monthly_ratings(review_preparation(spark, input_dir))


def competitor_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare competitors by review volume, sentiment distribution and mean rating."""
    return reputation.build_scorecards(scored_reviews(spark, input_dir))


def sentiment_kpi_slices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the dashboard's KPI cube over the competitor, source and month dimensions."""
    return reputation.build_kpi_cube(scored_reviews(spark, input_dir))


def reputation_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify months when a competitor's negative share grew or its rating fell as volume rose."""
    return reputation.compute_monthly_drift(scored_reviews(spark, input_dir))


def reputation_change_points(
    spark: SparkSession, input_dir: str, penalty: float = PHASE_PENALTY
) -> DataFrame:
    """Segment each competitor's history into phases of stable negative share.

    A higher `penalty` yields fewer change points.
    """
    return detect_reputation_phases(scored_reviews(spark, input_dir), penalty)


def competitor_stability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the stability of positive share and the trend in negative share per competitor."""
    return reputation.compute_stability(scored_reviews(spark, input_dir))


def negative_review_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each competitor's negative reviews by the topics defined in `topic_keywords`."""
    keywords = read_table(spark, input_dir, "topic_keywords")
    return complaints.count_topic_mentions(scored_reviews(spark, input_dir), keywords)


def negative_review_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 10 most distinctive terms in each competitor's negative reviews."""
    return complaints.find_distinctive_terms(scored_reviews(spark, input_dir))


def complaint_topic_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn complaint themes from negative reviews and return their distribution per competitor."""
    return themes.compute_theme_mix(scored_reviews(spark, input_dir))
