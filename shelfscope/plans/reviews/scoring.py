"""Jobs that score review sentiment with a supplied, pretrained or newly trained model."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from shelfscope.functions.labels import PROBABILITY_COLUMNS
from shelfscope.operators.core.frames import union_all
from shelfscope.operators.reviews import evaluation, reputation, selection
from shelfscope.operators.reviews.language_model import LanguageModel
from shelfscope.operators.reviews.scoring import prepare_reviews, score_reviews
from shelfscope.operators.reviews.word_weights import (
    NAIVE_BAYES,
    WordWeightModel,
    train_word_weights,
    with_split,
)
from shelfscope.plans.outputs import resolve_output_folder
from shelfscope.plans.reviews.inputs import publish_model, read_model, scored_reviews
from shelfscope.session import run_concurrently
from shelfscope.sources.review_files import read_review_exports, read_reviews
from shelfscope.storage.csv_folders import store_csv, store_csv_tables, write_csv
from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import materialize, store

logger = logging.getLogger(__name__)

SCORED_FOLDER = "scored_reviews"


def review_preparation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reviews that have text, with a numeric rating, month and rating-based label."""
    return prepare_reviews(read_reviews(spark, input_dir))


def review_sentiment_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each review once, save to `scored_reviews`, and write reports from the stored scores.

    The reports are the CSV tables `confusion_matrix`, `quality_report`, `monthly_shares`,
    `monthly_ratings` and `competitors`.
    """
    scored = scored_reviews(spark, input_dir, model_dir)
    folder = resolve_output_folder(spark, output_dir)
    stored_scores = store(scored, join_path(folder, SCORED_FOLDER))
    reports = {
        "monthly_shares": reputation.monthly_shares(stored_scores).orderBy("month"),
        "monthly_ratings": reputation.monthly_ratings(stored_scores).orderBy("month"),
        "competitors": reputation.build_scorecards(stored_scores).orderBy("competitor"),
    }
    run_concurrently(
        spark,
        lambda: _write_quality_reports(stored_scores, folder),
        lambda: store_csv_tables(spark, folder, reports),
    )
    return stored_scores


def score_review_files(
    spark: SparkSession,
    csv_paths: list[str],
    model_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score review CSV exports, write them to `scored_reviews` as CSV, and return them.

    Each path is a file, or a folder of files with the same schema. Only the `text` column is
    required. Also writes `confusion_matrix` and `quality_report`, which are empty without ratings.
    """
    reviews = read_review_exports(spark, csv_paths).drop("review_id")
    scored = score_reviews(reviews, read_model(spark, model_dir))
    folder = resolve_output_folder(spark, output_dir)
    stored_scores = store_csv(scored, join_path(folder, SCORED_FOLDER))
    _write_quality_reports(prepare_reviews(stored_scores), folder)
    return stored_scores


def transformer_sentiment_scoring(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all reviews with the language model in `model_dir` and write to `scored_reviews`."""
    scored = score_reviews(
        review_preparation(spark, input_dir), LanguageModel(spark, model_dir)
    )
    return store(
        scored, join_path(resolve_output_folder(spark, output_dir), SCORED_FOLDER)
    )


def sentiment_model_training(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the rated reviews, save it to `model`, and score every review with it.

    The quality reports cover only the held-out test split. The saved model can be passed to the
    other review jobs as `model_dir`.
    """
    reviews = with_split(review_preparation(spark, input_dir))
    folder = resolve_output_folder(spark, output_dir)
    weights = train_word_weights(reviews.filter(col("split") == "train"))
    model_dir = join_path(folder, "model")
    model = WordWeightModel(store(weights, model_dir), model_dir, name=NAIVE_BAYES)
    scored = score_reviews(reviews, model).select(
        "review_id", "split", "rating_label", "sentiment", *PROBABILITY_COLUMNS
    )
    predictions = store(scored, join_path(folder, "predictions"))
    _write_quality_reports(predictions.filter(col("split") == "test"), folder)
    return predictions


def sentiment_model_selection(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cross-validate naive Bayes against logistic regression, and publish the better model.

    Writes the CSV table `comparison` and the selected model to `model_dir`, which can then be
    passed to the other review jobs. Returns each model's out-of-sample predictions for every rated
    review, with the model's log losses and held-out macro F1.
    """
    rated = selection.with_folds(review_preparation(spark, input_dir))
    rated = materialize(
        rated.select("review_id", "text", "rating_label", "split", "fold"), "rated"
    )
    cv_tasks = (
        partial(selection.cross_validate, rated, learner)
        for learner in selection.LEARNERS
    )
    models, scores = zip(*run_concurrently(spark, *cv_tasks))
    predictions = materialize(union_all(scores), "predictions")

    comparison = selection.compare_models(predictions)
    folder = resolve_output_folder(spark, model_dir)
    write_csv(comparison, join_path(folder, "comparison"))
    best_learner = comparison.filter("chosen").first()["model"]
    publish_model(
        spark, dict(zip(selection.LEARNERS, models))[best_learner], best_learner, folder
    )
    return predictions.join(broadcast(comparison.drop("test_accuracy")), "model")


def _write_quality_reports(scored: DataFrame, folder: str) -> None:
    confusion_matrix = materialize(evaluation.confusion_matrix(scored), "confusion")
    if confusion_matrix.isEmpty():
        logger.warning(
            "quality evaluation skipped: no review has a rating; its reports are empty"
        )
    reports = {
        "confusion_matrix": confusion_matrix,
        "quality_report": evaluation.quality_report(confusion_matrix),
    }
    store_csv_tables(scored.sparkSession, folder, reports)
