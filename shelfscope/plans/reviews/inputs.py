"""Inputs for the review jobs: the prepared reviews and the sentiment model."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.reviews.language_model import LanguageModel
from shelfscope.operators.reviews.regression import RegressionModel
from shelfscope.operators.reviews.scoring import (
    SentimentModel,
    prepare_reviews,
    score_reviews,
)
from shelfscope.operators.reviews.selection import TrainedModel
from shelfscope.operators.reviews.word_weights import WordWeightModel
from shelfscope.session import run_concurrently
from shelfscope.sources.review_files import read_reviews
from shelfscope.sources.tables import table_path
from shelfscope.storage.files import (
    join_path,
    latest_commit,
    publish_commit,
    require_path,
)

_RELEASES_FOLDER = "releases"


def load_model(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> SentimentModel:
    """Load the model from `model_dir` if provided, otherwise the word weights in `input_dir`."""
    if model_dir:
        return read_model(spark, model_dir)
    return read_model(
        spark, table_path(input_dir, "sentiment_weights"), "sentiment_weights"
    )


def read_model(
    spark: SparkSession, path: str, model_id: str | None = None
) -> SentimentModel:
    """Load an ONNX export, Spark ML pipeline or Parquet word weights from `path`.

    If `path` contains published releases, the latest one is loaded.
    """
    require_path(spark, path, "sentiment model")
    if release := latest_commit(spark, join_path(path, _RELEASES_FOLDER)):
        path = join_path(path, release["folder"])
    if LanguageModel.is_stored_at(spark, path):
        return LanguageModel(spark, path)
    if RegressionModel.is_stored_at(spark, path):
        return RegressionModel(PipelineModel.load(path), model_id or path)
    return WordWeightModel(spark.read.parquet(path), model_id or path)


def publish_model(
    spark: SparkSession, model: TrainedModel, model_type: str, model_dir: str
) -> None:
    """Publish a model as the latest release in `model_dir`, for `read_model` to load.

    The model is saved to a new subfolder before the release is committed, so concurrent scoring
    jobs never read a partially written model.
    """
    folder = f"{model_type}-{uuid.uuid4().hex}"
    releases_dir = join_path(model_dir, _RELEASES_FOLDER)
    model.save(join_path(model_dir, folder))
    version = latest_commit(spark, releases_dir).get("number", 0) + 1
    publish_commit(spark, releases_dir, {"number": version, "folder": folder})


def scored_reviews(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the prepared reviews with sentiment scores, for single-pass reports."""
    prepared, model = run_concurrently(
        spark,
        lambda: prepare_reviews(read_reviews(spark, input_dir)),
        lambda: load_model(spark, input_dir, model_dir),
    )
    return score_reviews(prepared, model)
