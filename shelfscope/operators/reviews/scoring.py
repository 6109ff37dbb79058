"""Review preprocessing and scoring with any three-class sentiment model."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfscope.functions.dates import written_month
from shelfscope.functions.labels import (
    LABELS,
    PROBABILITY_COLUMNS,
    most_likely_label,
    rating_label,
)
from shelfscope.operators.core.frames import with_computed_columns


class SentimentModel(Protocol):
    """Model interface required by `score_reviews`."""

    name: str
    model_id: str

    def with_probabilities(self, reviews: DataFrame) -> DataFrame:
        """Add a `probabilities` struct predicted from `text`, with one field per model class."""


def with_month(reviews: DataFrame) -> DataFrame:
    """Add the `month` in which each review was written; null if `created_at` cannot be parsed."""
    return reviews.withColumn("month", written_month("created_at"))


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Add `month` and `rating_label`, a weak sentiment label derived from the rating."""
    return with_month(reviews).withColumn("rating_label", rating_label(col("rating")))


def score_reviews(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Add `sentiment`, the three class probabilities, and the model name and ID.

    Classes the model does not support get probability 0.
    """
    scored = model.with_probabilities(reviews)
    model_labels = scored.schema["probabilities"].dataType.names
    probabilities = {
        column: col("probabilities")[label] if label in model_labels else lit(0.0)
        for label, column in zip(LABELS, PROBABILITY_COLUMNS)
    }
    return with_computed_columns(scored, **probabilities).select(
        *reviews.columns,
        most_likely_label(*map(col, PROBABILITY_COLUMNS)).alias("sentiment"),
        *PROBABILITY_COLUMNS,
        lit(model.name).alias("model_name"),
        lit(model.model_id).alias("model_id"),
    )
