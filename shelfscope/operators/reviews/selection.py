"""Sentiment model selection by cross-validation."""

from collections.abc import Callable
from functools import partial
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    conv,
    greatest,
    lit,
    log,
    map_from_arrays,
    right,
    sha2,
    when,
)

from shelfscope.functions.labels import LABELS, PROBABILITY_COLUMNS
from shelfscope.operators.core.frames import create_literal_frame, union_all
from shelfscope.operators.reviews import evaluation
from shelfscope.operators.reviews.regression import RegressionModel, train_regression
from shelfscope.operators.reviews.scoring import score_reviews
from shelfscope.operators.reviews.word_weights import (
    NAIVE_BAYES,
    WordWeightModel,
    train_word_weights,
    with_split,
)
from shelfscope.session import run_concurrently

TrainedModel = RegressionModel | WordWeightModel

N_FOLDS = 4
# Training function for each model type. Ties in model selection go to the earlier entry.
LEARNERS: dict[str, Callable[[DataFrame], TrainedModel]] = {
    "logistic": lambda df: RegressionModel(train_regression(df), "logistic"),
    "naive_bayes": lambda df: WordWeightModel(
        train_word_weights(df), "bayes", NAIVE_BAYES
    ),
}

_MIN_PROBABILITY = 1e-15
_COMPARISON_SCHEMA = """
    model STRING, cv_log_loss DOUBLE, test_log_loss DOUBLE, test_macro_f1 DOUBLE, chosen BOOLEAN,
    test_accuracy DOUBLE"""


def with_folds(reviews: DataFrame) -> DataFrame:
    """Return the rated reviews with their `split` and `fold`; `fold` is null for the test set.

    Both are derived from a hash of the text, so duplicate texts cannot leak across splits or folds.
    """
    rated = with_split(reviews.filter("rating_label IS NOT NULL"))
    hash_bucket = conv(right(sha2("text", 256), lit(1)), 16, 10).cast("int")
    return rated.withColumn(
        "fold", when(col("split") == "train", hash_bucket % N_FOLDS)
    )


def cross_validate(rated: DataFrame, kind: str) -> tuple[TrainedModel, DataFrame]:
    """Return a model trained on all folds, and out-of-sample predictions for every review.

    Each fold is scored by a model trained on the other folds, and the test set by the returned
    model. The fits are independent and run concurrently.
    """

    def fit_and_score(fold: int | None) -> tuple[TrainedModel, DataFrame]:
        is_held_out = col("fold").eqNullSafe(fold)
        model = LEARNERS[kind](rated.filter(col("fold").isNotNull() & ~is_held_out))
        return model, score_reviews(rated.filter(is_held_out), model)

    tasks = (partial(fit_and_score, fold) for fold in (None, *range(N_FOLDS)))
    models, predictions = zip(*run_concurrently(rated.sparkSession, *tasks))
    columns = (
        "review_id",
        "split",
        "fold",
        "rating_label",
        "sentiment",
        *PROBABILITY_COLUMNS,
    )
    return models[0], union_all(predictions).select(lit(kind).alias("model"), *columns)


def compare_models(predictions: DataFrame) -> DataFrame:
    """Return log losses and test metrics per model type; a metric is null if its split is empty.

    The model with the lowest cross-validated log loss is `chosen`; test metrics do not affect this.
    """
    spark = predictions.sparkSession
    metrics = run_concurrently(
        spark,
        *(partial(_compute_model_metrics, predictions, kind) for kind in LEARNERS)
    )
    best = min(
        metrics,
        key=lambda row: inf if row["cv_log_loss"] is None else row["cv_log_loss"],
    )
    return create_literal_frame(
        spark, [row | {"chosen": row is best} for row in metrics], _COMPARISON_SCHEMA
    )


def _compute_model_metrics(predictions: DataFrame, kind: str) -> dict:
    model_predictions = predictions.filter(col("model") == kind)
    prob_by_label = map_from_arrays(lit(list(LABELS)), array(*PROBABILITY_COLUMNS))
    log_loss = -log(greatest(prob_by_label[col("rating_label")], lit(_MIN_PROBABILITY)))
    loss_by_split = dict(
        model_predictions.groupBy("split").agg(avg(log_loss)).collect()
    )
    report = evaluation.quality_report(
        evaluation.confusion_matrix(model_predictions.filter("split = 'test'"))
    )
    test_metrics = dict(report.select("label", "f1").collect())
    return {
        "model": kind,
        "cv_log_loss": loss_by_split.get("train"),
        "test_log_loss": loss_by_split.get("test"),
        "test_macro_f1": test_metrics.get("macro avg"),
        "test_accuracy": test_metrics.get("accuracy"),
    }
