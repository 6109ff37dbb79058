"""Tests for scoring with supplied, pretrained and trained models, and their evaluation reports."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from shelfscope.errors import MissingColumnError, MissingInputError
from shelfscope.functions.labels import PROBABILITY_COLUMNS
from shelfscope.operators.core.lookup import MAX_INLINE_ROWS
from shelfscope.operators.reviews import evaluation, language_model
from shelfscope.operators.reviews.language_model import LanguageModel
from shelfscope.operators.reviews.scoring import score_reviews
from shelfscope.operators.reviews.word_weights import MODEL_WINDOW, WordWeightModel
from shelfscope.plans.reviews import scoring
from shelfscope.plans.statements import build_query
from shelfscope.sources.tables import read_table
from tests.support import awkward
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    records,
    rows,
)
from tests.support.inputs import make_df, review
from tests.support.tiny_network import export_classifier


def test_scores_match_sql_when_model_exceeds_inline_limit(spark, awkward_dir):
    weights_df = read_table(spark, awkward_dir, "sentiment_weights")
    model = WordWeightModel(weights_df, "sentiment_weights", max_inline_rows=1)
    scored_df = score_reviews(scoring.review_preparation(spark, awkward_dir), model)
    assert_matches_sql(scored_df, build_query("review_sentiment_scoring"), awkward_dir)


@pytest.mark.parametrize("n_weights", [MAX_INLINE_ROWS, MAX_INLINE_ROWS + 1])
def test_files_without_ids_score_the_same_with_inlined_and_joined_weights(
    spark, tmp_path, output_dir, n_weights
):
    weights_df = spark.range(n_weights).selectExpr(
        "if(id = 0, 'good', string(id)) AS token",
        "0 AS w_negative",
        "1000 AS w_positive",
    )
    weights_df.write.parquet(str(tmp_path / "model"))
    (tmp_path / "bare.csv").write_text(
        'text\ngood\ngood\nN/A\n" so, ""so""\n"\n', "utf-8-sig"
    )
    (tmp_path / "rated.csv").write_text("rating,competitor,text\n5,,Good!\n")
    paths = [str(tmp_path / name) for name in ("bare.csv", "rated.csv")]
    scored_df = scoring.score_review_files(
        spark, paths, str(tmp_path / "model"), output_dir
    )
    assert rows(scored_df, "text", "competitor", "rating", "sentiment") == [
        (' so, "so"\n', "unknown", None, "negative"),
        ("good", "unknown", None, "positive"),
        ("good", "unknown", None, "positive"),
        ("Good!", None, 5, "positive"),
    ]
    assert len(read_csv_records(output_dir, "scored_reviews")) == 4
    assert len(read_csv_records(output_dir, "quality_report")) == 6


def test_saved_model_scores_long_text_consistently_across_jobs(
    spark, make_inputs, output_dir
):
    word_ratings = [("lovely", 5), ("fair", 3), ("awful", 1)] * 20
    rated = [
        review(i, f"{word} {i}", rating)
        for i, (word, rating) in enumerate(word_ratings)
    ]
    long_review = review(99, "awful " * MODEL_WINDOW + "lovely " * 2 * MODEL_WINDOW)
    inputs = make_inputs(raw_reviews=[*rated, long_review])
    columns = "review_id", "sentiment", *PROBABILITY_COLUMNS
    training_scores = rows(
        scoring.sentiment_model_training(spark, inputs, output_dir), *columns
    )
    rescored_df = scoring.review_sentiment_scoring(
        spark, inputs, model_dir=f"{output_dir}/model"
    )
    assert rows(rescored_df, *columns) == training_scores
    assert training_scores[-1][:2] == (99, "positive")


def test_class_missing_from_model_has_zero_probability(spark, make_inputs, tmp_path):
    model_dir = str(tmp_path / "model")
    two_class_schema = "token STRING, w_neutral INT, w_positive INT"
    make_df(spark, two_class_schema, [("good", 0, 1000)]).write.parquet(model_dir)
    inputs = make_inputs(raw_reviews=[review(1, "Good"), review(2, "unknown")])
    scored_df = scoring.review_sentiment_scoring(spark, inputs, model_dir=model_dir)
    assert_same_rows(
        rows(scored_df, "sentiment", *PROBABILITY_COLUMNS),
        [
            ("positive", 0.0, 1 / (1 + math.e), math.e / (1 + math.e)),
            ("neutral", 0.0, 0.5, 0.5),
        ],
    )


def test_scoring_writes_reports_and_logs_skipped_evaluation_without_ratings(
    spark, awkward_dir, make_inputs, output_dir, caplog
):
    scoring.review_sentiment_scoring(spark, awkward_dir, output_dir)
    reports = ["confusion_matrix", "quality_report"]
    reports += ["monthly_shares", "monthly_ratings", "competitors"]
    assert [len(read_csv_records(output_dir, name)) for name in reports] == [
        3,
        6,
        5,
        4,
        4,
    ]

    unrated_inputs = make_inputs(
        raw_reviews=[review(1, "good")], sentiment_weights=awkward.WEIGHTS
    )
    assert (
        scoring.review_sentiment_scoring(spark, unrated_inputs, output_dir).count() == 1
    )
    assert [len(read_csv_records(output_dir, name)) for name in reports] == [
        0,
        0,
        1,
        0,
        1,
    ]
    assert "quality evaluation skipped" in caplog.text


def test_scoring_raises_on_missing_input_or_text_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_reviews"):
        scoring.review_sentiment_scoring(spark, str(tmp_path))
    spark.range(1).toDF("review_id").write.parquet(
        str(tmp_path / "raw_reviews.parquet")
    )
    with pytest.raises(MissingColumnError, match="text"):
        scoring.review_sentiment_scoring(spark, str(tmp_path))


def test_classification_report_matches_hand_computed_metrics(spark):
    pairs = [("positive", "positive")] * 2 + [
        ("negative", "negative"),
        ("neutral", "positive"),
    ]
    scored_df = make_df(
        spark, "rating_label STRING, sentiment STRING", [*pairs, (None, "neutral")]
    )
    assert_same_rows(
        rows(evaluation.quality_report(evaluation.confusion_matrix(scored_df))),
        [
            ("negative", 1.0, 1.0, 1.0, 1),
            ("neutral", 0.0, 0.0, 0.0, 1),
            ("positive", 2 / 3, 1.0, 0.8, 2),
            ("accuracy", None, None, 0.75, 4),
            ("macro avg", 5 / 9, 2 / 3, 0.6, 4),
            ("weighted avg", 7 / 12, 0.75, 0.65, 4),
        ],
    )


def test_language_model_scores_in_batches_of_16(spark, tmp_path, monkeypatch):
    def make_batch_size_loader(*args, **kwargs):
        return lambda: lambda texts: np.full((len(texts), 1), float(len(texts)))

    monkeypatch.setattr(language_model, "_predictor_loader", make_batch_size_loader)
    model = LanguageModel(
        spark, export_classifier(tmp_path / "tiny", ["neutral"], {"a": [0]})
    )
    texts_df = spark.range(0, 40, 1, 1).selectExpr("string(id) AS text")
    assert Counter(rows(score_reviews(texts_df, model), "p_neutral")) == {
        (16,): 32,
        (8,): 8,
    }


def test_language_model_truncates_input_and_records_model_id(
    spark, make_inputs, tmp_path
):
    logits = {"good": [0.02, 0], "bad": [0, 0.01]}
    model_dir = export_classifier(tmp_path / "tiny", ["POSITIVE", "NEGATIVE"], logits)
    texts = {n: "good " * n + "bad bad bad so-so" for n in range(40)}
    texts[40] = "bad " * MODEL_WINDOW + "good " * 1000
    inputs = make_inputs(
        raw_reviews=[review(review_id, text) for review_id, text in texts.items()]
    )

    def build_expected_row(review_id):
        tokens = texts[review_id].split()[:MODEL_WINDOW]
        p_positive = 1 / (
            1 + math.exp(0.01 * tokens.count("bad") - 0.02 * tokens.count("good"))
        )
        label = "positive" if p_positive > 0.5 else "negative"
        return review_id, label, 1 - p_positive, 0.0, p_positive, "tiny"

    scored_df = scoring.transformer_sentiment_scoring(spark, inputs, model_dir)
    actual = rows(scored_df, "review_id", "sentiment", *PROBABILITY_COLUMNS, "model_id")
    assert_same_rows(actual, map(build_expected_row, texts), tolerance=1e-4)

    other_model_dir = export_classifier(
        tmp_path / "contrary", ["neutral", "other"], logits
    )
    rescored_df = scoring.review_sentiment_scoring(
        spark, inputs, model_dir=other_model_dir
    )
    assert rows(rescored_df.select("sentiment", "model_id").distinct()) == [
        ("neutral", "contrary")
    ]


def test_trained_model_outperforms_majority_class_baseline(
    spark, sample_dir, output_dir
):
    scored = records(scoring.sentiment_model_training(spark, sample_dir, output_dir))
    assert len(scored) == scoring.review_preparation(spark, sample_dir).count()
    assert all(
        sum(row[col] for col in PROBABILITY_COLUMNS) == pytest.approx(1)
        for row in scored
    )

    held_out = [row for row in scored if row["split"] == "test"]
    accuracy = sum(row["sentiment"] == row["rating_label"] for row in held_out) / len(
        held_out
    )
    baseline = max(Counter(row["rating_label"] for row in held_out).values()) / len(
        held_out
    )
    assert accuracy >= baseline + 0.15
    report = {
        row["label"]: float(row["f1"])
        for row in read_csv_records(output_dir, "quality_report")
    }
    assert report["accuracy"] == pytest.approx(accuracy)


def test_held_out_ratings_do_not_leak_into_training(spark, make_inputs):
    texts = [f"{'awful' if i % 2 else 'lovely'} visit {i}" for i in range(40)]
    test_mask = [
        hashlib.sha256(text.encode()).hexdigest()[0] in "012" for text in texts
    ]

    def train_and_score(test_rating):
        ratings = [
            test_rating if is_test else rating
            for is_test, rating in zip(test_mask, [5, 1] * 20)
        ]
        inputs = make_inputs(raw_reviews=list(map(review, range(40), texts, ratings)))
        return rows(
            scoring.sentiment_model_training(spark, inputs).drop("rating_label")
        )

    predictions = train_and_score(1)
    assert predictions == train_and_score(3)
    assert [row[1] == "test" for row in predictions] == test_mask
    assert [row[2] for row in predictions] == ["positive", "negative"] * 20


def test_empty_training_set_gives_uniform_probabilities(spark, make_inputs):
    scored_df = scoring.sentiment_model_training(
        spark, make_inputs(raw_reviews=[review(1, "good")])
    )
    assert rows(scored_df) == [(1, "unrated", None, "negative", 1 / 3, 1 / 3, 1 / 3)]
