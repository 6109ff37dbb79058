"""Tests for cross-validating both sentiment model types and scoring with the selected model."""

import hashlib
from collections import Counter
from itertools import product
from math import log
from statistics import fmean

import pytest

from shelfscope.functions.labels import LABELS, PROBABILITY_COLUMNS
from shelfscope.operators.reviews import selection
from shelfscope.plans.reviews.inputs import publish_model, read_model, scored_reviews
from shelfscope.plans.reviews.scoring import sentiment_model_selection
from tests.support.compare import assert_same_rows, read_csv_records, records, rows
from tests.support.inputs import make_df, review


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _log_loss(predictions):
    return fmean(
        -log(max(row[f"p_{row['rating_label']}"], 1e-15)) for row in predictions
    )


def _macro_f1(predictions):
    pairs = [(row["rating_label"], row["sentiment"]) for row in predictions]
    label_counts = Counter(label for pair in pairs for label in pair)
    return fmean(
        2 * pairs.count((label, label)) / label_counts[label] for label in LABELS
    )


def test_best_model_is_selected_and_used_for_scoring(spark, sample_dir, output_dir):
    result_df = sentiment_model_selection(spark, sample_dir, output_dir)
    predictions, losses = records(result_df), {}
    for kind in selection.LEARNERS:
        train = [
            row
            for row in predictions
            if (row["model"], row["split"]) == (kind, "train")
        ]
        test = [
            row for row in predictions if (row["model"], row["split"]) == (kind, "test")
        ]
        metrics = [
            test[0][name] for name in ("cv_log_loss", "test_log_loss", "test_macro_f1")
        ]
        assert metrics == pytest.approx(
            [_log_loss(train), _log_loss(test), _macro_f1(test)]
        )
        shares = [
            n / len(test) for n in Counter(row["rating_label"] for row in test).values()
        ]
        assert (
            fmean(row["sentiment"] == row["rating_label"] for row in test)
            > max(shares) + 0.15
        )
        losses[kind] = metrics[:2]

    best_kind = min(losses, key=losses.get)
    assert {row["model"] for row in predictions if row["chosen"]} == {best_kind}
    assert losses[best_kind][1] < 0.8 * -sum(share * log(share) for share in shares)
    assert len(read_csv_records(output_dir, "comparison")) == 2
    test_df = result_df.filter("chosen AND split = 'test'")
    columns = ("review_id", "p_negative")
    rescored_df = scored_reviews(spark, sample_dir, output_dir).join(
        test_df, "review_id", "semi"
    )
    assert_same_rows(rows(rescored_df, *columns), rows(test_df, *columns))


@pytest.mark.parametrize("kind", selection.LEARNERS)
def test_cross_validation_has_no_data_leakage(spark, output_dir, kind):
    # Each synthetic text is a distinct token, so only a model trained on it could distinguish it.
    texts = ["".join(letters) for letters in product("abcdef", repeat=2)]
    reviews = [
        (review_id, text, LABELS[review_id % 2])
        for review_id, text in enumerate(texts * 2)
    ]
    prepared_df = make_df(
        spark, "review_id BIGINT, text STRING, rating_label STRING", reviews
    )
    model, scores_df = selection.cross_validate(selection.with_folds(prepared_df), kind)
    actual = rows(scores_df, "review_id", "fold", "p_negative")
    assert {review_id: fold for review_id, fold, _ in actual} == {
        review_id: None if _digest(text)[0] in "012" else int(_digest(text), 16) % 4
        for review_id, text, _ in reviews
    }
    assert len({row[1:] for row in actual}) == 5
    publish_model(spark, model, kind, output_dir)
    assert type(read_model(spark, output_dir)) is type(model)


def test_empty_training_set_gives_uniform_probabilities_and_selects_logistic(
    spark, make_inputs
):
    held_out_text = next(
        text for text in map(str, range(99)) if _digest(text)[0] == "0"
    )
    inputs = make_inputs(
        raw_reviews=[review(1, held_out_text, "5"), review(2, "unrated")]
    )
    result_df = sentiment_model_selection(spark, inputs)
    assert_same_rows(
        rows(
            result_df,
            "model",
            "chosen",
            "sentiment",
            "cv_log_loss",
            *PROBABILITY_COLUMNS,
        ),
        [
            (kind, kind == "logistic", "negative", None, *[1 / 3] * 3)
            for kind in selection.LEARNERS
        ],
    )
