"""Tests for review collection, CSV export loading and incremental archive merges."""

import pytest
from pyspark.sql.functions import col

from shelfscope.errors import MissingColumnError
from shelfscope.plans.reviews import collection
from shelfscope.sources.review_files import read_review_exports
from shelfscope.storage.files import list_names
from tests.support import awkward
from tests.support.compare import read_csv_records, rows
from tests.support.inputs import parse_utc, social_response


def test_collection_overwrites_previous_reviews_unless_result_is_empty(
    spark, awkward_dir, make_inputs, output_dir, caplog
):
    collection.review_collection(spark, awkward_dir, output_dir)
    single_post_dir = make_inputs(review_responses=[social_response(1, "a\nb")])
    collection.review_collection(spark, single_post_dir, output_dir)
    failed_call_dir = make_inputs(
        review_responses=[social_response(2, "lost", http_status=None)]
    )
    assert collection.review_collection(spark, failed_call_dir, output_dir).isEmpty()

    assert [row["text"] for row in read_csv_records(output_dir, "reviews")] == ["a\nb"]
    assert "no reviews were collected" in caplog.text
    failures_df = spark.read.parquet(f"{output_dir}/failed_calls")
    assert rows(failures_df, "call_id", "reason") == [(2, "no_response")]


def test_dashboard_rerun_overwrites_all_outputs(
    spark, awkward_dir, make_inputs, output_dir
):
    collection.review_dashboard_refresh(spark, awkward_dir, output_dir)
    input_dir = make_inputs(
        review_responses=[social_response(1, "good")], sentiment_weights=awkward.WEIGHTS
    )
    dashboard_df = collection.review_dashboard_refresh(spark, input_dir, output_dir)
    assert rows(dashboard_df, "month", "n_reviews", "n_positive") == [("unknown", 1, 1)]
    for name in ("collected_reviews", "scored_reviews"):
        assert rows(spark.read.parquet(f"{output_dir}/{name}"), "text") == [("good",)]


def test_archive_merge_ingests_only_new_responses_and_scores_only_new_reviews(
    spark, make_inputs, output_dir
):
    responses = [
        social_response(5, "good", collected_at=parse_utc("2024-12-31T23:59")),
        social_response(6, "good", "good"),
    ]
    input_dir = make_inputs(
        review_responses=responses, sentiment_weights=awkward.WEIGHTS
    )
    collection.review_archive_merge(spark, input_dir, output_dir)

    # Change the sentiment weights to reveal which reviews are scored by the later runs.
    updated_responses = [
        *responses,
        responses[1],
        social_response(1, "good", "very good"),
    ]
    input_dir = make_inputs(
        review_responses=updated_responses, sentiment_weights=[("good", 0, 900, 0)]
    )
    for _ in range(2):
        archive_df = collection.review_archive_merge(spark, input_dir, output_dir)
        assert rows(
            archive_df, "text", "sentiment", "n_sightings", "response_id", "item_no"
        ) == [
            ("good", "positive", 4, 6, 1),
            ("very good", "neutral", 1, 1, 1),
        ]
        assert len(list_names(spark, f"{output_dir}/archive/commits")) == 3


def test_export_defaults_apply_only_to_missing_columns(spark, tmp_path):
    exports = {
        "bare.csv": 'text,review_id\n" a ""b""\n",1\nNULL,2\n" ",3\n',
        "named.csv": "review_id,competitor,rating,text,extra\n4,,4.0,c,x\n5,Acme,five,d,y\n",
    }
    for name, content in exports.items():
        (tmp_path / name).write_text(content, encoding="utf-8-sig")
    reviews_df = read_review_exports(spark, [str(tmp_path / name) for name in exports])
    assert sorted(
        rows(reviews_df, "review_id", "source", "competitor", "rating", "text")
    ) == [
        (1, "unknown", "unknown", None, ' a "b"\n'),
        (4, "unknown", None, 4.0, "c"),
        (5, "unknown", "Acme", None, "d"),
    ]
    assert reviews_df.filter(col("collected_at").isNotNull()).isEmpty()


def test_rejects_export_without_text_column(spark, tmp_path):
    (tmp_path / "stars.csv").write_text("review_id,rating\n1,5\n")
    with pytest.raises(MissingColumnError, match="stars.csv lacks the column.* text"):
        read_review_exports(spark, [str(tmp_path / "stars.csv")])
