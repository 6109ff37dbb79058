"""Test that streaming results match batch results regardless of file order, restarts or replays."""

import shutil
from pathlib import Path

import pytest

from shelfscope.errors import MissingInputError
from shelfscope.operators.reviews import reputation
from shelfscope.plans import continuous
from shelfscope.plans.reviews.inputs import scored_reviews
from shelfscope.plans.statements import build_query
from shelfscope.streaming.reviews import read_failed_calls
from tests.support import awkward
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.inputs import write_landing_file


@pytest.fixture
def follow(tmp_path, output_dir):
    """Stream a table's rows in reverse as three files, simulating a crash after the first two."""

    def run_with_restart(job, table_name, *args):
        landing_dir = tmp_path / "landing"
        reversed_rows = awkward.TABLES[table_name][::-1]
        for file_index in (0, 1):
            write_landing_file(landing_dir, table_name, reversed_rows[file_index::3])
        job(*args, str(landing_dir), output_dir, files_per_batch=1)

        # Simulate a crash after the second batch is written but before its checkpoint commit.
        (checkpoint_dir,) = Path(output_dir).glob("*/checkpoint")
        for name in ("1", ".1.crc"):
            (checkpoint_dir / "commits" / name).unlink()
        write_landing_file(landing_dir, table_name, reversed_rows[2::3])
        return job(*args, str(landing_dir), output_dir, files_per_batch=1)

    return run_with_restart


def test_listings_are_deduplicated_across_batches(
    spark, follow, awkward_dir, output_dir
):
    deduplicated_df = follow(continuous.follow_feed, "listing_feed", spark, awkward_dir)
    expected_sql = f"""SELECT * EXCLUDE (price_outlier_iqr)
        FROM ({build_query("listing_dataset_build")}) WHERE source = 'feed_csv'"""
    assert_matches_sql(deduplicated_df, expected_sql, awkward_dir)
    assert dict(
        rows(spark.read.parquet(f"{output_dir}/rejected_lines"), "row_id", "status")
    ) == {
        2: "invalid_listing",
        20: "zero_price",
        22: "no_price",
        25: "invalid_listing",
        26: "no_price",
        27: "invalid_listing",
    }


def test_each_observation_is_counted_once_on_its_scrape_date(
    spark, follow, awkward_dir
):
    daily_df = follow(
        continuous.follow_daily_segments, "listing_feed", spark, awkward_dir
    )
    expected_sql = f"""
        SELECT
            scraped_at::DATE AS scrape_date,
            CASE WHEN price_kzt >= 600000 THEN 'luxury' WHEN price_kzt >= 250000 THEN 'high-priced'
                 WHEN price_kzt >= 80000 THEN 'middle-priced' ELSE 'low-priced'
            END AS price_segment,
            count(*) AS n_sightings, avg(price_kzt) AS mean_price_kzt,
            min(price_kzt) AS min_price_kzt, max(price_kzt) AS max_price_kzt
        FROM ({build_query("valid_listings")}) WHERE source = 'feed_csv' GROUP BY ALL"""
    assert_matches_sql(daily_df, expected_sql, awkward_dir)


def test_redelivered_responses_do_not_create_duplicates(
    spark, follow, awkward_dir, output_dir
):
    reviews_df = follow(continuous.follow_review_responses, "review_responses", spark)
    assert_matches_sql(reviews_df, build_query("review_collection"), awkward_dir)
    failures = rows(read_failed_calls(spark, output_dir), "call_id", "reason")
    assert failures == [(6, "http_error"), (7, "invalid_json")]


def test_reviews_are_scored_and_counted_once(spark, follow, awkward_dir, output_dir):
    monthly_df = follow(continuous.follow_reviews, "raw_reviews", spark, awkward_dir)
    batch_df = reputation.tally(
        scored_reviews(spark, awkward_dir), "competitor", "month"
    )
    assert_same_rows(
        rows(monthly_df), rows(reputation.with_ratios(batch_df), *monthly_df.columns)
    )
    scored_df = spark.read.parquet(f"{output_dir}/scored_reviews").drop("batch_no")
    assert_matches_sql(scored_df, build_query("review_sentiment_scoring"), awkward_dir)


def test_latest_revision_is_kept_regardless_of_arrival_order(
    spark, follow, awkward_dir
):
    series_df = follow(
        continuous.follow_interest_points, "interest_points", spark, awkward_dir
    )
    assert_matches_sql(series_df, build_query("interest_series"), awkward_dir)


def test_table_with_missing_checkpoint_raises_instead_of_skipping_batches(
    spark, tmp_path, output_dir
):
    landing_dir = write_landing_file(
        tmp_path / "landing", "review_responses", awkward.RESPONSES
    )
    continuous.follow_review_responses(spark, landing_dir, output_dir)
    copy_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("check*")
    )
    with pytest.raises(MissingInputError, match="checkpoint"):
        continuous.follow_review_responses(spark, landing_dir, str(copy_dir))
