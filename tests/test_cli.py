"""End-to-end CLI tests, from user-supplied CSV files to job output."""

import json
import os

import pytest

from shelfscope.cli import JOBS, main
from tests.support.compare import read_csv_records
from tests.support.inputs import watched_product


def test_every_job_has_help(capsys):
    for arguments in ([], *([name] for name in list(JOBS)[::10])):
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)


def test_missing_input_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert main(["listing_dataset_build", "--input-dir", str(tmp_path), "--quick"]) == 1
    assert "error: input table listing_feed not found" in capsys.readouterr().err


def test_imports_minimal_marketplace_export_and_extracts_brands(
    spark, tmp_path, output_dir
):
    # Synthetic test data.
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        'name,image,actual_price\nAcme buds,a.jpg,"₹1,299"\nPlain cable,,N/A\n'
    )
    input_args = ["--input-dir", str(tmp_path / "inputs")]
    for mtime in (1_750_000_000, 1_750_086_400):
        os.utime(export_path, (mtime, mtime))
        assert (
            main(["import_feed_csv", "--csv-path", str(export_path), *input_args]) == 0
        )
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(
        "brand,brand_pattern\nAcme,\\bacme\\b\nBudco,buds?\nUnfinished,\n"
    )
    assert main(["import_brand_rules", "--csv-path", str(rules_path), *input_args]) == 0
    assert main(["brand_extraction", *input_args, "--save", output_dir]) == 0

    brands = {
        row["row_id"]: row["brand"]
        for row in read_csv_records(output_dir, "brand_extraction")
    }
    assert brands == {"1": "Acme", "2": "", "3": "Acme", "4": ""}
    feed_df = spark.read.parquet(str(tmp_path / "inputs" / "listing_feed.parquet"))
    assert feed_df.filter("scraped_at IS NULL").isEmpty()


def test_builds_dataset_from_feed_fx_rates_and_brand_rules(spark, tmp_path, output_dir):
    # Synthetic test data.
    files = {
        "feed.csv": "name,actual_price\nAcme buds,₹100\n",
        "rules.csv": "brand_pattern,brand\nacme,Acme\n",
        "saved/fx_snapshots/bodies/rates.json": '{"rates": {"KZT": 500, "INR": 80}}',
        "saved/catalog_responses/bodies/api=flat_api/endpoint=https%3A%2F%2Fa.example/all.json": (
            '[{"id": 7, "title": "Fan", "price": 2, "category": "electronics"}]'
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    for command in (
        ["import_feed_csv", "--csv-path", str(tmp_path / "feed.csv")],
        ["import_brand_rules", "--csv-path", str(tmp_path / "rules.csv")],
        ["import_saved_calls", "--landing-dir", str(tmp_path / "saved")],
        ["listing_dataset_build", "--output-dir", output_dir],
    ):
        assert main([*command, "--input-dir", str(tmp_path / "inputs")]) == 0
    dataset_rows = read_csv_records(output_dir, "dataset")
    assert {
        (row["brand"], row["price_kzt"], row["product_url"]) for row in dataset_rows
    } == {
        ("Acme", "625.0", ""),
        ("", "1000.0", "https://a.example/7"),
    }


def test_imports_minimal_review_export_and_reports_monthly_ratings(
    spark, tmp_path, capsys
):
    # Synthetic test data.
    export_path = tmp_path / "reviews.csv"
    export_path.write_text(
        "rating,text,created_at\n5.0,Great,2025-11-12\n2,Slow,2025-11-30\n"
    )
    input_args = ["--input-dir", str(tmp_path / "inputs")]
    assert main(["import_review_csv", "--csv-path", str(export_path), *input_args]) == 0
    assert main(["rating_monthly", *input_args]) == 0
    assert "|2025-11|2|3.5|" in capsys.readouterr().out.replace(" ", "")


def test_runs_trend_study_and_store_dataset_from_imported_files(
    spark, tmp_path, output_dir
):
    # Synthetic test data.
    points = "".join(
        f"2024-{month:02}-01,{month * 37 % 50}\n" for month in range(1, 13)
    )
    files = {
        "terms.csv": "series_id,term,start_date,end_date,freq\n7,buds,2024-01-01,2024-12-31,M\n",
        "exports/7_20250101T000000Z.csv": f"date,buds\n{points}",
        "feed.csv": "name,actual_price\n",
        "watched.jsonl": json.dumps(watched_product(0, "shop", r"\$(\d+)")),
        "saved/fx_snapshots/bodies/rates.json": '{"rates": {"KZT": 500, "INR": 80}}',
        "saved/store_pages/bodies/url=shop/today.html": "<b>$3</b>",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    for command in (
        ["import_trend_requests", "--csv-paths", str(tmp_path / "terms.csv")],
        ["import_interest_csv", "--landing-dir", str(tmp_path / "exports")],
        ["trend_study", "--save", output_dir],
        ["import_feed_csv", "--csv-path", str(tmp_path / "feed.csv")],
        ["import_watched_products", "--list-paths", str(tmp_path / "watched.jsonl")],
        ["import_saved_calls", "--landing-dir", str(tmp_path / "saved")],
        ["store_dataset_build", "--output-dir", output_dir],
    ):
        assert main([*command, "--input-dir", str(tmp_path / "inputs")]) == 0
    assert {
        row["series_id"] for row in read_csv_records(output_dir, "trend_study")
    } == {"7"}
    assert [row["price_kzt"] for row in read_csv_records(output_dir, "dataset")] == [
        "1500.0"
    ]
