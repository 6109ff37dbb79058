"""Tests for reimporting unchanged or extended CSV exports. All file contents are synthetic."""

import random
from collections import Counter

from shelfscope.plans.imports import (
    import_brand_rules,
    import_feed_csv,
    import_review_csv,
)
from shelfscope.session import clone_session
from tests.support.compare import assert_same_rows, rows

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "1",
}


def _write_reviews(path, texts):
    path.write_text("text\n" + "".join(f'"{text}"\n' for text in texts))


def _without_first_copies(texts, stored_texts):
    remaining_counts = Counter(stored_texts)
    for text in texts:
        remaining_counts[text] -= 1
        if remaining_counts[text] < 0:
            yield text


def test_reimport_appends_only_new_rows_regardless_of_split_size(
    spark, tmp_path, output_dir
):
    rng = random.Random(4)
    texts = ["fine"] * 4 + ["late\nagain", "broken, sadly", "cheap"]
    initial = rng.choices(texts, k=40)
    updated = rng.choices([*texts, "new"], k=90)
    (exports_dir := tmp_path / "exports").mkdir()
    _write_reviews(exports_dir / "a.csv", initial)
    import_review_csv(spark, str(exports_dir), output_dir)

    _write_reviews(exports_dir / "a.csv", updated)
    _write_reviews(exports_dir / "b.csv", initial[:3])
    expected = [*initial, *_without_first_copies(updated, initial), *initial[:3]]
    for session in (clone_session(spark, SMALL_SPLIT_SETTINGS), spark):
        stored_df = import_review_csv(session, str(exports_dir), output_dir)
        ids, actual = zip(*rows(stored_df, "review_id", "text"))
        assert list(actual) == expected
        assert len(set(ids)) == len(ids) and ids[:40] == tuple(range(1, 41))


def test_keeps_ids_unique_and_reports_rejected_rows(spark, tmp_path, output_dir):
    rules_path = tmp_path / "rules.csv"
    input_dir = str(tmp_path / "inputs")
    content = "rule_no,brand_pattern,brand\n,z,Zed\n1,a,Acme\n1,a,Acme\n7,b,Bee\n7,c,Cee\n8,d,\n"
    rules_path.write_text(content)
    import_brand_rules(spark, str(rules_path), input_dir)
    rules_path.write_text(content + "2,y,Wye\n")
    stored_df = import_brand_rules(spark, str(rules_path), input_dir, output_dir)
    assert rows(stored_df) == [(1, "a", "Acme"), (2, "z", "Zed")]
    assert_same_rows(
        rows(
            spark.read.parquet(f"{output_dir}/rejected_rules"),
            "brand_pattern",
            "problem",
        ),
        [
            ("b", "conflict"),
            ("c", "conflict"),
            ("d", "missing_brand"),
            ("y", "conflict"),
        ],
    )


def test_quarantines_malformed_feed_rows_and_imports_valid_rows(
    spark, tmp_path, output_dir
):
    malformed_lines = {
        '2,"two\nlines"': "missing_cells",
        "3,cable, 2 m,2025-08-01": "surplus_cells",
        "x4,case,2025-08-01": "unreadable_row_id",
        '"5,000",case,2025-08-01': "unreadable_row_id",
        "6,case,01/02/2025": "unreadable_scraped_at",
    }
    valid_lines = [
        "row_id,name,scraped_at",
        "1,phone,2025-08-01",
        '7,"a\nb",2025-08-02',
    ]
    feed_path = tmp_path / "feed.csv"
    input_dir = str(tmp_path / "inputs")
    feed_path.write_text(
        "\n".join([*valid_lines[:2], *malformed_lines, *valid_lines[2:]])
    )
    stored_df = import_feed_csv(
        clone_session(spark, SMALL_SPLIT_SETTINGS),
        str(feed_path),
        input_dir,
        output_dir,
    )
    assert rows(stored_df, "row_id", "name") == [(1, "phone"), (7, "a\nb")]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_feed_lines")
    assert_same_rows(
        rows(rejected_df, "line", "problem"), list(malformed_lines.items())
    )

    feed_path.write_text("\n".join([*valid_lines, '3,"cable, 2 m",2025-08-01']))
    corrected_df = import_feed_csv(spark, str(feed_path), input_dir, output_dir)
    assert rows(corrected_df, "row_id") == [(1,), (3,), (7,)]
    assert spark.read.parquet(f"{output_dir}/rejected_feed_lines").isEmpty()


def test_malformed_review_is_rejected_not_treated_as_blank(spark, tmp_path, output_dir):
    export_path = tmp_path / "reviews.csv"
    export_path.write_text("rating,text\n5,fine\n1,late, and broken\n3,\n4,good\n")
    stored_df = import_review_csv(
        spark, str(export_path), str(tmp_path / "inputs"), output_dir
    )
    assert rows(stored_df, "text") == [("fine",), ("good",)]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_reviews")
    assert rows(rejected_df, "line", "problem") == [
        ("1,late, and broken", "surplus_cells")
    ]
