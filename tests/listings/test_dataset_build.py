"""Tests for dataset builds: outputs, failure handling and development samples."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from shelfscope.errors import MissingInputError, NoExchangeRatesError
from shelfscope.functions.prices import SEGMENTS
from shelfscope.plans.listings import dataset, market
from shelfscope.plans.statements import build_query
from shelfscope.plans.study.overview import source_failure_log
from shelfscope.sources.dataset_files import read_slice
from tests.support import awkward
from tests.support.compare import (
    assert_csv_matches_sql,
    assert_matches_sql,
    read_csv_records,
    rows,
)
from tests.support.inputs import (
    NOON,
    parse_utc,
    catalog_call,
    line,
    page,
    snapshot,
    watched_product,
)

ELECTRONICS = {"category": "electronics"}


def test_build_writes_all_outputs_and_overwrites_previous_run(
    spark, awkward_dir, make_inputs, output_dir, caplog
):
    dataset.listing_dataset_build(spark, awkward_dir, output_dir)
    feed = [
        *(line(n, 100 + n) for n in range(1, 9)),
        line(9, 99_999),
        line(10, name="x"),
    ]
    inputs = make_inputs(
        listing_feed=[*feed, feed[0] | {"row_id": 11}, line(12, None)],
        catalog_responses=[catalog_call(7, "flat_api", "<html>")],
    )
    dataset.listing_dataset_build(spark, inputs, output_dir)

    written = read_csv_records(output_dir, "dataset")
    assert sorted(int(row["origin_id"]) for row in written) == list(range(1, 10))
    assert [row["side"] for row in read_csv_records(output_dir, "outliers")] == ["high"]
    duplicates = spark.read.parquet(f"{output_dir}/listings/status=duplicate")
    assert rows(duplicates, "origin_id", "kept_origin_id") == [(11, 1)]
    failures = spark.read.parquet(f"{output_dir}/failed_calls")
    assert rows(failures, "call_id", "reason", "body") == [
        (7, "invalid_json", "<html>")
    ]

    (metrics,) = read_csv_records(output_dir, "cleaning_log/figures")
    stages = [
        "feed_rows",
        "combined_rows",
        "invalid_rows",
        "duplicate_rows",
        "clean_rows",
    ]
    assert [int(metrics[stage]) for stage in stages] == [12, 11, 1, 1, 9]
    price_metrics = ["kzt_per_usd", "low_fence", "high_fence"]
    assert [float(metrics[name]) for name in price_metrics] == [500, 485, 565]
    breakdowns = read_csv_records(output_dir, "cleaning_log/breakdowns")
    counts = {row["label"]: row["n_listings"] for row in breakdowns}
    assert counts.items() >= {"feed_csv": "9", "Unknown": "9", "luxury": "0"}.items()
    assert "only 11 rows were collected" in caplog.text


def test_journal_records_build_timestamps_and_inputs(spark, make_inputs, output_dir):
    inputs = make_inputs(
        listing_feed=[
            line(1),
            line(1) | {"row_id": 2},
            line(3, None),
            line(4, name="x"),
        ],
        fx_snapshots=[snapshot(5, "2025-07-02T03:04:05.000006"), snapshot(6)],
        catalog_responses=[
            catalog_call(
                1, "flat_api", [{"id": 1, "title": "Fan", "price": 1} | ELECTRONICS]
            ),
            catalog_call(2, "flat_api", "<html>"),
            catalog_call(3, "category_api", None, http_status=None),
            catalog_call(4, "paged_api", "<html>"),
        ],
    )
    start_time = datetime.now(UTC)
    journal = dataset.dataset_run_journal(spark, inputs, output_dir)
    events = sorted(rows(journal), key=lambda event: (event[2], event[1]))
    assert [event[:-1] for event in events] == [
        ("rates", 5, 1, None, parse_utc("2025-07-02T03:04:05.000006"), None),
        ("feed_priced", 0, 2, 3, None, None),
        ("category_api_rows", 0, 3, 0, None, None),
        ("call_failed", 3, 3, None, NOON, "no_response"),
        ("flat_api_rows", 0, 4, 1, None, None),
        ("call_failed", 2, 4, None, NOON, "invalid_json"),
        ("combined_rows", 0, 5, 4, None, None),
        ("duplicate_rows", 0, 6, 1, None, None),
        ("outlier_rows", 0, 7, 0, None, None),
        ("clean_rows", 0, 8, 2, None, None),
    ]
    timestamps = [start_time, *(event[-1] for event in events), datetime.now(UTC)]
    assert timestamps == sorted(timestamps)
    (metrics,) = read_csv_records(output_dir, "cleaning_log/figures")
    assert (metrics["snapshot_id"], parse_utc(metrics["started_at"])) == (
        "5",
        timestamps[1],
    )
    assert len(read_csv_records(output_dir, "dataset")) == 2


def test_report_counts_empty_category_as_unknown(spark, make_inputs):
    calls = [
        catalog_call(
            i, "category_api", {"products": [{"id": i, "title": "Fan", "price": i}]}
        )
        | {"request_category": category}
        for i, category in enumerate(["", "unknown", "fans"], start=1)
    ]
    report = market.market_report(spark, make_inputs(catalog_responses=calls))
    assert rows(report.filter("section = 'category'"), "label", "value") == [
        ("fans", 1),
        ("unknown", 2),
    ]


@pytest.mark.parametrize(
    "build", [dataset.listing_dataset_build, dataset.store_dataset_build]
)
def test_nothing_is_written_without_exchange_rates(
    spark, make_inputs, output_dir, build
):
    inputs = make_inputs(
        listing_feed=[line(1)], fx_snapshots=[snapshot(1, rates={"KZT": 500})]
    )
    with pytest.raises(NoExchangeRatesError):
        build(spark, inputs, output_dir)
    assert not Path(output_dir).exists()


def test_quick_build_matches_full_build_on_sampled_input(spark, make_inputs, caplog):
    feed = [line(n, None if n % 7 == 0 else n**2) for n in range(450, 0, -1)]
    product = {"id": 99, "title": "Tablet", "price": 9}
    tablets = catalog_call(
        20, "category_api", {"products": [product]}, request_category="tablets"
    )
    full_inputs = make_inputs(
        listing_feed=feed, catalog_responses=[*awkward.CATALOG, tablets]
    )
    quick_df = dataset.quick_dataset_build(spark, full_inputs)

    sampled_calls = [call for call in awkward.CATALOG if call["response_id"] in (1, 9)]
    sampled_inputs = make_inputs(
        listing_feed=feed[50:], catalog_responses=sampled_calls
    )
    assert_matches_sql(quick_df, build_query("listing_dataset_build"), sampled_inputs)
    assert "rows were collected" not in caplog.text


def test_quick_store_build_limits_rows_per_source(spark, make_inputs):
    electronics = {"title": "Thing", "price": 5, "category": {"name": "Electronics"}}
    products = [electronics | {"id": n} for n in range(70)]
    inputs = make_inputs(
        listing_feed=[line(n) for n in range(410)],
        catalog_responses=[catalog_call(1, "paged_api", products)],
        watched_products=[
            watched_product(n, f"page {n}", r"\$(\d+)") for n in range(7)
        ],
        store_pages=[page(n, f"page {n}", "$5") for n in range(7)],
    )
    quick_df = dataset.store_dataset_build(spark, inputs, quick=True)
    counts_by_source = dict(rows(quick_df.groupBy("source").count()))
    assert counts_by_source == {"feed_csv": 400, "paged_api": 60, "acme_store": 5}


def test_each_failed_call_is_quarantined_once_with_reason(
    spark, awkward_dir, output_dir
):
    log = source_failure_log(spark, awkward_dir, output_dir)
    assert rows(log, "input_table", "call_id", "reason") == [
        ("catalog_responses", 3, "http_error"),
        ("catalog_responses", 4, "invalid_json"),
        ("catalog_responses", 5, "invalid_json"),
        ("catalog_responses", 10, "no_response"),
        ("fx_snapshots", 5, "missing_rate"),
        ("fx_snapshots", 6, "missing_rate"),
        ("fx_snapshots", 7, "http_error"),
        ("fx_snapshots", 8, "invalid_json"),
        ("review_responses", 6, "http_error"),
        ("review_responses", 7, "invalid_json"),
        ("store_pages", 3, "price_not_found"),
        ("store_pages", 4, "price_not_found"),
        ("store_pages", 5, "http_error"),
        ("store_pages", 7, "no_response"),
    ]
    quarantined = spark.read.parquet(f"{output_dir}/quarantine")
    assert rows(quarantined.filter("http_status = 404"), "body") == [("From $5",)]


def test_slices_partition_dataset_and_apply_filters(spark, awkward_dir, output_dir):
    full_df = dataset.listing_segment_slice(
        spark, awkward_dir, output_dir, segment=None
    )
    assert_matches_sql(full_df, build_query("listing_dataset_build"), awkward_dir)
    path = f"{output_dir}/dataset_by_segment"
    for segment in SEGMENTS:
        segment_df = full_df.filter(f"price_segment = '{segment}'")
        assert rows(read_slice(spark, path, segment)) == rows(segment_df)
    non_outlier_df = full_df.filter("NOT price_outlier_iqr")
    assert rows(read_slice(spark, path, outlier=False)) == rows(non_outlier_df)
    may_6 = {
        "scraped_from": parse_utc("2025-05-06"),
        "scraped_before": parse_utc("2025-05-07"),
    }
    assert rows(read_slice(spark, path, source="flat_api", **may_6), "item_no") == [
        (2,),
        (3,),
    ]
    assert rows(read_slice(spark, path, scraped_before=parse_utc("2025-05-06"))) == []


def test_report_requires_dataset_and_publishes_all_chart_tables(
    spark, awkward_dir, output_dir
):
    with pytest.raises(MissingInputError, match="price dataset"):
        market.publish_market_report(
            spark, f"{output_dir}/dataset", f"{output_dir}/report"
        )
    Path(output_dir, "dataset", "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="partly written"):
        market.publish_market_report(
            spark, f"{output_dir}/dataset", f"{output_dir}/report"
        )
    assert not Path(output_dir, "report").exists()

    market.market_report(spark, awkward_dir, output_dir)
    row_counts = {
        path.name: len(read_csv_records(path))
        for path in Path(output_dir, "report").iterdir()
    }
    assert (
        row_counts.items()
        >= {"segments": 4, "histograms": 120, "outlier_share": 1}.items()
    )
    assert all(
        row_counts[name]
        for name in ("summary", "brands", "categories", "priciest_brands")
    )


def test_stored_dataset_analysis_matches_individual_views(
    spark, awkward_dir, output_dir
):
    dataset.dataset_csv_reload(spark, awkward_dir, output_dir)
    market.publish_market_analysis(spark, f"{output_dir}/dataset", output_dir)
    views = ["brand_positions", "segment_brand_leaders", "niche_concentration"]
    for name in (*views, "brand_discount_depth", "category_price_fences"):
        assert_csv_matches_sql(f"{output_dir}/{name}", build_query(name), awkward_dir)
    assert len(read_csv_records(output_dir, "price_tiers")) == 4
