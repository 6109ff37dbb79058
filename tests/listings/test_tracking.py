"""Edge-case tests for price history, historical exchange rates and incremental price tables."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pytest

from shelfscope.errors import ChangedInputError
from shelfscope.operators.listings.price_history import (
    build_price_periods,
    convert_prices_as_of,
)
from shelfscope.plans.listings.incremental import (
    current_price_upsert,
    dataset_incremental_merge,
)
from shelfscope.plans.listings.tracking import product_identity_groups
from shelfscope.plans.statements import build_query
from shelfscope.sources import fx
from shelfscope.sources.feed import extract_observations
from shelfscope.sources.tables import read_table
from tests.support.compare import assert_matches_sql, rows
from tests.support.inputs import NOON, parse_utc, catalog_call, line, snapshot


@pytest.mark.parametrize("rows_per_block", [3, 40, 300])
def test_price_periods_are_independent_of_block_boundaries(
    spark, make_inputs, rows_per_block
):
    rng = random.Random(5)
    feed = [
        line(
            row_id,
            price=100 if 200 < row_id < 500 else rng.choice([100, 100, 100, 200]),
            link=rng.choice(["hot", "hot", f"cold {rng.randrange(30)}"]),
            scraped_at=NOON + timedelta(days=row_id // 150 - (rng.random() < 0.1)),
        )
        for row_id in range(900)
    ]
    inputs = make_inputs(listing_feed=feed)
    observations = extract_observations(read_table(spark, inputs, "listing_feed"))
    periods = build_price_periods(observations, rows_per_block)
    assert_matches_sql(periods, build_query("price_change_history"), inputs)


def test_as_of_conversion_matches_sql_without_broadcast(spark, awkward_dir):
    snapshots = read_table(spark, awkward_dir, "fx_snapshots")
    converted = convert_prices_as_of(
        extract_observations(read_table(spark, awkward_dir, "listing_feed")),
        fx.valid_snapshots(snapshots),
        fx.current_rates(snapshots),
        max_broadcast_rows=0,
    )
    assert_matches_sql(converted, build_query("historical_fx_prices"), awkward_dir)


def test_long_chain_of_title_and_link_changes_resolves_to_one_product(
    spark, make_inputs
):
    chain = [
        line(n, name=f"Title {n // 2}", link=f"link {(n + 1) // 2}")
        for n in range(1, 601)
    ]
    groups = product_identity_groups(spark, make_inputs(listing_feed=chain))
    assert rows(groups.select("group_origin_id", "group_size").distinct()) == [(1, 600)]


def test_merge_matches_full_rebuild_after_late_rows_and_new_rates(
    spark, make_inputs, output_dir
):
    july = parse_utc("2025-07-31T23:59:59")
    product = {
        "id": 1,
        "title": "Seen by the API first",
        "price": 2,
        "category": "electronics",
    }
    tables = {
        "catalog_responses": [catalog_call(1, "flat_api", [product], fetched_at=july)],
        "listing_feed": [
            line(5, 100, link=None, name="Twice", actual_price="150", scraped_at=july),
            *(line(n, 100 + n) for n in range(10, 20)),
            line(20, 900),
        ],
    }
    initial = dataset_incremental_merge(spark, make_inputs(**tables), output_dir)
    assert rows(initial.filter("origin_id = 20"), "price_outlier_iqr") == [(True,)]

    tables["fx_snapshots"] = [
        snapshot(1),
        snapshot(2, "2025-09-01", rates={"KZT": 510, "INR": 70}),
    ]
    tables["listing_feed"] += [
        line(30, 100, link=None, name="twice"),
        line(31, 50, link="https://flat_api.example/1"),
        *(line(n, 900 + n) for n in range(40, 50)),
    ]
    inputs = make_inputs(**tables)
    for _ in range(2):
        merged = dataset_incremental_merge(spark, inputs, output_dir)
        assert_matches_sql(merged, build_query("listing_dataset_build"), inputs)

    paths = sorted(Path(output_dir, "kept_listings", "commits").glob("*.json"))
    commits = [json.loads(path.read_text()) for path in paths]
    # July is merged once and August twice, then the parts are compacted; the last run is a no-op.
    assert [
        (commit["positions"], list(commit["parts"].values())) for commit in commits
    ] == [
        ({"2025-07": 2}, [1]),
        ({"2025-07": 2, "2025-08": 11}, [2]),
        ({"2025-07": 2, "2025-08": 23}, [2, 1]),
        ({"2025-07": 2, "2025-08": 23}, [3]),
    ]


def test_late_row_is_counted_without_overwriting_current_price(
    spark, make_inputs, output_dir
):
    feed = [line(n, 100 + n, link="same") for n in range(1, 4)]
    current_price_upsert(spark, make_inputs(listing_feed=feed), output_dir)
    late_row = line(9, 1, link="same", scraped_at=parse_utc("2025-07-01"))
    inputs = make_inputs(listing_feed=[*feed, late_row])
    for _ in range(2):
        table = current_price_upsert(spark, inputs, output_dir)
        assert rows(table, "origin_id", "price_kzt", "first_seen", "n_sightings") == [
            (3, 515, parse_utc("2025-07-01"), 4)
        ]


def test_resumed_upsert_applies_new_rates_and_brand_rules(
    spark, make_inputs, output_dir
):
    feed = [line(n, 100, actual_price="150") for n in (1, 2, 3)]
    current_price_upsert(spark, make_inputs(listing_feed=feed[:2]), output_dir)
    inputs = make_inputs(
        listing_feed=feed,
        fx_snapshots=[
            snapshot(1),
            snapshot(2, "2025-09-01", rates={"KZT": 1000, "INR": 100}),
        ],
        brand_rules=[(1, "gadget", "Gadgetry")],
    )
    resumed = current_price_upsert(spark, inputs, output_dir)
    assert (
        rows(resumed, "brand", "price_kzt", "old_price_kzt")
        == [("Gadgetry", 1000, 1500)] * 3
    )
    assert_matches_sql(resumed, build_query("current_price_upsert"), inputs)


def test_upsert_rejects_new_row_below_high_water_mark(spark, make_inputs, output_dir):
    current_price_upsert(
        spark, make_inputs(listing_feed=[line(1), line(5)]), output_dir
    )
    with pytest.raises(ChangedInputError, match="2 lines up to row_id 5"):
        current_price_upsert(
            spark, make_inputs(listing_feed=map(line, (1, 3, 5))), output_dir
        )


def test_merge_rejects_changed_brand_rules(spark, make_inputs, output_dir):
    dataset_incremental_merge(spark, make_inputs(listing_feed=[line(1)]), output_dir)
    inputs = make_inputs(
        listing_feed=[line(1)], brand_rules=[(1, "gadget", "Gadgetry")]
    )
    with pytest.raises(ChangedInputError, match="other brand rules"):
        dataset_incremental_merge(spark, inputs, output_dir)
