"""Tests for store page parsing and the store dataset against row-wise reference implementations."""

import hashlib
import html
import random
import re
import time
from html.entities import html5

import numpy as np
import pytest

from shelfscope.plans.listings import sources
from shelfscope.plans.listings.dataset import store_dataset_build
from shelfscope.plans.statements import build_query
from shelfscope.sources.listing import LISTING_COLUMNS
from shelfscope.sources.tables import read_table
from shelfscope.storage.files import replacing_writer
from tests.support.compare import assert_same_rows, records, rows, run_sql
from tests.support.inputs import NOON, page


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def inputs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fetches(spark, inputs):
    successful = records(
        read_table(spark, inputs, "store_pages").where("http_status = 200")
    )
    return [fetch | {"text": _plain_text(fetch["html"] or "")} for fetch in successful]


@pytest.fixture(scope="module")
def page_listings(spark, inputs, fetches):
    (snapshot,) = run_sql(build_query("current_snapshot"), inputs).to_pylist()
    return [
        dict.fromkeys(LISTING_COLUMNS)
        | product
        | {
            "origin_id": fetch["fetch_id"],
            "item_no": product["watch_id"],
            "product_id": "LIVE-"
            + hashlib.sha256(fetch["url"].encode()).hexdigest()[:16],
            "price_kzt": round(price * snapshot["kzt_per_usd"], 2),
            "currency": "KZT",
            "price_original": price,
            "seller_name": product["brand"] + " official store",
            "condition": "new",
            "product_url": fetch["url"],
            "scraped_at": fetch["fetched_at"],
        }
        for product in records(read_table(spark, inputs, "watched_products"))
        for fetch in fetches
        if fetch["url"] == product["url"]
        if (price := _extract_price(fetch["text"], product["price_patterns"]))
    ]


def _plain_text(source: str) -> str:
    for tag in ("script", "style"):
        source = re.sub(f"<{tag}[^>]*>.*?</{tag}>", " ", source, flags=re.I | re.S)
    return " ".join(html.unescape(" ".join(re.split("<[^>]+>", source))).split())


def _extract_price(text: str, patterns: list[str]) -> float:
    matches = filter(None, (re.search(pattern, text, re.I) for pattern in patterns))
    amounts = (match[1].replace(",", "") for match in matches)
    return next(
        (float(amount) for amount in amounts if amount.replace(".", "", 1).isdigit()),
        0.0,
    )


def _as_row(listing: dict) -> tuple:
    return tuple(listing[name] for name in LISTING_COLUMNS)


def test_extracts_visible_text(spark, inputs, fetches):
    expected = sorted(
        (fetch["fetch_id"], fetch["url"], fetch["text"]) for fetch in fetches
    )
    assert rows(sources.store_page_text(spark, inputs)) == expected


def test_extracts_listings_for_watched_products(spark, inputs, page_listings):
    assert_same_rows(
        rows(sources.store_page_listings(spark, inputs)), map(_as_row, page_listings)
    )


def test_store_dataset_deduplication_prefers_feed_then_api(
    spark, inputs, page_listings
):
    feed = [
        row | {"brand": ""}
        for row in run_sql(build_query("feed_listings"), inputs).to_pylist()
    ]
    api = run_sql(build_query("paged_api_listings"), inputs).to_pylist()
    deduped = {}
    for source in (feed, api, page_listings):
        for row in sorted(source, key=lambda row: (row["origin_id"], row["item_no"])):
            fallback_key = (row["product_name"].strip().lower(), row["price_kzt"])
            if len(row["product_name"]) >= 3 and row["price_kzt"] > 0:
                deduped.setdefault(
                    row["product_url"].strip().lower() or fallback_key, row
                )

    q1, q3 = np.quantile([row["price_kzt"] for row in deduped.values()], [0.25, 0.75])
    centre, radius = (q1 + q3) / 2, 2 * (q3 - q1)
    expected = [
        (*_as_row(row), abs(row["price_kzt"] - centre) > radius)
        for row in deduped.values()
    ]
    assert_same_rows(
        rows(store_dataset_build(spark, inputs).drop("price_segment")), expected
    )


def test_coverage_reports_watched_products_with_missing_prices(spark, awkward_dir):
    coverage = sources.watched_price_coverage(spark, awkward_dir).drop(
        "product_name", "url"
    )
    assert rows(coverage) == [
        (2, 2, 1, 1299.5, NOON, "price_not_found"),
        (3, 2, 2, 310, NOON, "priced"),
        (4, 2, 1, 700, NOON, "price_not_found"),
        (5, 0, 0, None, None, "never_fetched"),
    ]


def test_malformed_html_cleaning_matches_reference_regexes(spark, make_inputs):
    # Synthetic, deliberately malformed pages.
    rng = random.Random(2)
    tokens = [
        "<script",
        "<SCRIPT>",
        "</script>",
        "<style",
        "</style>",
        "<",
        ">",
        "a",
        "\n",
        "&amp",
    ]
    pages = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(2000)]
    inputs = make_inputs(
        store_pages=[page(i, "url", text) for i, text in enumerate(pages)]
    )
    actual = rows(sources.store_page_text(spark, inputs), "fetch_id", "page_text")
    assert actual == list(enumerate(map(_plain_text, pages)))


@pytest.mark.parametrize(
    ("piece", "visible"),
    [("<script>a ", "a "), ("<style>a ", "a "), ("1 < 2 ", "1 < 2 ")],
)
def test_cleans_megabyte_of_unclosed_tags_within_time_limit(
    spark, make_inputs, piece, visible
):
    repeats = 1_000_000 // len(piece)
    inputs = make_inputs(store_pages=[page(1, "url", piece * repeats)])
    start_time = time.monotonic()
    actual = rows(sources.store_page_text(spark, inputs), "page_text")
    assert time.monotonic() - start_time < 30
    assert actual == [((visible * repeats).strip(),)]


def _python_operators(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"\w+(?:EvalPython|InArrow|InPandas)", plan))


def test_coverage_uses_no_python_operators(spark, awkward_dir):
    assert (
        _python_operators(sources.watched_price_coverage(spark, awkward_dir)) == set()
    )


def test_store_dataset_materializes_without_python_operators(
    spark, awkward_dir, monkeypatch
):
    operators = set()

    def spy_writer(df, *args):
        operators.update(_python_operators(df))
        return replacing_writer(df, *args)

    monkeypatch.setattr("shelfscope.storage.scratch.replacing_writer", spy_writer)
    store_dataset_build(spark, awkward_dir)
    assert operators == set()


def test_long_page_is_fully_decoded_without_python_worker(spark, make_inputs):
    inputs = make_inputs(
        store_pages=[page(1, "url", "<p>Q&amp;A &#x1F642; &#36;5</p>" * 40_000)]
    )
    texts = sources.store_page_text(spark, inputs)
    assert rows(texts, "page_text") == [(" ".join(["Q&A \U0001f642 $5"] * 40_000),)]
    assert _python_operators(texts) == set()


def test_html_entity_decoding_matches_standard_library(spark, make_inputs):
    # Synthetic character references, deliberately unusual or malformed.
    rng = random.Random(3)
    codes = [
        *range(0x120),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xE000,
        *range(0xFDCF, 0xFDF1),
        0xFEFF,
        10**30,
    ]
    codes += [plane * 0x10000 - offset for plane in range(1, 19) for offset in range(4)]
    tokens = [
        *"&&&#xX;;019fя ",
        "&#",
        "&#x",
        "amp",
        "AMP",
        "not",
        "in",
        "lt",
        "sup",
        "a" * 30,
    ]
    pages = [
        f"a&{name}b &{name[:-1]} &{name[:-1]}z; &{name.swapcase()}" for name in html5
    ]
    pages += [f"a&#{code};b&#x{code:x}z&#X{code:012X};&#{code:012}" for code in codes]
    pages += ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5000)]
    inputs = make_inputs(
        store_pages=[page(i, "url", text) for i, text in enumerate(pages)]
    )
    actual = rows(sources.store_page_text(spark, inputs), "fetch_id", "page_text")
    assert actual == list(enumerate(map(_plain_text, pages)))
