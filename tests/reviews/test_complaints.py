"""Tests for keyword topic counts (inline and join lookups) and theme discovery on synthetic data."""

import random
from collections import Counter
from itertools import product
from math import exp

from pyspark.sql.functions import col

from shelfscope.operators.reviews.complaints import count_topic_mentions
from shelfscope.operators.reviews.phrases import with_false_discovery_rate
from shelfscope.operators.reviews.themes import UNASSIGNED, compute_theme_mix
from shelfscope.plans.reviews.inputs import scored_reviews
from shelfscope.plans.reviews.reports import (
    complaint_topic_discovery,
    publish_competitor_analysis,
)
from shelfscope.plans.statements import build_query
from shelfscope.sources.tables import read_table
from tests.support.compare import (
    assert_csv_matches_sql,
    assert_matches_sql,
    assert_same_rows,
    records,
    rows,
)
from tests.support.inputs import review

COMPLAINTS = [
    "the battery swelled up",
    "the parking lot is flooded",
    "касса не работает",
]
SCORED_SCHEMA = "competitor STRING, sentiment STRING, text STRING"


def test_topic_counts_with_keyword_join_match_sql(spark, awkward_dir):
    keywords_df = read_table(spark, awkward_dir, "topic_keywords")
    topics_df = count_topic_mentions(
        scored_reviews(spark, awkward_dir), keywords_df, max_inline_rows=0
    )
    assert_matches_sql(topics_df, build_query("negative_review_topics"), awkward_dir)


def test_discovers_injected_complaints_and_ignores_filler_text(spark, make_inputs):
    rng = random.Random(6)
    injected = [
        (shop, rng.choices(COMPLAINTS, weights)[0])
        for shop, weights in [("North", [8, 1, 1]), ("South", [0, 1, 5])]
        for _ in range(60)
    ]
    texts = [
        (shop, f"I came on Monday. {text.upper()}! {text}") for shop, text in injected
    ]
    texts += [("North", "I came on Monday. All good")] * 100
    texts += [("North", "a one-off grumble"), (None, COMPLAINTS[0]), ("South", "🙁")]
    inputs = make_inputs(
        raw_reviews=[
            review(i, text, competitor=shop) for i, (shop, text) in enumerate(texts)
        ],
        sentiment_weights=[("good", 0, 0, 1000)],
    )

    unassigned = [("North", None), ("South", None)]
    themes = records(complaint_topic_discovery(spark, inputs))
    assert_same_rows(
        [
            (row["competitor"], row["example"], row["n_reviews"], row["share"])
            for row in themes
        ],
        [
            (shop, text, n, n / 61)
            for (shop, text), n in Counter(injected + unassigned).items()
        ],
    )
    assert [row["example"] for row in themes if row["place"] == 1] == COMPLAINTS[::2]
    assert all(row["theme"] in (row["example"] or UNASSIGNED) for row in themes)
    assert not any(row["is_verdict"] for row in themes)


def test_returns_all_themes_and_competitors_and_flags_verdicts(spark, make_inputs):
    complaints = [
        f"{a}{b}gear {b}{a}snapped" for a, b in product("abcdefghi", repeat=2)
    ]
    texts = [
        f"{text} on it{suffix}"
        for text in complaints
        for suffix in ("", "!", ". Never again")
    ]
    reviews = [review(i, text) for i, text in enumerate(texts + ["good on it"] * 300)]
    inputs = make_inputs(
        raw_reviews=[*reviews, review(-1, "meh", competitor="Tiny")],
        sentiment_weights=[("good", 0, 0, 1000)],
    )
    themes_df = complaint_topic_discovery(spark, inputs)
    assert rows(themes_df, "competitor", "theme", "n_reviews", "is_verdict") == [
        *(("Acme Store", complaint, 3, False) for complaint in complaints),
        ("Acme Store", "never again", 81, True),
        ("Tiny", UNASSIGNED, 1, False),
    ]


def test_complaint_in_last_sentence_is_kept_and_not_flagged_as_verdict(spark):
    texts = [f"I came on Monday. {COMPLAINTS[0]}"]
    texts += [f"{COMPLAINTS[2]}. Late delivery. {COMPLAINTS[2]}", None]
    reviews = [("Shop", "negative", text) for text in texts]
    reviews += [("Shop", "positive", "I came on Monday")]
    themes_df = compute_theme_mix(spark.createDataFrame(reviews * 3, SCORED_SCHEMA))
    assert_same_rows(
        rows(themes_df, "example", "n_reviews", "is_verdict"),
        [(example, 3, False) for example in (*COMPLAINTS[::2], "late delivery", None)],
    )


def test_small_competitor_themes_are_unaffected_by_unrelated_reviews(spark):
    target = [
        ("Tiny", "negative", text) for text in [COMPLAINTS[0]] * 9 + [COMPLAINTS[2]] * 3
    ]
    unrelated = [("Big", "negative", "late delivery")] * 3 + [
        ("Big", "positive", "all good")
    ] * 3
    for n_copies in (10, 2000):
        scored_df = spark.createDataFrame(target + unrelated * n_copies, SCORED_SCHEMA)
        themes_df = compute_theme_mix(scored_df).filter("competitor = 'Tiny'")
        assert rows(themes_df, "place", "example", "n_reviews", "share") == [
            (1, COMPLAINTS[0], 9, 0.75),
            (2, COMPLAINTS[2], 3, 0.25),
        ]


def test_paraphrases_share_a_theme_and_spurious_phrases_are_flagged_but_kept(spark):
    complaints = {
        "Battery": [
            "the battery swelled and it was hot",
            "swelling batteries",
            "battery is swelling",
        ],
        "Courier": [
            "rude courier and it was dark",
            "the courier was rude",
            "so rude a courier",
        ],
        "Refund": [
            "refund denied after 3 weeks",
            "refund denied after 11 days",
            "denied my refund",
        ],
    }
    reviews = [
        (shop, "negative", text) for shop in complaints for text in complaints[shop]
    ] * 12
    reviews += [("Unlucky", "negative", "took model x200")] * 3
    reviews += [
        ("Unlucky", "negative", "rude courier"),
        ("Unlucky", "positive", "model x200"),
    ]
    filler = "so it is a hot day and it was the best after my dark weeks and days"
    reviews += [
        ("Other", "positive", f"took model x{i % 50}. {filler}") for i in range(300)
    ]
    themes = records(compute_theme_mix(spark.createDataFrame(reviews, SCORED_SCHEMA)))

    *injected, genuine, spurious = themes
    assert [(row["competitor"], row["n_reviews"]) for row in injected] == [
        (shop, 36) for shop in complaints
    ]
    assert len({row["theme"] for row in injected}) == 3
    assert all(
        row["n_wordings"] > 1 and row["false_discovery_rate"] < 1e-4 for row in injected
    )
    assert (genuine["theme"], genuine["n_reviews"], genuine["is_chance"]) == (
        injected[1]["theme"],
        1,
        False,
    )
    assert (spurious["theme"], spurious["n_reviews"], spurious["is_chance"]) == (
        "model x200",
        3,
        True,
    )
    assert abs(spurious["coherence"]) < 0.1 < min(row["coherence"] for row in injected)


def test_shared_phrase_or_negation_does_not_merge_themes(spark):
    texts = ["endless queue at checkout", "price jumped at checkout"]
    texts += ["not advised", "refund not paid"]
    reviews = [("Shop", "negative", text) for text in texts] + [
        ("Shop", "positive", "advised")
    ] * 4
    themes_df = compute_theme_mix(
        spark.createDataFrame(reviews * 6 + reviews[:1], SCORED_SCHEMA)
    )
    assert rows(themes_df, "example") == [(text,) for text in sorted(texts)]


def test_false_discovery_rates_match_benjamini_hochberg(spark):
    evidence = [0, 0.5, 3, 3, 3.25, 7, 12]
    evidence_df = spark.createDataFrame(
        [(float(value),) for value in evidence], "evidence DOUBLE"
    )
    p_values = sorted(exp(-value) for value in evidence)
    raw_rates = [p * 20 / rank for rank, p in enumerate(p_values, 1)]
    assert_same_rows(
        rows(
            with_false_discovery_rate(evidence_df, col("evidence"), 20),
            "false_discovery_rate",
        ),
        [(min(1.0, *raw_rates[rank:]),) for rank in range(len(raw_rates))],
    )


def test_empty_input_returns_no_themes(spark, empty_dir):
    assert rows(complaint_topic_discovery(spark, empty_dir)) == []


def test_analysis_published_from_stored_scores_matches_sql_views(
    spark, awkward_dir, output_dir
):
    scored_dir = f"{output_dir}/scored_reviews"
    scored_reviews(spark, awkward_dir).write.parquet(scored_dir)
    publish_competitor_analysis(spark, awkward_dir, scored_dir, output_dir)
    views = ["competitor_stability", "sentiment_kpi_slices", "reputation_drift"]
    for name in (*views, "negative_review_topics", "negative_review_terms"):
        assert_csv_matches_sql(f"{output_dir}/{name}", build_query(name), awkward_dir)
