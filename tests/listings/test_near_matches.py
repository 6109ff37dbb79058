"""Tests for fuzzy matching of similar titles and misspelt brands. All names are synthetic."""

import random

from shelfscope.operators.listings.misspellings import fuzzy_match_brands
from shelfscope.plans.listings.market import misspelt_brand_matches
from shelfscope.plans.listings.tracking import similar_title_groups
from tests.support.compare import rows
from tests.support.inputs import make_df, line


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_groups_titles_at_or_above_similarity_threshold_within_brand(
    spark, make_inputs
):
    def make_title(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    names = [
        make_title(0, 20),
        make_title(3, 20).upper() + ", w5",
        make_title(3, 23),
        make_title(7, 23),
    ]
    names += [f"acme {make_title(0, 20)}", "???", "???", "Қара fan", "FAN (қара)"]
    inputs = make_inputs(
        listing_feed=[line(i, name=name) for i, name in enumerate(names)],
        brand_rules=[(1, "acme", "Acme")],
    )
    groups = similar_title_groups(spark, inputs)
    assert [
        row[1:] for row in rows(groups, "origin_id", "group_origin_id", "group_size")
    ] == [
        *[(0, 3)] * 3,
        *((i, 1) for i in range(3, 7)),
        *[(7, 2)] * 2,
    ]


def test_deletion_index_matches_brute_force(spark):
    rng = random.Random(4)
    brands = {"".join(rng.choices("aж𐐨", k=length)) for length in [*range(1, 11)] * 2}
    words = {"".join(rng.choices("aж𐐨", k=rng.randint(1, 13))) for _ in range(2500)}
    actual = fuzzy_match_brands(
        make_df(spark, "word STRING", [(word,) for word in words]),
        make_df(spark, "brand STRING", [(brand,) for brand in [*brands, "&"]]),
    )
    distances = (
        (word, brand, _edit_distance(word, brand)) for word in words for brand in brands
    )
    expected = [
        row for row in distances if row[2] <= (len(row[1]) >= 5) + (len(row[1]) >= 7)
    ]
    assert rows(actual) == sorted(expected)
    assert {distance for _, _, distance in expected} == {0, 1, 2}


def test_flags_closest_brands_as_best_and_ties_as_ambiguous(spark, make_inputs):
    brands = ["Norvex", "Norvax", "Tel-Quanta", "Zip"]
    names = [
        "Norvix telqaunta fan",
        "norvexx NORVEZ telquanta",
        "Zap nrovex",
        "known norvix",
    ]
    inputs = make_inputs(
        listing_feed=[line(i, name=name) for i, name in enumerate(names)],
        brand_rules=[(i, "known", brand) for i, brand in enumerate(brands * 2)],
    )
    assert rows(misspelt_brand_matches(spark, inputs).drop("source", "item_no")) == [
        (0, "Norvax", "norvix", 1, True, True),
        (0, "Norvex", "norvix", 1, True, True),
        (0, "Tel-Quanta", "telqaunta", 2, False, True),
        (1, "Norvex", "norvexx", 1, False, False),
        (1, "Tel-Quanta", "telquanta", 0, True, False),
    ]
