"""Tests that indexed brand rules give the same results as a sequential scan of all patterns."""

import random
import re
from dataclasses import replace

import pytest

from shelfscope.operators.listings.brands import BrandRules
from shelfscope.plans.listings.inputs import DatasetInputs
from shelfscope.sources.listing import LISTING_COLUMNS
from shelfscope.sources.tables import read_table
from tests.support.compare import rows
from tests.support.inputs import make_df

PATTERNS = [
    r"\bAcme\b",
    r"\bZ[- ]?Line\b|\bZölv\b",
    r"\bBig Box\b|\bBig[- ]Bag\b",
    r"\bЗвук\b",
    r"\bMoto[- ][A-Z]",
    r"\bcolou?r\b|\bwares?\b",
    r"\b[Pp]ro ?max\b",
    r"tron\b",
    r"\b(?:red|blue) fox\b",
    r"\bIskra\b",
]
PIECES = [
    *"Acme ACME Z line Zölv ZÖLV big box bag звук moto g color colour ware s pro max tron".split(),
    *("red", "fox", "blue fox", "İSKRA", "is\N{KELVIN SIGN}ra", "чехол", "7", "_", "𝐀"),
]
SEPARATORS = ["", " ", " ", "-", "\n", "\xa0", "❤️", "\N{COMBINING ACUTE ACCENT}", "/"]


@pytest.mark.parametrize("max_inline_rows", [1000, 0])
def test_indexed_rules_match_sequential_scan(spark, max_inline_rows):
    rng = random.Random(4)
    names = [None, ""] + [
        "".join(rng.choice(PIECES) + rng.choice(SEPARATORS) for _ in range(3))
        for _ in range(6000)
    ]
    rules = [
        (rule_no, pattern, f"brand {rule_no}")
        for rule_no, pattern in enumerate(PATTERNS)
    ]

    def find_first_match(name):
        matches = (
            (brand, n)
            for n, pattern, brand in rules
            if re.search(pattern, name or "", re.I)
        )
        return next(matches, ("", None))

    brand_rules = BrandRules(
        make_df(spark, "brand_rules", rules[::-1]), max_inline_rows
    )
    titles = make_df(spark, "id INT, title STRING", list(enumerate(names)))
    actual = rows(brand_rules.with_brand(titles, "title"), "id", "brand", "rule_no")
    assert sorted(actual) == [
        (index, *find_first_match(name)) for index, name in enumerate(names)
    ]
    assert len({brand for _, brand, _ in actual}) == len(PATTERNS) + 1


def test_joined_and_inlined_rules_produce_same_dataset(spark, awkward_dir):
    joined_rules = BrandRules(
        read_table(spark, awkward_dir, "brand_rules"), max_inline_rows=0
    )
    inputs = DatasetInputs.read(spark, awkward_dir)
    actual = replace(inputs, brands=joined_rules).kept(*LISTING_COLUMNS)
    assert rows(actual) == rows(inputs.kept(*LISTING_COLUMNS))
