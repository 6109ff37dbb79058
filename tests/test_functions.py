"""Test column expressions on hand-picked and random values. Malformed inputs are synthetic."""

import html
import json
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, parse_json

from shelfscope.functions import (
    dates,
    distributions,
    labels,
    numbers,
    pages,
    prices,
    text,
)
from shelfscope.functions.json_bodies import is_whole_json, parse_variant_number
from tests.support.compare import rows
from tests.support.inputs import parse_utc, make_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def evaluate(column_fn, values, data_type="STRING"):
        values = list(values)
        df = make_df(spark, f"i INT, value {data_type}", list(enumerate(values)))
        results = rows(df.select("i", column_fn(col("value")).alias("result")))
        return {values[i]: result for i, result in results}

    return evaluate


def test_price_amount_parses_only_digits_and_dots(apply):
    expected = {
        "₹1,02,999": 102999,
        "Rs. 1,299": 0.1299,
        "-5": 5,
        "5.": 5,
        "₹129 - ₹479": 129479,
    }
    expected |= dict.fromkeys(["1.2.3", ".", "", "N/A", "٣", None])
    assert apply(numbers.price_amount, expected) == expected


def test_digit_count_parses_only_digits(apply):
    expected = {
        "1,234": 1234,
        "4.5": 45,
        "1.2K": 12,
        "9" * 30: 1e30,
        "none": None,
        None: None,
    }
    assert apply(numbers.digit_count, expected) == expected


def test_plain_decimal_rejects_other_number_formats(apply):
    expected = {"4": 4, "\xa04.5\n": 4.5, "-.5": -0.5, "+3.": 3}
    expected |= dict.fromkeys(
        ["4,3", "4.2d", "1e3", "NaN", "Infinity", "4 5", ".", "", None]
    )
    assert apply(numbers.plain_decimal, expected) == expected


def test_exponents_are_allowed_in_json_numbers_but_not_strings(apply):
    expected = {"1e3": 1000, "-2.50": -2.5, '" 7 "': 7}
    expected |= dict.fromkeys(['"1e3"', "true", "null", "[1]", '{"a": 1}'])
    assert (
        apply(lambda body: parse_variant_number(parse_json(body)), expected) == expected
    )


def test_trimming_covers_exactly_unicode_whitespace(apply):
    spaces = {chr(code) for code in range(0x3001) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(text.WHITE_SPACE) == spaces
    expected = {f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b", text.WHITE_SPACE: ""}
    assert apply(text.trimmed, expected) == expected


def test_slugs_keep_latin_and_russian_letters(apply):
    expected = {
        " Плёнка / X1! ": "плёнка_x1",
        "құлаққап": "ла_ап",
        "café": "caf",
        "📱+": "term",
    }
    assert apply(text.slug, expected) == expected


def test_words_tokenizes_on_non_letters(apply):
    expected = {"Don't—ЖДАЛ 3дня": ["don", "t", "ждал", "дня"], "🙂": []}
    assert apply(text.words, expected) == expected


def test_month_is_parsed_without_timezone_conversion(apply):
    january = [
        "2025-01-01T00:30:00+05:00",
        "2025-01-31 23:59:59.999-0700",
        "2025-01-02T10Z",
    ]
    expected = dict.fromkeys(
        [*january, " 20250131 ", "1738367999", "1738367999999"], "2025-01"
    )
    expected |= {
        "2024-02-29": "2024-02",
        "0000000000": "1970-01",
        "1701010112345": "2023-11",
    }
    expected |= dict.fromkeys(
        ["2025-11", "2025-1-2", "2025-02-29", "20251301", "0000-01-01", ""]
    )
    expected |= dict.fromkeys(
        ["2025-01-01T24:00", "2025-01-01T", "1673344504.0", "2 months ago"]
    )
    assert apply(dates.written_month, expected) == expected


def test_date_is_extracted_in_utc(apply):
    expected = {
        parse_utc("2025-07-31T23:59:59.999999"): date(2025, 7, 31),
        parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert apply(dates.utc_date, expected, "TIMESTAMP") == expected


def test_json_validation_matches_strict_parser(apply):
    def is_valid(body):
        try:
            json.loads(body, parse_constant=int)
        except ValueError:
            return False
        return True

    doc = '{"a": [1, -2.5e3, {"b": "x\\n\\u00e9"}], "c": null, "a": true}'
    rng = random.Random(1)
    positions = [rng.randrange(len(doc)) for _ in range(400)]
    bodies = [
        *(doc[:end] for end in range(len(doc) + 1)),
        *(
            doc[:pos] + rng.choice("{}[],:\"' 0\n") + doc[pos + 1 :]
            for pos in positions
        ),
        *(doc + suffix for suffix in ["\n", " x", "]", "}", ",1", ",1]", doc]),
        *("null", "5", "NaN", "{'a': 1}", "[1,]", "01"),
    ]
    assert apply(is_whole_json, bodies) == {body: is_valid(body) for body in bodies}
    assert apply(is_whole_json, [None]) == {None: False}


def test_visible_text_strips_markup_before_decoding_entities(apply):
    expected = {
        "<SCRIPT a>x < y\n</Script>a<style>b</style><br>c": "a c",
        "a<script>never closed<p>b": "a never closed b",
        "&lt;b&gt; &amp;lt; &#x24;&#36;&dollar;&nbsp;5 R&D": "<b> &lt; $$$ 5 R&D",
        "1 <> 2 < 3": "1 <> 2 < 3",
        "&#"
        + "0" * 5000
        + "65;&#"
        + "9" * 5000
        + ";": "A"
        + html.unescape("&#99999999;"),
        None: "",
    }
    assert apply(pages.visible_text, expected) == expected


def test_price_extraction_uses_first_pattern_that_captures_a_number(apply):
    patterns = [r"now (\S+)", r"цена \$(?P<amount>[0-9,.]+)"]
    expected = {
        "NOW 1,299.50 цена $5": 1299.5,
        "now free now 7 ЦЕНА $5": 5,
        "now 0 цена $5": 0,
    }
    expected["sold out"] = None
    assert (
        apply(lambda page: pages.extract_first_price(page, lit(patterns)), expected)
        == expected
    )


def test_boundary_price_belongs_to_upper_segment(apply):
    expected = {
        79999.99: "low-priced",
        8e4: "middle-priced",
        25e4: "high-priced",
        6e5: "luxury",
    }
    assert apply(prices.price_segment, expected, "DOUBLE") == expected


def test_rating_is_neutral_only_at_exactly_three_stars(apply):
    expected = {
        -1.0: "negative",
        2.0: "negative",
        2.5: "positive",
        3.0: "neutral",
        None: None,
    }
    assert apply(labels.rating_label, expected, "DOUBLE") == expected


def test_class_ties_resolve_to_more_negative_label(apply):
    expected = {(3, 3, 3): "negative", (3, 1, 3): "negative", (1, 3, 3): "neutral"}
    expected[1, 2, 3] = "positive"
    actual = apply(
        lambda p: labels.most_likely_label(p[0], p[1], p[2]), expected, "ARRAY<INT>"
    )
    assert actual == expected


def test_normal_cdf_is_accurate_in_extreme_tails(apply):
    grid = [step / 10 for step in range(-120, 60)] + [-2.9999, -math.inf, math.inf]
    expected = {z: math.erfc(-z / math.sqrt(2)) / 2 for z in grid}
    actual = apply(distributions.normal_cdf, grid, "DOUBLE")
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


def test_unit_root_p_values_and_critical_values_match_published_values(apply):
    def p_value(statistic):
        return distributions.normal_cdf(distributions.unit_root_quantile(statistic))

    actual = apply(p_value, [-2.1292, -19.0, 2.75, None], "DOUBLE")
    assert actual == {
        -2.1292: pytest.approx(0.23294, abs=1e-5),
        -19.0: 0,
        2.75: 1,
        None: None,
    }

    def critical_values(nobs):
        return array(
            *(distributions.unit_root_critical_value(pct, nobs) for pct in (1, 5, 10))
        )

    actual = apply(critical_values, [246], "BIGINT")
    assert actual[246] == pytest.approx([-3.4572, -2.8734, -2.5731], abs=5e-5)
