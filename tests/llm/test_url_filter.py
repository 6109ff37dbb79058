"""Tests for point-in-time URL blocklists and allowlists. All URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from shelfscope.llm.url_filter import apply_url_rules, build_validity_intervals
from tests.llm.support import (
    assert_input_columns_preserved,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, rows


def _day(offset):
    return (
        None
        if offset is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def _entries(spark, *entries):
    padded = [(*entry, None)[:4] for entry in entries]
    data = [
        (rule, action, _day(listed_day), _day(expiry_day))
        for rule, action, listed_day, expiry_day in padded
    ]
    schema = "rule STRING, action STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"
    return spark.createDataFrame(data, schema)


def _captures(spark, captures):
    data = [(url, _day(day)) for url, day in captures]
    return spark.createDataFrame(data, "url STRING, fetched_at TIMESTAMP")


def test_builds_non_overlapping_validity_intervals(spark):
    entries_df = _entries(
        spark,
        ("A.example", "block", 1),
        ("A.example", "block", 1),
        ("https://a.example./", "remove", 5),
        ("a.example", "allow", 8),
        ("a.example", "block", 8, 20),
        ("a.example", "allow", 12),
        ("b.example//x/", "block", 3, 4),
        ("expired.example", "block", 3, 3),
        *((None, "block", 1), ("", "block", 1)),
        *(("c.example", "ban", 1), ("c.example", "block", None)),
    )
    assert_same_rows(
        rows(build_validity_intervals(entries_df)),
        [
            ("a.example", "block", _day(1), _day(5)),
            ("a.example", "block", _day(8), _day(12)),
            ("a.example", "allow", _day(12), None),
            ("b.example/x", "block", _day(3), _day(4)),
        ],
    )


def test_most_specific_active_rule_takes_precedence(spark):
    entries_df = _entries(
        spark,
        ("bad.example", "block", 10, 20),
        ("bad.example/help", "allow", 12),
        ("ads.bad.example", "block", 0),
        ("10.0.0.1", "block", 0),
        ("0.2", "block", 0),
    )
    expected = {
        ("http://bad.example", 9.999): "unlisted",
        ("http://bad.example", 10): "block",
        ("http://bad.example", 20): "unlisted",
        (" HTTPS://me:pw@WWW.Bad.Example.:8443/a?b#c ", 15): "block",
        ("bad.example:80/%68elp/me", 15): "allow",
        ("http://bad.example/help", 11): "block",
        ("http://bad.example/helper", 15): "block",
        ("http://ads.bad.example/help", 15): "block",
        ("http://notbad.example/bad.example", 15): "unlisted",
        ("http://bad.example@good.example?bad.example", 15): "unlisted",
        ("http://" + "a." * 5000 + "bad.example" + "/%x" * 50_000, 15): "block",
        ("http://10.0.0.1/", 1): "block",
        ("http://10.0.0.2/", 1): "unlisted",
        ("http://[::1]/", 1): "unlisted",
        ("http://bad.example", None): "no_time",
        ("not a url", 15): "no_host",
        ("http://", 15): "no_host",
        ("", 15): "no_host",
        (None, None): "no_host",
    }
    verdicts_df = apply_url_rules(
        with_clashing_columns(_captures(spark, [*expected] * 2)), entries_df
    )
    assert_same_rows(
        rows(verdicts_df, "url", "fetched_at", "verdict", "kept"),
        [
            (url, _day(day), verdict, verdict != "block")
            for (url, day), verdict in expected.items()
        ]
        * 2,
    )
    assert_input_columns_preserved(verdicts_df, "verdict", "kept")
    assert "NestedLoop" not in get_physical_plan(verdicts_df)


def test_long_rule_history_matches_log_replay(spark):
    rng, log, day = random.Random(0), [], -30_000.0
    for _ in range(300):
        day += 10 ** rng.uniform(-6, 3)
        log.append(("hot.example", rng.choice(["block", "allow", "remove"]), day))
    days = [entry[2] + offset for entry in log for offset in (-1e-7, 0, 0.3)]
    captures_df = _captures(spark, [("hot.example", day) for day in days])
    verdicts_df = apply_url_rules(captures_df, _entries(spark, *log))

    def replay_log(as_of_day):
        actions = ["remove"] + [
            action for _, action, listed_day in log if listed_day <= as_of_day
        ]
        return actions[-1].replace("remove", "unlisted")

    assert_same_rows(
        rows(verdicts_df, "fetched_at", "verdict"),
        [(_day(d), replay_log(d)) for d in days],
    )


def test_handles_empty_rules_and_empty_captures(spark):
    captures_df = _captures(spark, [("a.example", 1)])
    entries_df = _entries(spark, ("a", "block", 1))
    assert rows(
        apply_url_rules(captures_df, entries_df.drop("expires_at").limit(0)), "kept"
    ) == [(True,)]
    assert apply_url_rules(_captures(spark, []), entries_df).isEmpty()
