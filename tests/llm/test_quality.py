"""Tests for document quality statistics and decision list learning."""

import re
from itertools import pairwise
from math import log2

import numpy as np
import pytest

from shelfscope.llm.corpus import is_held_out, read_corpus_table, read_documents
from shelfscope.llm.decision_list import Condition, DecisionList, learn_decision_list
from shelfscope.llm.quality import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    make_corpus_df,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support.compare import rows


def _numbered_words(n_words):
    return " ".join(f"w{idx}" for idx in range(n_words))


def _rejects(rule, record):
    return all(
        (record[name] > threshold) == is_above for name, is_above, threshold in rule
    )


def _count_bad(records):
    return sum(record["bad"] for record in records)


def _candidate_conditions(records, feature_names):
    for name in feature_names:
        for low, high in pairwise(sorted({record[name] for record in records})):
            for condition in (
                (name, is_above, (low + high) / 2) for is_above in (False, True)
            ):
                covered = [
                    record for record in records if _rejects([condition], record)
                ]
                lift = (
                    max(_count_bad(covered), 1)
                    / len(covered)
                    / (_count_bad(records) / len(records))
                )
                yield _count_bad(covered) * log2(lift), (high - low) / (
                    high + low
                ), condition


def _reference_sequential_covering(records, feature_names):
    while _count_bad(records) >= 2:
        by_label = (
            [r for r in records if r["bad"] == label] for label in (False, True)
        )
        prune_set = [record for group in by_label for record in group[2::3]]
        grow_set, rule = [record for record in records if record not in prune_set], ()
        while _count_bad(grow_set) < len(grow_set):
            rule += (max(_candidate_conditions(grow_set, feature_names))[2],)
            grow_set = [record for record in grow_set if _rejects(rule, record)]
        if rule and _count_bad(prune_set):
            prefixes = (rule[:length] for length in range(1, len(rule) + 1))
            rule = min(
                prefixes,
                key=lambda prefix: sum(
                    _rejects(prefix, r) != r["bad"] for r in prune_set
                ),
            )
        covered = [record for record in records if _rejects(rule, record)]
        prune_covered = [record for record in covered if record in prune_set]
        is_precise = 2 * _count_bad(covered) > max(len(covered), 2) and 2 * _count_bad(
            prune_covered
        ) >= len(prune_covered)
        if not (rule and is_precise):
            return
        yield rule
        records = [record for record in records if record not in covered]


def test_counts_and_base_rules_match_hand_calculated_examples(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "a b c d\n \na b c d\n \na b c \n😀#|": (12, 14, 2, 1, 11, True),
        "x x x x": (4, 4, 0, 0, 4, True),
        _numbered_words(49): (49, 137, 0, 0, 0, True),
        _numbered_words(50): (50, 140, 0, 0, 0, False),
        f"{_numbered_words(45)} {_numbered_words(15)}": (60, 160, 0, 0, 30, False),
        f"{_numbered_words(44)} {_numbered_words(15)}": (59, 157, 0, 0, 30, True),
        "a b " * 100_000: (200_000, 200_000, 0, 0, 200_000, True),
    }
    result_df = apply_quality_rules(
        with_clashing_columns(make_corpus_df(spark, [*expected] * 2)), DecisionList()
    )
    actual = rows(result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert [row[1:] for row in actual] == [
        (*row, not row[-1]) for row in expected.values()
    ] * 2
    assert_input_columns_preserved(result_df, "n_words", "kept")
    assert not re.search("Python|Arrow|Exchange hash", get_physical_plan(result_df))


def test_rejected_by_reports_first_matching_rule(spark):
    many_symbols = Condition("symbols_per_word", True, 0.1)
    many_words = Condition("n_words", True, 70)
    rules = DecisionList(((many_symbols, many_words), (many_symbols,)))
    texts = [
        _numbered_words(80) + "#" * 9,
        _numbered_words(60) + "#" * 7,
        _numbered_words(60) + "#" * 6,
        "#",
    ]
    assert rows(
        apply_quality_rules(make_corpus_df(spark, texts), rules),
        "doc_id",
        "rejected_by",
    ) == [
        (0, "symbols_per_word > 0.1 AND n_words > 70"),
        (1, "symbols_per_word > 0.1"),
        (3, "base rules"),
        (2, None),
    ]


def test_ground_truth_rules_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = np.rec.fromarrays(rng.random((4, 6000)), names="a,b,c,noise")
    is_bad = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_decision_list(features, is_bad ^ (rng.random(6000) < 0.02)).rules
    rounded_rules = [
        sorted(
            (name, is_above, round(threshold, 1)) for name, is_above, threshold in rule
        )
        for rule in rules
    ]
    assert sorted(rounded_rules[:2]) == [
        [("a", True, 0.6), ("b", False, 0.5)],
        [("c", True, 0.9)],
    ]
    assert len(rules) <= 4


@pytest.mark.parametrize("seed", range(5))
def test_decision_list_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    features = np.rec.fromarrays(rng.random((3, 150)), names="a,b,c")
    is_bad = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.85)
    is_bad ^= rng.random(150) < 0.04
    records = [
        dict(zip("abc", row), bad=bad) for row, bad in zip(features.tolist(), is_bad)
    ]
    expected = tuple(_reference_sequential_covering(records, "abc"))
    assert expected and learn_decision_list(features, is_bad).rules == expected


@pytest.mark.parametrize("is_bad", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_constant_feature_yields_no_rules(is_bad):
    features = np.ones(len(is_bad), [("constant", float)])
    assert learn_decision_list(features, np.array(is_bad, bool)) == DecisionList()


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    result_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.filter(~is_held_out()))
    )
    held_out_df = (
        result_df.filter(is_held_out())
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(rows(held_out_df, "quality", "kept")) == {(0, False), (1, True)}
