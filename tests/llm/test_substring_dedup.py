"""Tests for substring deduplication (repeated passage removal)."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm.counting import (
    CountTable,
    distinct_keys,
    is_shared,
    join_totals,
    find_shared_slots,
)
from shelfscope.llm.substring_dedup import remove_repeated_passages
from shelfscope.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows


def _brute_force(texts, width):
    doc_words = [(text or "").encode().split() for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(doc_words, doc_ngrams):
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield [word for i, word in enumerate(words) if i not in removed_positions]


def _kept_words(result_df):
    return [text.encode().split() for _, text in rows(result_df, "doc_id", "text")]


def test_detects_minimum_length_passage_at_every_alignment(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}-{i}" for i in range(n_words))

    texts = [
        f"{make_text(f'{side}{length}.{shift}', offset)} {make_text(f'p{length}.{shift}', length)}"
        for length in (34, 35)
        for shift in range(19)
        for side, offset in (("a", shift), ("b", 7 * shift % 19))
    ]
    removed_counts = rows(
        remove_repeated_passages(make_corpus_df(spark, texts)), "doc_id", "n_removed"
    )
    assert [n for _, n in removed_counts] == [0] * 38 + [35] * 38


@pytest.mark.parametrize("width", [1, 6, 7])
def test_matches_brute_force_across_multiple_bundles(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(120))) for _ in range(60)]
    texts += EDGE_CASE_TEXTS
    result_df = remove_repeated_passages(make_corpus_df(spark, texts), width, 500)
    assert _kept_words(result_df) == list(_brute_force(texts, width))


def test_handles_long_document_and_high_frequency_passage(spark):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(i, i)} {passage} {generate_text(-i - 99, 9)}"
        for i in range(1, 90)
    ]
    texts.append(f"{generate_text(500, 200_000)} {passage}")
    result_df = remove_repeated_passages(
        make_corpus_df(spark, texts), bundle_bytes=20_000
    )
    assert _kept_words(result_df) == list(_brute_force(texts, 35))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = [(1, " keep\tthis\na b c d\n\nand  b c d"), (None, "a b c"), (2, None)]
    docs += [(3, "x y z")] * 2
    result_df = remove_repeated_passages(
        with_clashing_columns(make_corpus_df(spark, docs)), 3
    )
    actual = result_df.select(
        "doc_id", "text", "n_words", "n_removed", "removed_spans"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (1, " keep\tthis\nand  ", 10, 7, [(2, 4), (7, 3)]),
        (2, "", 0, 0, []),
        (3, "", 3, 3, [(0, 3)]),
        (3, "", 3, 3, [(0, 3)]),
        (None, "", 3, 3, [(0, 3)]),
    ]
    assert_input_columns_preserved(result_df, "n_words")
    assert "hashpartitioning(bundle" not in get_physical_plan(result_df)
    assert not spark.catalog.listTables(pattern="shelfscope*")


def test_accepts_input_with_only_text_column(spark):
    result_df = remove_repeated_passages(
        make_corpus_df(spark, ["a b c d", "a b c e"]).select("text"), 3
    )
    assert result_df.columns == ["text", "n_words", "n_removed", "removed_spans"]
    assert rows(result_df, "text") == [("d",), ("e",)]


def test_distinct_keys_compares_both_parts_of_composite_key():
    keys, index = distinct_keys(*np.array([[5, 1, 5, 5], [9, 9, 2, 9]], np.uint64))
    assert keys.tolist() == [[1, 5, 5], [9, 2, 9]]
    assert index.tolist() == [2, 0, 1, 2]


def test_plan_joins_totals_on_passage_key(spark, stored_plans):
    remove_repeated_passages(make_corpus_df(spark, ["a b c"] * 2), 3)
    assert re.search(r"Join \[passage#", stored_plans[-1])


@pytest.mark.parametrize("rows_per_slice", [4, 30])
def test_join_totals_returns_other_senders_counts_once_per_composite_key(
    spark, rows_per_slice
):
    table = CountTable(["high", "low"], ["n"])
    partial_counts = [(sender, -5, 1, 2) for sender in range(30)]
    partial_counts += [(0, -5, 2, 1), (1, -5, 2, 3), (2, -5, 3, 9)]
    joined_df = join_totals(
        table, spark.createDataFrame(partial_counts, table.schema), 30, rows_per_slice
    )
    expected = [(sender, -5, 1, 58) for sender in range(30)] + [
        (0, -5, 2, 3),
        (1, -5, 2, 1),
    ]
    assert sorted(joined_df.collect()) == sorted(expected)
    assert "ReusedExchange" in get_physical_plan(joined_df)
    assert bool(re.search(r"Join \[high#.*salt#", get_physical_plan(joined_df))) == (
        rows_per_slice < 30
    )


@pytest.mark.parametrize("rows_per_slice", [2, 100])
def test_find_shared_slots_flags_keys_with_multiple_senders(spark, rows_per_slice):
    rng = random.Random(8)
    table = CountTable(["key"], ["slot"])
    keys_by_sender = [[-1, *rng.sample(range(600), 130)] for _ in range(5)]
    n_senders = Counter(key for keys in keys_by_sender for key in keys)
    data = [
        (sender, key, slot)
        for sender, keys in enumerate(keys_by_sender)
        for slot, key in enumerate(keys)
    ]
    keys_df = spark.createDataFrame(data, table.schema)
    shared_slots = find_shared_slots(
        table, keys_df, len(keys_by_sender), rows_per_slice
    ).toArrow()
    for sender, keys in enumerate(keys_by_sender):
        sender_slots = shared_slots.filter(shared_slots["sender"].to_numpy() == sender)
        assert is_shared(sender_slots, len(keys)).tolist() == [
            n_senders[key] > 1 for key in keys
        ]


def test_word_hash_uses_every_byte_and_ignores_surrounding_text():
    words = {"a" * length for length in range(1, 70)} | {
        "\0" * length for length in range(1, 20)
    }
    words |= {
        word[:i] + "b" + word[i + 1 :] for word in words for i in range(len(word))
    }
    words = sorted(words | {"я" * length for length in range(1, 30)})
    hashes = (
        Words(pa.array(["", " ".join(words), None, *reversed(words)])).hashes().tolist()
    )
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(words)
    assert not len(Words(pa.array(["", None])).hashes())
