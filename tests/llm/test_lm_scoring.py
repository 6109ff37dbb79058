"""Tests for n-gram language model scoring with Stupid Backoff."""

import random
import re
from collections import Counter
from math import log

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfscope.llm import ngrams
from shelfscope.llm.lm_scoring import MAX_FREQUENT_NGRAMS, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, rows


def _brute_force(texts, order, training_ids):
    words = [(text or "").encode().split() for text in texts]
    ngrams = [
        Counter(
            tuple(w[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(w) - n + 1)
        )
        + Counter({(): len(w)})
        for w in words
    ]
    corpus_counts = Counter()
    for doc_id in training_ids:
        corpus_counts.update(ngrams[doc_id])

    def score(ngram, doc_counts):
        count = corpus_counts[ngram] - doc_counts[ngram]
        if not ngram:
            return 1 / (count + 1)
        if count:
            return count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
        return 0.4 * score(ngram[1:], doc_counts)

    for doc_id, w in enumerate(words):
        doc_counts = ngrams[doc_id] if doc_id in training_ids else Counter()
        ends = range(1, len(w) + 1)
        yield doc_id, sum(
            (
                log(score(tuple(w[max(end - order, 0) : end]), doc_counts))
                for end in ends
            ),
            0.0,
        )


def test_scores_match_hand_calculated_example(spark):
    scores_df = score_documents(
        make_corpus_df(spark, ["a b c z", "a b d", "b c"])
    ).filter("doc_id = 0")
    # The other documents have 5 words. a: 1/5; b after a: 1/1; c backs off to "b c": 1/2; z is unknown.
    likelihood = 1 / 5 * 1 * (0.4 * 1 / 2) * (0.4**3 / 6)
    assert_same_rows(
        rows(
            scores_df, "n_words", "n_backed_off", "n_unknown", "log_score", "perplexity"
        ),
        [(4, 2, 1, log(likelihood), likelihood**-0.25)],
    )


@pytest.mark.parametrize(
    ("order", "every", "max_frequent"),
    [(1, 1, 1), (3, 1, MAX_FREQUENT_NGRAMS), (5, 2, 20_000)],
)
def test_scores_match_brute_force_across_batches(spark, order, every, max_frequent):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(50))) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 20_000), generate_text(2, 300)]
    is_training_doc = col("doc_id") % every == 0
    scores_df = score_documents(
        make_corpus_df(spark, texts), order, 0.4, is_training_doc, 300, max_frequent
    )
    expected = _brute_force(texts, order, range(0, len(texts), every))
    assert_same_rows(rows(scores_df, "doc_id", "log_score"), expected)


def test_ngram_totals_are_joined_in_spark(spark, stored_plans):
    score_documents(make_corpus_df(spark, ["a b"] * 2))
    assert [bool(re.search(r"Join \[ngram#", plan)) for plan in stored_plans] == [
        True
    ] * 3


def test_ngrams_are_packed_into_few_shuffle_rows_without_losing_counts():
    text = " ".join(f"w{idx}" for idx in range(30_000))
    digests = ngrams.word_hashes(pa.array([text, text, text, "only once"]))
    batch = pa.table(
        {"doc_no": range(4), "digest": digests, "counted": [True, False, True, True]}
    )
    empty_hashes = pa.array([], pa.int64())
    occurrences = ngrams.occurrences(
        batch, n=2, listed=empty_hashes, hash_range=(0, 1), n_parts=3
    )
    assert len(occurrences) < 100
    assert sum(map(len, occurrences["ngram"])) == 3 * 29_999 + 1
    partition_totals = (
        ngrams.totals(occurrences.filter(occurrences["part"].to_numpy() == idx))
        for idx in range(3)
    )
    totals = pa.concat_tables(partition_totals)["total"].combine_chunks().flatten()
    assert totals.to_pylist() == [2] * 29_999


def test_duplicate_rows_contribute_to_each_others_scores(spark):
    docs_df = with_clashing_columns(
        make_corpus_df(spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None)])
    )
    scores_df = score_documents(docs_df)
    assert_same_rows(
        rows(scores_df, "doc_id", "n_unknown", "perplexity"),
        [(1, 0, 3**0.5), (1, 0, 3**0.5), (None, 1, 5 / 0.4), (2, 0, None)],
    )
    assert_input_columns_preserved(scores_df, "n_words")
