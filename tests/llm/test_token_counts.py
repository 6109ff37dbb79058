"""Tests for token counting and the token count cache."""

import os
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import count, count_distinct, lit, sha2, unhex
from tokenizers import Tokenizer

from shelfscope.errors import MissingInputError
from shelfscope.llm import queries
from shelfscope.llm.corpus import read_corpus_table, tokenizer_path
from shelfscope.llm.token_counts import CountCache, count_tokens, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows

SPECIAL_STRINGS = "<s>start</s> <unk> ▁mark <|endoftext|> end"


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_path(None)))


def _vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_counts_match_sentencepiece(spark, pieces):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        SPECIAL_STRINGS,
        "One",
        "one ",
        generate_text(1, 100_000),
    ]
    counts = [len(pieces.encode(text or "")) for text in texts]
    counts_df = count_tokens(make_corpus_df(spark, texts), load_tokenizer())
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (doc_id, len((text or "").encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in enumerate(texts)
    ]


def test_query_counts_tokens_for_every_sample_document(spark, sample_dir, pieces):
    docs = rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, len(pieces.encode(text or ""))) for doc_id, text in docs]
    assert rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
    ) == sorted(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_disables_special_tokens_truncation_and_padding(
    spark, tmp_path, name
):
    reference = Tokenizer.from_file(str(_vocabulary(name)))
    texts = [*EDGE_CASE_TEXTS, SPECIAL_STRINGS]
    expected = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    reference.enable_truncation(6)
    reference.enable_padding(length=6)
    reference.save(str(tmp_path / name))
    counts_df = count_tokens(
        make_corpus_df(spark, texts), load_tokenizer(tmp_path / name)
    )
    assert rows(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


@pytest.mark.parametrize("max_broadcast_misses", [0, 100])
def test_encodes_and_appends_only_distinct_cache_misses(
    spark, output_dir, max_broadcast_misses
):
    def count_with_cache(texts):
        counts_df = count_tokens(
            make_corpus_df(spark, texts),
            load_tokenizer(),
            output_dir,
            2,
            max_broadcast_misses,
        )
        actual = rows(counts_df, "doc_id", "n_tokens", "over_limit", "was_cached")
        return [row[1:] for row in actual], spark.read.parquet(output_dir).count()

    assert count_with_cache(["a b", "a b", None, ""]) == (
        [(2, False, False)] * 2 + [(0, False, False)] * 2,
        2,
    )
    assert count_with_cache(["a b", "a b c", "a b c"]) == (
        [(2, False, True)] + [(3, True, False)] * 2,
        3,
    )
    assert count_with_cache(["a b c", None]) == ([(3, True, True), (0, False, True)], 3)


def test_reuses_cached_counts_only_for_same_tokenizer(spark, output_dir):
    docs_df = make_corpus_df(spark, ["a b"])
    tokenizer = load_tokenizer()
    # Seed the cache with a deliberately wrong count, written twice to simulate concurrent runs.
    cache_entry_df = docs_df.select(unhex(sha2("text", 256)), lit(77).cast("long"))
    for _ in range(2):
        CountCache(spark, output_dir, tokenizer).append(
            cache_entry_df.toDF("content", "n_tokens")
        )
    other_tokenizer = load_tokenizer(_vocabulary("byte_bpe_50k.json"))
    assert rows(count_tokens(docs_df, tokenizer, output_dir), "n_tokens") == [(77,)]
    assert rows(count_tokens(docs_df, other_tokenizer, output_dir), "n_tokens") == [
        (2,)
    ]


def test_preserves_null_ids_duplicate_rows_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        make_corpus_df(spark, [(1, "a"), (1, "a"), (1, "a b"), (None, None)])
    )
    docs_df = docs_df.withColumns({"content": lit("mine"), "n_tokens": lit("mine")})
    counts_df = count_tokens(docs_df, load_tokenizer())
    assert rows(counts_df, "doc_id", "n_tokens") == [(1, 1), (1, 1), (1, 2), (None, 0)]
    assert_input_columns_preserved(counts_df)


def test_handles_skewed_text_distribution(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'a', 'a b c') AS text"
    )
    grouped = count_tokens(docs_df, load_tokenizer()).groupBy("n_tokens")
    assert rows(grouped.agg(count("*"), count_distinct("doc_id"))) == [
        (1, 3000, 3000),
        (3, 27_000, 27_000),
    ]


def test_invalid_utf8_is_tokenized_as_replacement_character(spark, pieces):
    # Synthetic text containing an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    expected = [(3, len(pieces.encode("a\ufffdb")))]
    assert (
        rows(count_tokens(docs_df, load_tokenizer()), "n_bytes", "n_tokens") == expected
    )


def test_load_tokenizer_rejects_missing_and_unsupported_files(tmp_path):
    with pytest.raises(MissingInputError):
        load_tokenizer(tmp_path / "absent.model")
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(_vocabulary("byte_bpe_50k.tiktoken"))
