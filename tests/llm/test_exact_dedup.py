"""Tests for exact deduplication based on content-defined chunking."""

import hashlib
import re
from collections import defaultdict

import pytest

from shelfscope.llm.exact_dedup import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, digest_bits):
    long_text = generate_text(0, 30_000)
    first = generate_text(1, 400) + ". "
    second = generate_text(2, 400) + ". "
    texts = [
        *EDGE_CASE_TEXTS,
        *(long_text, long_text.replace(" ", " \n"), long_text + "!", " " + long_text),
        *(first + second, second + first, first + second, "ONE", "one", " Two words "),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert rows(
        find_exact_duplicates(make_corpus_df(spark, texts), digest_bits)
    ) == sorted(expected)


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(3, 5000)
    chunks_df = chunk_documents(
        make_corpus_df(spark, [text, f"new words first {text}"])
    )
    (_, before), (_, after) = rows(chunks_df, "key.doc_id", "chunks")
    assert "".join(before) == text and len(before) > 20
    assert len(set(before) - set(after)) <= 2
    assert not re.search("Python|Arrow|Exchange hash", get_physical_plan(chunks_df))


def test_dedup_prefers_non_null_ids_and_keeps_identical_rows_once(spark):
    docs_df = make_corpus_df(
        spark, [(None, "a"), (7, "a"), (7, "a"), (7, "b"), (None, "c"), (None, "c")]
    )
    assert rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (7, 7, 1, True),
        (7, 7, 3, True),
        (7, 7, 3, True),
        (None, 7, 3, False),
        (None, None, 2, True),
        (None, None, 2, True),
    ]
    deduped_df = drop_exact_duplicates(with_clashing_columns(docs_df))
    assert rows(deduped_df, "doc_id", "text") == [(7, "a"), (7, "b"), (None, "c")]
    assert_input_columns_preserved(deduped_df)
