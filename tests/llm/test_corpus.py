"""Tests for the helpers shared by the corpus operators."""

import re
import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm.corpus import (
    document_key,
    is_held_out,
    filter_documents_by_key,
    sample_labelled_documents,
)
from shelfscope.llm.words import Words, iter_text_slices
from shelfscope.session import clone_session
from shelfscope.storage.scratch import materialize
from tests.llm.support import get_physical_plan
from tests.support.compare import rows

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x00\xa0я😀", max_size=12), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_text_slices_preserve_all_words_in_order(texts, slice_size):
    actual = []
    for text_slice in iter_text_slices(
        [pa.array(["skipped", *texts], pa.string())[1:]], slice_size
    ):
        words = Words(text_slice)
        vocabulary, indices = words.vocabulary()
        tokens = vocabulary.take(indices).to_pylist()
        actual += [
            tokens[start:end] for start, end in zip(words.first, words.first[1:])
        ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_held_out_ids_are_chosen_by_checksum(spark):
    held_out_df = spark.range(-20, 20).toDF("doc_id").filter(is_held_out())
    assert rows(held_out_df) == [
        (doc_id,) for doc_id in range(-20, 20) if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]


def test_sample_is_bounded_deterministic_and_limited_to_existing_documents(spark):
    docs_df = spark.range(2000).selectExpr("id DIV 2 AS doc_id", "'text' AS text")
    labels_df = spark.range(500, 50_000).selectExpr("id AS doc_id", "id % 2 AS good")
    sample = rows(
        sample_labelled_documents(docs_df, labels_df, "good", 100), "doc_id", "label"
    )
    assert len(set(sample)) == len(sample) == 100
    assert all(label == doc_id % 2 for doc_id, label in sample)
    assert (
        rows(
            sample_labelled_documents(
                docs_df, labels_df.repartition(7), "good", 100
            ).drop("text")
        )
        == sample
    )


def test_filter_by_key_shuffles_each_join_side_once(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = session.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    keys_df = materialize(docs_df.select(document_key().alias("key")), "keys")
    assert (
        get_physical_plan(filter_documents_by_key(docs_df, keys_df)).count("Exchange")
        == 2
    )
