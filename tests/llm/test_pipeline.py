"""Per-stage and end-to-end tests for the corpus pipeline."""

import runpy
from collections import Counter

import pytest

import corpus_pipeline
from shelfscope.llm.sentence_pieces import decode_documents, load_piece_model
from shelfscope.storage.scratch import materialize
from tests.llm.support import (
    SYLLABLES,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import rows


def test_each_stage_drops_expected_documents(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 2000, lang), lang, ("a", "b", None)[doc_id % 3])
        for doc_id, lang in enumerate(sorted([*SYLLABLES] * 6))
    ]
    text = clean_rows[0][1]
    expected_drops = {
        "language_id": [
            (100, None),
            (101, "12 34"),
            (102, " ".join(row[1] for row in clean_rows[::6])),
        ],
        "exact_dedup": [(200, text.replace(" ", "\n")), (None, text), clean_rows[1]],
        "near_dedup": [(300, f"{text} kato"), (301, text.upper())],
    }
    input_rows = clean_rows + [
        row for stage_rows in expected_drops.values() for row in stage_rows
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, input_rows))
    expected_ids = Counter(row[:1] for row in input_rows)
    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, ""), name)
        expected_ids -= Counter(row[:1] for row in expected_drops[name])
        assert (Counter(rows(filtered_df, "doc_id")), filtered_df.dtypes) == (
            expected_ids,
            docs_df.dtypes,
        )
        docs_df = filtered_df

    mixed_df = materialize(mix(spark, docs_df, ""), "mixed")
    assert Counter(rows(mixed_df, "source")) == {("a",): 12, ("b",): 10, (None,): 5}
    decoded_df = decode_documents(encode(spark, mixed_df, ""), load_piece_model())
    assert rows(decoded_df, "doc_id", "text") == rows(mixed_df, "doc_id", "text")
    assert set(rows(decoded_df, "round_trip")) == {(True,)}
    assert_input_columns_preserved(decoded_df, "token_ids")


def test_pipeline_handles_empty_corpus(spark, tmp_path, output_dir, monkeypatch):
    options = ["--sf-dir", write_corpus(tmp_path, []), "--save", output_dir]
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", "run", *options])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_path(corpus_pipeline.__file__, run_name="__main__")
    result_df = spark.read.parquet(f"{output_dir}/run")
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert result_df.isEmpty()
