"""End-to-end query tests: SQL parity, edge-case and empty inputs, and model accuracy."""

import pickle
import random
import runpy
import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col, lit, when

from shelfscope.llm import queries
from shelfscope.llm.corpus import is_held_out, read_corpus_table
from shelfscope.llm.url_filter import ACTIONS
from shelfscope.plans.statements import build_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows, rows

WITH_SQL = {
    "exact_duplicate_groups": queries.exact_duplicate_groups,
    "repeated_passage_removal": queries.repeated_passage_removal,
    "backoff_scores": queries.backoff_scores,
    "quality_counts": queries.quality_verdicts,
}
WITHOUT_SQL = (
    queries.source_mix_plan,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.piece_encodings,
    queries.token_counts,
)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        generate_text(1, 80),
        f"{generate_text(2, 9)}\n{generate_text(1, 80)}\nend\nend",
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), texts)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    input_dir = request.getfixturevalue(folder)
    assert_matches_sql(WITH_SQL[name](spark, input_dir), build_query(name), input_dir)


def test_hard_negatives_match_reference_sql(spark, sample_dir):
    negatives_df = queries.hard_negatives(spark, sample_dir)
    assert_matches_sql(
        negatives_df, build_query("hard_negatives"), sample_dir, "embeddings"
    )


@pytest.mark.usefixtures("losing_shuffle_output")
@pytest.mark.parametrize("name", ["exact_duplicate_groups", "repeated_passage_removal"])
def test_query_recovers_from_lost_shuffle_output(spark, sample_dir, name):
    assert_matches_sql(WITH_SQL[name](spark, sample_dir), build_query(name), sample_dir)


def test_cli_saves_query_result_as_parquet(spark, odd_corpus, output_dir, monkeypatch):
    options = ["--input-dir", odd_corpus, "--save", output_dir]
    monkeypatch.setattr("sys.argv", ["shelfscope.llm", "quality_verdicts", *options])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("shelfscope.llm", run_name="__main__")
    saved_df = spark.read.parquet(f"{output_dir}/quality_verdicts")
    assert_matches_sql(saved_df, build_query("quality_counts"), odd_corpus)


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_returns_one_row_per_document_without_labels(spark, request, query, folder):
    input_dir = request.getfixturevalue(folder)
    ids = [row[:1] for row in query(spark, input_dir).collect()]
    assert sorted(ids) == rows(
        read_corpus_table(spark, input_dir, "documents"), "doc_id"
    )


def test_language_detection_accuracy_on_held_out_set(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert _accuracy(rows(held_out_df, "lang", "lang_pred")) > 0.98


def test_toxicity_recall_and_specificity_on_held_out_set(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pairs = rows(held_out_df, "toxic", "predicted")
    assert _accuracy([pair for pair in pairs if pair[0]]) > 0.8
    assert _accuracy([pair for pair in pairs if not pair[0]]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    label_overrides = {
        "documents": ("lang", lit("wrong")),
        "labels": ("toxic", 1 - col("toxic")),
    }
    for table, (col_name, wrong_label) in label_overrides.items():
        label_expr = when(is_held_out(), wrong_label).otherwise(col(col_name))
        relabelled_df = read_corpus_table(spark, sample_dir, table).withColumn(
            col_name, label_expr
        )
        relabelled_df.write.parquet(f"{tmp_path}/{table}.parquet")
    for query in (queries.document_languages, queries.toxicity_scores):
        results = (query(spark, input_dir) for input_dir in (sample_dir, str(tmp_path)))
        assert_same_rows(*(rows(df, *df.columns[:4]) for df in results))


def test_tasks_unpickle_without_package_on_executors(
    spark, odd_corpus, sample_dir, monkeypatch
):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, obj):
        pickled = original_dumps(serializer, obj)
        if not isinstance(obj, Broadcast):
            payloads.append(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    for query in (*WITH_SQL.values(), *WITHOUT_SQL):
        query(spark, odd_corpus)
    for query in (queries.hard_negatives, queries.vector_codes):
        query(spark, sample_dir)
    script = (
        "import pickle, sys; sys.modules['shelfscope'] = None; "
        "list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    )
    assert len(payloads) > 20
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(payloads), check=True
    )


def test_capture_verdicts_match_rule_log_replay(spark, tmp_path):
    rng = random.Random(7)
    rules = ["a.example", "x.a.example", "a.example/en", "b.example/en/old"]
    entries = [(rng.choice(rules), rng.choice(ACTIONS), day) for day in range(0, 80, 2)]
    hosts = ["a.example", "x.a.example", "b.example"]
    paths = ["", "/en", "/en/old", "/english"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(90)) for _ in range(200)
    ]
    ts_expr = "timestamp_seconds(86400 * _3)"
    for table, data, columns in (
        (
            "url_list",
            entries,
            ["_1 AS rule", "_2 AS action", f"{ts_expr} AS listed_at"],
        ),
        (
            "captures",
            captures,
            ["*", "'https://' || _1 || _2 AS url", f"{ts_expr} AS fetched_at"],
        ),
    ):
        df = spark.createDataFrame(data).selectExpr(*columns)
        df.write.parquet(f"{tmp_path}/{table}.parquet")

    def replay_rules(host, path, fetched_day):
        active_rules = {
            rule: action
            for rule, action, listed_day in entries
            if listed_day <= fetched_day
        }
        matches = [
            (len(rule_host), len(rule), action)
            for rule, action in active_rules.items()
            for rule_host, slash, rule_path in [rule.partition("/")]
            if f".{host}".endswith(f".{rule_host}")
            and f"{path}/".startswith(f"{slash}{rule_path}/")
            if action != "remove"
        ]
        return max(matches)[2] if matches else "unlisted"

    verdicts_df = queries.capture_verdicts(spark, str(tmp_path))
    assert rows(verdicts_df, "_1", "_2", "_3", "verdict") == sorted(
        (*c, replay_rules(*c)) for c in captures
    )


def _accuracy(pairs):
    return sum(label == prediction for label, prediction in pairs) / len(pairs)
