"""Tests for the toxicity grammar and model training. The abusive sentences are synthetic test data."""

import random

import pytest

from shelfscope.llm import toxicity_grammar as grammar
from shelfscope.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows

CLAUSE_WEIGHTS = {
    "You idiot!": [1.0],
    "what an IDIOT$$$": [0.5],
    "stupid,stupid you": [2.0],
    "You are not an idiot.": [0.1],
    "Not one of us likes you idiot": [1.0],
    "They said you were an idiot.": [0.15],
    "They said you aren't stupid": [0.015],
    "They said so. You idiot\nmoron": [1.0, 0.5],
    "not rude but you idiot": [1.0],
    "I will kill you": [1.0],
    "I’ll never hurt you": [0.1],
    "kill the process": [0.05],
    "ich werde dich töten": [1.0],
    "you are kind": [],
    "No, you idiot.": [1.0],
    "I said you are a moron.": [1.0],
    "My friend said you are a moron.": [0.15],
    '"You are an idiot," they said.': [0.15],
    "“You idiot!” Sam shouted.": [0.15],
    "„Du Trottel“, sagte Kim.": [0.15],
    '"You idiot!" I said.': [1.0],
    'They said "hello" to you, idiot': [1.0],
    'You idiot, "Sam said hi" is no answer': [1.0],
    "Thank you for fixing my stupid mistake.": [0.5],
    "You are, in my view, an idiot": [1.0],
    "I will kill the process for you.": [0.5],
    "I will kill all of you": [1.0],
    "je vais te tuer": [1.0],
    "je ne vais pas te tuer": [0.1],
    "You called the police so I will kill you": [1.0],
    "Sam told everyone and now I am going to hurt you": [1.0],
    "Kim wrote a long and very detailed answer to the question you moron": [1.0],
    'Kim wrote "you took my seat on the bus and I will hurt you for it"': [0.15],
    "Go kill yourself": [1.0],
    "you should just kill yourself": [1.0],
    "Careful, you could hurt yourself": [0.1],
    "Nobody likes you idiot": [1.0],
    "That does not make you stupid": [0.1],
    "This will hurt your performance": [0.3],
    "Smoking is going to kill you": [0.3],
}


def test_clause_weight_depends_on_target_negation_and_speaker(spark):
    scored_df = score_toxicity(make_corpus_df(spark, CLAUSE_WEIGHTS))
    for text, weights in rows(scored_df, "text", "toxic_clauses.weight"):
        assert weights == pytest.approx(CLAUSE_WEIGHTS[text]), text
    for text, predicted in rows(scored_df, "text", "predicted"):
        assert predicted == (max(CLAUSE_WEIGHTS[text], default=0) >= 1), text


def test_composed_grammar_matches_applying_transducers_sequentially():
    def transduce(fst, clause):
        paths = [((), 1.0, state) for state in fst.starts]
        for symbol in clause:
            paths = [
                ((*outputs, output), path_weight * weight, next_state)
                for outputs, path_weight, state in paths
                for output, weight, next_state in fst.arcs(state, symbol)
            ]
        return [
            (outputs, weight * fst.final(state)) for outputs, weight, state in paths
        ]

    rng = random.Random(3)
    composed = grammar.Grammar()
    for _ in range(2000):
        clause = rng.choices(range(grammar.UNQUOTE + 1), k=rng.randint(0, 12))
        weighted_sequences = [(clause, 1.0)]
        for fst in grammar.build_cascade():
            weighted_sequences = [
                (b, x * y) for a, x in weighted_sequences for b, y in transduce(fst, a)
            ]
        total = sum(weight for _, weight in weighted_sequences)
        assert composed.weigh((symbol, 1.0) for symbol in clause) == pytest.approx(
            total
        )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark):
    docs_df = make_corpus_df(
        spark,
        [*EDGE_CASE_TEXTS * 2, (None, generate_text(0, 200_000) + ". I will hurt you")],
    )
    scored_df = score_toxicity(with_clashing_columns(docs_df))
    *non_toxic_rows, (_, toxic_score, clauses) = rows(
        scored_df, "doc_id", "score", "toxic_clauses.text"
    )
    (baseline_score,) = {score for _, score, _ in non_toxic_rows}
    assert len(non_toxic_rows) == 2 * len(EDGE_CASE_TEXTS)
    assert 0 < baseline_score < toxic_score < 1 and clauses == ["I will hurt you"]
    assert_input_columns_preserved(scored_df, "score", "predicted")


def test_training_learns_inflected_insults_but_not_duplicated_text(spark):
    def make_toxic_text(seed, suffixes="aeiou"):
        insults = (f"grobnik{suffixes[(seed + i) % len(suffixes)]}" for i in range(3))
        return " ".join([generate_text(seed, 40), *insults])

    near_duplicates = [f"{make_toxic_text(1000)} weather report {i}" for i in range(30)]
    texts = [
        *map(make_toxic_text, range(30)),
        *near_duplicates,
        *(generate_text(seed, 40) for seed in range(100, 400)),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (99, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    model = train_toxicity_model(
        with_clashing_columns(make_corpus_df(spark, texts)), labels
    )
    assert set(model.insults) == {"grobnik*"}

    unseen_texts = [
        make_toxic_text(500, "xyz"),
        generate_text(501, 40),
        f"{generate_text(502, 40)} weather report",
    ]
    assert rows(
        score_toxicity(make_corpus_df(spark, unseen_texts), model),
        "doc_id",
        "predicted",
    ) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_training_learns_all_cooccurring_insults_and_keeps_custom_insults(spark):
    insults = ["blorf", "gnarx", "quonk", "snivl", "zarbo"]
    texts = [
        " ".join([generate_text(seed, 30), *insults * (seed < 20)])
        for seed in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id < 20) AS toxic")
    model = train_toxicity_model(
        make_corpus_df(spark, texts), labels_df, own_insults={"muppet*": 0.9}
    )
    assert set(model.insults) == {*insults, "muppet*"}


def test_single_class_labels_return_default_model(spark):
    labels_df = spark.createDataFrame([(0, 1), (1, 1)], "doc_id BIGINT, toxic INT")
    assert (
        train_toxicity_model(make_corpus_df(spark, ["a b", None]), labels_df)
        == ToxicityModel()
    )
