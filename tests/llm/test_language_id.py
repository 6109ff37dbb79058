"""Tests for language identification with a conditional random field (CRF)."""

import random
from dataclasses import replace
from functools import reduce
from itertools import combinations, compress, pairwise, product

import numpy as np
import pytest

from shelfscope.llm.crf import forward_backward
from shelfscope.llm.language_id import (
    _sample_by_language,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from shelfscope.llm.words import chained
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [
        (doc_id, f"ok {generate_text(doc_id, 60, lang)}", lang)
        for doc_id in range(30)
        for lang in SYLLABLES
    ]
    return make_corpus_df(
        spark,
        [*docs, (None, None, "ka"), (0, "123", "digits"), (0, "unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    is_sequence_start = np.isin(np.arange(7), [0, 4, 5])
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), is_sequence_start[1:])
            if not is_start
        ]
        weight = np.exp(
            emissions[labels, range(7)].sum() + sum(transitions[p] for p in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    actual = forward_backward(emissions, transitions, is_sequence_start)
    assert actual[0] == pytest.approx(marginals / marginals[:, 0].sum())
    assert actual[1] == pytest.approx(transition_counts / marginals[:, 0].sum())


def test_forward_backward_propagates_evidence_across_long_sequences():
    emissions = np.zeros((2, 2000))
    emissions[1, 0] = 50
    stay_prob = 0.9995
    transitions = np.log([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]])
    marginals, _ = forward_backward(emissions, transitions, np.arange(2000) == 0)
    assert marginals[1] == pytest.approx(
        (1 + (2 * stay_prob - 1) ** np.arange(2000)) / 2
    )


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    # "ok" occurs in every language, so its label must be inferred from neighbouring words.
    text = f"{generate_text(91, 5, 'vö')} ok {generate_text(92, 4, 'vö')} {generate_text(93, 15)} ok {generate_text(94, 14)}"
    (row,) = identify_languages(make_corpus_df(spark, [text]), model).collect()
    assert row.lang_spans == [("vö", 0, 10), ("ka", 10, 30)]
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.75, abs=0.02))


def _reference_emissions(word, model):
    n_buckets = model.weights.shape[1] - len(model.languages)
    features = [
        n_buckets + idx
        for idx, lexicon in enumerate(model.lexicons)
        if word in lexicon.to_pylist()
    ]
    padded_word = f"^{word}$" if word else ""
    for start, end in combinations(range(len(padded_word) + 1), 2):
        if end - start <= (5 if start == 0 or end == len(padded_word) else 3):
            code_points = (np.uint64(ord(char)) for char in padded_word[start:end])
            ngram_hash = reduce(chained, code_points, np.zeros(1, np.uint64)).item()
            features.append(ngram_hash * n_buckets >> 64)
    return model.weights[:, features].sum(axis=1, dtype=float)


def test_predictions_match_weighted_sum_over_all_label_sequences(spark, model):
    # Scale down the weights so that every word is ambiguous and transitions affect the result.
    weak_model = replace(model, weights=model.weights / 10)
    rng = random.Random(5)
    words = [
        *(generate_text(seed, 1, lang) for seed in range(4) for lang in SYLLABLES),
        "OK,",
        "42",
        "x",
    ]
    texts = [
        " ".join([rng.choice(words[:-3]), *rng.choices(words, k=4)]) for _ in range(20)
    ]
    predictions_df = identify_languages(make_corpus_df(spark, texts), weak_model)
    for text, language, score in rows(predictions_df, "text", "lang_pred", "score"):
        normalized_words = [
            "".join(filter(str.isalpha, word.lower())) for word in text.split()
        ]
        emissions = [
            _reference_emissions(word, weak_model) for word in normalized_words
        ]
        lang_weights = np.zeros(len(model.languages))
        for labels in product(range(len(lang_weights)), repeat=len(normalized_words)):
            potential = sum(
                emission[label] for emission, label in zip(emissions, labels)
            )
            potential += sum(model.transitions[pair] for pair in pairwise(labels))
            np.add.at(
                lang_weights,
                list(compress(labels, normalized_words)),
                np.exp(potential),
            )
        assert language == model.languages[lang_weights.argmax()]
        assert score == pytest.approx(lang_weights.max() / lang_weights.sum())


def test_prediction_does_not_truncate_long_text(spark, model):
    text = f"{generate_text(1, 100_000, 'ka')} {generate_text(2, 150_000, 'жи')}"
    assert rows(
        identify_languages(make_corpus_df(spark, [text]), model), "lang_pred"
    ) == [("жи",)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        with_clashing_columns(make_corpus_df(spark, EDGE_CASE_TEXTS * 2)), model
    )
    for text, lang, score in rows(predictions_df, "text", "lang_pred", "score"):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert predictions_df.count() == 2 * len(EDGE_CASE_TEXTS)
    assert_input_columns_preserved(predictions_df, "score")


def test_filter_drops_excluded_languages_and_mixed_language_documents(spark, model):
    mixed_text = " ".join(generate_text(7, 20, lang) for lang in SYLLABLES)
    docs_df = with_clashing_columns(
        make_corpus_df(
            spark, [generate_text(5, 20), generate_text(6, 20, "vö"), mixed_text, None]
        )
    )
    assert rows(filter_by_language(docs_df, model), "doc_id") == [(0,), (1,)]
    assert rows(filter_by_language(docs_df, model, ["vö"]), "doc_id") == [(1,)]
    assert_input_columns_preserved(filter_by_language(docs_df, model))


def test_training_is_robust_to_label_noise(spark, labelled):
    mislabelled = [
        (doc_id, generate_text(100 + doc_id, 60, "ka"), "vö") for doc_id in range(6)
    ] + [(0, "kato " * 99, "жи")]
    model = train_language_model(labelled.union(make_corpus_df(spark, mislabelled)))
    predictions_df = identify_languages(
        make_corpus_df(spark, [generate_text(seed, 8) for seed in range(200, 220)]),
        model,
    )
    assert predictions_df.filter("lang_pred != 'ka' OR score < 0.95").isEmpty()


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(labelled.repartition(5))
    assert retrained_model.languages == sorted(SYLLABLES)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_small_sample_covers_every_language_despite_many_duplicates(spark, labelled):
    duplicates_df = make_corpus_df(
        spark, [(doc_id, generate_text(0, 60), "ka") for doc_id in range(3000)]
    )
    model = train_language_model(labelled.union(duplicates_df), max_rows=20)
    held_out_df = make_corpus_df(
        spark,
        [
            (doc_id, generate_text(77, 30, lang), lang)
            for doc_id, lang in enumerate(SYLLABLES)
        ],
    )
    assert identify_languages(held_out_df, model).filter("lang != lang_pred").isEmpty()


def test_training_handles_one_or_zero_languages(spark):
    for lang, expected in ("ka", ("ka", 1.0)), (None, ("und", 0.0)):
        docs_df = make_corpus_df(spark, [(1, "some words", lang)])
        predictions_df = identify_languages(docs_df, train_language_model(docs_df))
        assert rows(predictions_df, "lang_pred", "score") == [expected]


def test_unknown_languages_and_junk_are_rejected(spark, model):
    # The last text is synthetic Base64 junk.
    unknown_texts = ["今天天气很好，我们去公园散步。", "مرحبا بكم في هذا المكان الجميل"]
    unknown_texts += [
        "Hyvää päivää, tänään on kaunis ilma järvellä.",
        "QmFzZTY0IGp1bmsgZm9yIGEgdGVzdA==",
    ]
    docs_df = make_corpus_df(
        spark, [*(generate_text(300, 12, lang) for lang in SYLLABLES), *unknown_texts]
    )
    assert rows(filter_by_language(docs_df, model), "doc_id") == [(0,), (1,), (2,)]


def test_training_uses_letters_at_any_position_in_long_text(spark):
    digits = "12345 " * 20_000
    texts = {lang: generate_text(1, 60, lang) for lang in SYLLABLES}
    texts |= {"vö": f"{texts['vö']} {digits}", "жи": digits + texts["жи"]}
    model = train_language_model(
        make_corpus_df(spark, [(0, text, lang) for lang, text in texts.items()])
    )
    held_out_df = make_corpus_df(
        spark, [(0, generate_text(9, 30, lang), lang) for lang in SYLLABLES]
    )
    assert identify_languages(held_out_df, model).filter("lang != lang_pred").isEmpty()


def test_sampling_covers_hundreds_of_languages(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 3), f"lang {doc_id % 300}")
            for doc_id in range(600)
        ],
    )
    assert len(set(_sample_by_language(docs_df, 3000)["lang"].to_pylist())) == 300


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    predictions_df = identify_languages(
        make_corpus_df(spark, [generate_text(1, 9, "жи")]), uniform_model
    )
    assert rows(predictions_df, "lang_pred") == [("ka",)]
